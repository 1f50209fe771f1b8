"""Runnable commands: each takes a SparkSession and the folder of delivered
tables (``{root}/{name}.parquet``) and returns a DataFrame.

Reports only read. Jobs that write open a ``TableStore`` over a warehouse
folder seeded with the delivered tables, commit there, and return what they
committed. Without an explicit ``warehouse`` the store is a new folder under
the session's checkpoint directory (``spark.checkpoint.dir``), the shared
location a cluster names for job state.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwise.functions.kinds import AC, ROTABLE, kind
from fleetwise.functions.stored import checkpoint_root, stored
from fleetwise.operators import audit, documents, maintenance, ranges, request_reports, requests
from fleetwise.plans import corrections, coverage, jobs, transfer
from fleetwise.sources.store import TableStore
from fleetwise.sources.tables import key_problems, load_tables, read_table


def open_store(spark: SparkSession, root: str, warehouse: str | None = None) -> TableStore:
    """The tables delivered under ``root`` plus everything committed to
    ``warehouse`` (a fresh folder under the checkpoint directory if None)."""
    if warehouse is None:
        warehouse = f"{checkpoint_root(spark)}/fleetwise-{uuid.uuid4().hex}"
    return TableStore(spark, warehouse, seed=root)


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, f"{root.rstrip('/')}/{name}.parquet", name)


# -- reports (read only) -------------------------------------------------------

def table_key_violations(spark: SparkSession, root: str) -> DataFrame:
    return key_problems(load_tables(spark, root))


def valid_requests(spark: SparkSession, root: str) -> DataFrame:
    return requests.valid_requests(load_tables(spark, root))


def request_validation_summary(spark: SparkSession, root: str) -> DataFrame:
    return requests.request_validation_summary(load_tables(spark, root))


def pending_requests_by_document(spark: SparkSession, root: str) -> DataFrame:
    from fleetwise.operators.events import pending_requests_by_document as pending

    return pending(load_tables(spark, root))


def duplicate_do_events(spark: SparkSession, root: str) -> DataFrame:
    return maintenance.duplicate_do_events(load_tables(spark, root).maintenance_event)


def retired_document_requests(spark: SparkSession, root: str) -> DataFrame:
    from fleetwise.operators.events import retired_document_requests as retired

    return retired(load_tables(spark, root))


def stale_open_events(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return maintenance.stale_open_events(t.maintenance_event, t.maintenance_document)


def event_status_by_document(spark: SparkSession, root: str) -> DataFrame:
    return maintenance.event_status_by_document(load_tables(spark, root).maintenance_event)


def unmapped_do_events(spark: SparkSession, root: str) -> DataFrame:
    return audit.unmapped_do_events(load_tables(spark, root))


def mapping_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    return audit.mapping_integrity_report(load_tables(spark, root))


def missing_do_events(spark: SparkSession, root: str) -> DataFrame:
    return audit.missing_do_events(load_tables(spark, root))


def document_coverage(spark: SparkSession, root: str) -> DataFrame:
    return audit.document_coverage(load_tables(spark, root))


def rule_match_counts(spark: SparkSession, root: str) -> DataFrame:
    return audit.rule_match_counts(load_tables(spark, root))


def invalid_effectivity_rules(spark: SparkSession, root: str) -> DataFrame:
    return audit.invalid_effectivity_rules(load_tables(spark, root))


def type_code_near_misses(spark: SparkSession, root: str) -> DataFrame:
    return audit.type_code_near_misses(load_tables(spark, root))


def aircraft_work_package(spark: SparkSession, root: str) -> DataFrame:
    return audit.aircraft_work_package(load_tables(spark, root))


def aircraft_document_status(spark: SparkSession, root: str) -> DataFrame:
    return audit.aircraft_document_status(load_tables(spark, root))


def document_revision_gaps(spark: SparkSession, root: str) -> DataFrame:
    return documents.revision_gaps(_read(spark, root, "maintenance_document"))


def superseding_document_links(spark: SparkSession, root: str) -> DataFrame:
    return documents.superseding_links(
        _read(spark, root, "maintenance_document"), _read(spark, root, "document_replacement")
    )


def effectivity_range_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return ranges.effectivity_range_conflicts(_read(spark, root, "effectivity"))


def open_work_totals(spark: SparkSession, root: str) -> DataFrame:
    return maintenance.open_work_totals(load_tables(spark, root))


def requests_by_replacement_in_force(spark: SparkSession, root: str) -> DataFrame:
    replacements = _read(spark, root, "document_replacement")
    return request_reports.requests_by_replacement_in_force(load_tables(spark, root), replacements)


def request_backlog_by_day(spark: SparkSession, root: str) -> DataFrame:
    return request_reports.request_backlog_by_day(load_tables(spark, root))


def asset_applicable_documents(spark: SparkSession, root: str, p_asset_kind: str, p_asset_id: int) -> DataFrame:
    return audit.asset_applicable_documents(load_tables(spark, root), kind(p_asset_kind), p_asset_id)


def repeated_request_rows(spark: SparkSession, root: str) -> DataFrame:
    return request_reports.repeated_request_rows(load_tables(spark, root))


def top_requested_documents(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return request_reports.top_requested_documents(load_tables(spark, root), k)


def redundant_requests(spark: SparkSession, root: str) -> DataFrame:
    return request_reports.redundant_requests(load_tables(spark, root))


def approx_assets_per_document(spark: SparkSession, root: str) -> DataFrame:
    return request_reports.approx_assets_per_document(load_tables(spark, root))


def request_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return request_reports.request_delay_quantiles(load_tables(spark, root))


def daily_request_volume(spark: SparkSession, root: str) -> DataFrame:
    return request_reports.daily_request_volume(load_tables(spark, root))


# -- jobs that commit ----------------------------------------------------------

def rejected_requests(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Quarantine every unresolvable request of both tables; returns those of
    the current tables, not what the quarantine holds from earlier runs."""
    store = open_store(spark, root, warehouse)
    rejected = stored(requests.rejected_requests(store.tables()))
    jobs.quarantine(store, rejected)
    return rejected


def init_aircraft_events(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    return jobs.init_events_job(open_store(spark, root, warehouse), AC)


def init_component_events(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    return jobs.init_events_job(open_store(spark, root, warehouse), ROTABLE)


def map_aircraft_effectivity(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Link the requested aircraft events that exist; returns the appended
    links. Run it on the warehouse that ``init_aircraft_events`` filled."""
    return jobs.map_effectivity_job(open_store(spark, root, warehouse), AC)


def map_component_effectivity(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    return jobs.map_effectivity_job(open_store(spark, root, warehouse), ROTABLE)


def init_aircraft_event_single(spark, root, p_docno_i, p_aircraftno_i, warehouse=None) -> DataFrame:
    return jobs.init_aircraft_event_single(open_store(spark, root, warehouse), p_docno_i, p_aircraftno_i)


def init_component_event_single(spark, root, p_docno_i, p_psn, warehouse=None) -> DataFrame:
    return jobs.init_component_event_single(open_store(spark, root, warehouse), p_docno_i, p_psn)


def map_aircraft_effectivity_single(spark, root, p_docno_i, p_aircraftno_i, warehouse=None) -> DataFrame:
    return jobs.map_aircraft_effectivity_single(open_store(spark, root, warehouse), p_docno_i, p_aircraftno_i)


def map_component_effectivity_single(spark, root, p_docno_i, p_psn, warehouse=None) -> DataFrame:
    return jobs.map_component_effectivity_single(open_store(spark, root, warehouse), p_docno_i, p_psn)


def fleet_maintenance_run(
    spark: SparkSession, root: str, warehouse: str | None = None, run_id: str | None = None
) -> DataFrame:
    """The whole run. Name it by ``run_id`` to be able to resume it."""
    return jobs.fleet_maintenance_run(open_store(spark, root, warehouse), run_id=run_id)


def resume_after_stop(spark: SparkSession, root: str, warehouse: str, run_id: str) -> DataFrame:
    """Finish the run ``run_id`` whose state is in ``warehouse``; returns all
    rows that its attempts added, not those of other jobs."""
    return jobs.resume_after_stop(open_store(spark, root, warehouse), run_id)


def init_events_for_window(spark, root, p_from, p_to, warehouse=None) -> DataFrame:
    return jobs.init_events_for_window(open_store(spark, root, warehouse), p_from, p_to)


def release_new_documents(spark, root, p_from, p_to, warehouse=None) -> DataFrame:
    return jobs.release_new_documents(open_store(spark, root, warehouse), p_from, p_to)


def transfer_superseded_work(spark, root, warehouse=None) -> DataFrame:
    return transfer.transfer_superseded_work(open_store(spark, root, warehouse))


def document_coverage_changes(
    spark: SparkSession, root: str, p_since: dt.datetime = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc), warehouse: str | None = None
) -> DataFrame:
    return coverage.document_coverage_changes(open_store(spark, root, warehouse), p_since)


def requested_assets_by_period(
    spark: SparkSession, root: str, p_from: str = "2025-01-01", p_to: str = "2026-01-01", warehouse: str | None = None
) -> DataFrame:
    """Estimated distinct assets requested per document from month ``p_from`` to before
    ``p_to``. A warehouse without monthly summaries gets them first."""
    store = open_store(spark, root, warehouse)
    if not store.state("monthly_assets"):
        jobs.summarize_requests(store)
    return request_reports.assets_in_period(store.read("monthly_assets"), p_from, p_to)


def repair_type_codes(spark, root, warehouse=None) -> DataFrame:
    return corrections.repair_type_codes(open_store(spark, root, warehouse))


def withdraw_event_load(
    spark, root, p_created_by="batch_loader", p_from="2024-01-01 00:00:00+00:00", p_to="2025-01-01 00:00:00+00:00", warehouse=None
) -> DataFrame:
    return corrections.withdraw_event_load(open_store(spark, root, warehouse), p_created_by, p_from, p_to)


def export_aircraft_records(spark, root, warehouse=None) -> DataFrame:
    """Write a nested record for each aircraft to the table ``aircraft_record``, which has a
    folder for each operator. A further export takes the place of the earlier one."""
    store = open_store(spark, root, warehouse)
    records = maintenance.aircraft_records(store.tables())
    store.rewrite("aircraft_record", lambda: records.withColumn("operator", F.col("operator_code")))
    return store.read("aircraft_record").drop("operator")


def refresh_changed_asset_links(spark, root, p_since, warehouse=None) -> DataFrame:
    return jobs.refresh_changed_asset_links(open_store(spark, root, warehouse), p_since)


def compact_stream_tables(spark: SparkSession, root: str, warehouse: str) -> DataFrame:
    return jobs.compact_stream_tables(open_store(spark, root, warehouse))


def dedupe_event_table(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    return jobs.dedupe_event_table(open_store(spark, root, warehouse))


def rebuild_effectivity_mapping(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    return jobs.rebuild_effectivity_mapping(open_store(spark, root, warehouse))
