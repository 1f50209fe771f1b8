"""Upkeep of the event table: repeated DO keys and their compaction.

Concurrent writers can store one DO natural key (asset_kind, asset_id,
docno_i) under several event ids. The earliest id is kept.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwise.functions.joins import bounded_broadcast
from fleetwise.functions.kinds import AC, DOCUMENT_EVENT_TYPE, ROTABLE
from fleetwise.functions.stored import stored
from fleetwise.operators.requests import PAIR
from fleetwise.sources.tables import Tables


def _is_document_event() -> F.Column:
    return F.coalesce(F.col("event_type") == DOCUMENT_EVENT_TYPE, F.lit(False))


def _repeated_keys(events: DataFrame) -> DataFrame:
    """DO keys held by two or more rows, as k_<column>. All keys are counted in
    one partial aggregation; the few repeated ones are written once for the joins
    that follow."""
    counts = events.where(_is_document_event()).groupBy(*PAIR).agg(F.count(F.lit(1)).alias("n"))
    return bounded_broadcast(stored(counts.where(F.col("n") > 1).select(*[F.col(c).alias(f"k_{c}") for c in PAIR])))


def _has_key() -> F.Column:
    """Whether a DO row has the key beside it; nulls are equal."""
    return reduce(and_, [F.col(c).eqNullSafe(F.col(f"k_{c}")) for c in PAIR], _is_document_event())


def duplicate_do_events(events: DataFrame) -> DataFrame:
    """DO keys held by two or more rows: n_events, keep_event_id (least id)
    and drop_event_ids (the others, ascending). Only the rows of repeated keys
    are gathered into lists."""
    rows = events.select(*PAIR, "event_id", "event_type").join(_repeated_keys(events), _has_key(), "left_semi")
    return rows.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.min("event_id").alias("keep_event_id"),
        F.sort_array(F.collect_list("event_id")).alias("ids"),
    ).select(
        *PAIR,
        "n_events",
        "keep_event_id",
        F.expr("slice(ids, 2, size(ids) - 1)").alias("drop_event_ids"),
    )


def compact_events(events: DataFrame) -> DataFrame:
    """The event table with each DO key held once, by its least event_id.

    Only rows of repeated keys are grouped; all others, and those of other event
    types, pass through where they are, unsorted and unshuffled.
    """
    repeated = _repeated_keys(events)
    rest = [c for c in events.columns if c not in PAIR]
    first = (
        events.join(repeated, _has_key(), "left_semi")
        .groupBy(*PAIR)
        .agg(F.min(F.struct(*rest)).alias("e"))
        .select(*PAIR, "e.*")
    )
    return events.join(repeated, _has_key(), "left_anti").unionByName(first)


# Event statuses of work not yet done, and document statuses under which a
# document no longer calls for that work.
PENDING_STATUSES = ("OPEN", "DEFERRED")
RETIRED_DOCUMENT_STATUSES = ("SUPERSEDED", "CANCELLED")


def stale_open_events(events: DataFrame, documents: DataFrame) -> DataFrame:
    """DO events still OPEN or DEFERRED whose document is SUPERSEDED or
    CANCELLED, for review: the work may no longer be required, or must move
    to the superseding document.

    The document catalog is small and broadcast (size checked); the event
    scan keeps only DO rows of pending statuses.
    """
    retired = bounded_broadcast(
        documents.where(F.col("status").isin(*RETIRED_DOCUMENT_STATUSES)).select(
            "docno_i", F.col("status").alias("document_status")
        )
    )
    pending = events.where(_is_document_event() & F.col("status").isin(*PENDING_STATUSES))
    return pending.join(retired, "docno_i").select(
        "event_id", "asset_kind", "asset_id", "docno_i", "status", "document_status", "created_at"
    )


def event_status_by_document(events: DataFrame) -> DataFrame:
    """Per (docno_i, asset_kind): DO events by status, counting each natural
    key once (its earliest event, as after compaction). A null status is
    counted as ``n_unknown``."""
    kept = compact_events(events).where(_is_document_event())
    status = F.col("status")
    return kept.groupBy("docno_i", "asset_kind").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count(F.when(status == "OPEN", 1)).alias("n_open"),
        F.count(F.when(status == "DEFERRED", 1)).alias("n_deferred"),
        F.count(F.when(status == "DONE", 1)).alias("n_done"),
        F.count(F.when(status.isNull(), 1)).alias("n_unknown"),
        F.min(F.when(status.isin(*PENDING_STATUSES), F.col("created_at"))).alias("oldest_pending_at"),
    )


def first_events(events: DataFrame) -> DataFrame:
    """Each DO key with its earliest event as ``e`` (event_id, status, created_at)."""
    keys = events.where(_is_document_event()).groupBy(*PAIR)
    return keys.agg(F.min(F.struct("event_id", "status", "created_at")).alias("e"))


def with_aircraft(t: Tables, events: DataFrame) -> DataFrame:
    """``events`` with the aircraft that each belongs to: itself, or the one that the
    component is installed on."""
    installed = t.component.select(F.col("psn").alias("asset_id"), F.col("installed_on").alias("aircraftno_i"))
    of_aircraft = events.where(F.col("asset_kind") == AC.code).withColumn("aircraftno_i", F.col("asset_id"))
    return of_aircraft.unionByName(events.where(F.col("asset_kind") == ROTABLE.code).join(installed, "asset_id"))


def aircraft_records(t: Tables) -> DataFrame:
    """One nested record per aircraft: its installed components by number, and the DO events
    of both in the order in which they were created, each key once."""
    component = F.struct("psn", "part_number", "serial_no")
    components = t.component.where("installed_on is not null").groupBy(F.col("installed_on").alias("aircraftno_i"))
    references = bounded_broadcast(t.maintenance_document.select("docno_i", "doc_ref"))
    event = F.struct("e.created_at", "e.event_id", *PAIR, "doc_ref", "e.status")
    events = with_aircraft(t, first_events(t.maintenance_event)).join(references, "docno_i", "left").groupBy("aircraftno_i")
    order = ("event_id", *PAIR, "doc_ref", "status", "created_at")
    listed = F.transform(F.array_sort(F.collect_list(event)), lambda e: F.struct(*[e[c].alias(c) for c in order]))
    rows = t.aircraft.select("aircraftno_i", "operator_code", "registration")
    rows = rows.join(components.agg(F.array_sort(F.collect_list(component)).alias("components")), "aircraftno_i", "left")
    rows = rows.join(events.agg(listed.alias("events")), "aircraftno_i", "left")
    return rows.withColumns({c: F.coalesce(F.col(c), F.array().cast(rows.schema[c].dataType)) for c in ("components", "events")})


# What each level of ``open_work_totals`` breaks out.
LEVELS = {
    "all": (),
    "operator": ("operator_code",),
    "type": ("operator_code", "type_code"),
    "kind": ("operator_code", "type_code", "doc_kind"),
    "kind_only": ("doc_kind",),
}


def open_work_totals(t: Tables) -> DataFrame:
    """DO events not yet done, by the operator and type of their aircraft and the kind of
    their document, with the subtotals of ``LEVELS``. A component's event counts for the
    aircraft it is installed on. Columns that a level doesn't break out are null.

    Events are counted per aircraft and document kind first. The subtotals then add up these
    few rows, each of which goes to every level."""
    still_open = first_events(t.maintenance_event).where(~F.col("e.status").eqNullSafe("DONE"))
    kinds = bounded_broadcast(t.maintenance_document.select("docno_i", "doc_kind"))
    per_aircraft = (
        with_aircraft(t, still_open)
        .join(kinds, "docno_i", "left")
        .groupBy("aircraftno_i", "doc_kind")
        .agg(F.count(F.lit(1)).alias("n"), F.min("e.created_at").alias("oldest"))
        .join(t.aircraft.select("aircraftno_i", "operator_code", "type_code"), "aircraftno_i")
    )
    columns = LEVELS["kind"]
    levels = F.explode(F.array(*[
        F.struct(F.lit(level).alias("level"), *[(F.col(c) if c in shown else F.lit(None).cast("string")).alias(c) for c in columns])
        for level, shown in LEVELS.items()
    ]))
    # an aircraft has one row for each of its document kinds: count it once
    counted = per_aircraft.select("aircraftno_i", "n", "oldest", levels.alias("l")).select("aircraftno_i", "n", "oldest", "l.*")
    once = counted.groupBy("level", *columns, "aircraftno_i").agg(F.sum("n").alias("n"), F.min("oldest").alias("oldest"))
    return once.groupBy("level", *columns).agg(
        F.sum("n").alias("open_events"), F.count(F.lit(1)).alias("n_aircraft"), F.min("oldest").alias("oldest_created_at")
    )
