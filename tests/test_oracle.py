"""Every query with reference SQL, run on Spark and on DuckDB over the same
tables (smallest scale and the odd-rows copy), must return the same rows."""

import os

import pytest
from pyspark.sql import functions as F

from fleetwise.functions.kinds import AC, ROTABLE
from fleetwise.plans import commands
from fleetwise.reference_sql import reference_sql
from fleetwise.sources.tables import load_tables
from tests.duck import connect

FOLDERS = ["sf0.001", "odd"]


def pick_pair(spark, root, kind):
    """Same rule as the single-pair SQL: the earliest valid request whose
    pair has no DO event yet."""
    t = load_tables(spark, root)
    reqs = t.requests(kind).select("request_id", "docno_i", F.col(kind.id_column).alias("asset_id"))
    ok = (
        reqs.join(t.maintenance_document.select("docno_i"), "docno_i", "left_semi")
        .join(t.assets(kind).select("asset_id"), "asset_id", "left_semi")
        .join(t.document_events(kind).select("asset_id", "docno_i"), ["asset_id", "docno_i"], "left_anti")
    )
    r = ok.orderBy("request_id").first()
    return r.docno_i, r.asset_id


def run(name, spark, root):
    if name.startswith("map_"):
        kind = AC if "aircraft" in name else ROTABLE
        pair = pick_pair(spark, root, kind) if name.endswith("_single") else ()
        warehouse = commands.open_store(spark, root).root
        init = f"init_{'aircraft' if kind is AC else 'component'}_event" + ("_single" if pair else "s")
        getattr(commands, init)(spark, root, *pair, warehouse=warehouse)
        return getattr(commands, name)(spark, root, *pair, warehouse=warehouse)
    if name == "release_new_documents":
        return commands.release_new_documents(spark, root, "2025-01-01 00:00:00", "2026-01-01 00:00:00")
    if name == "refresh_changed_asset_links":
        return commands.refresh_changed_asset_links(spark, root, "2026-01-01 00:00:00")
    if name.endswith("_single"):
        kind = AC if "aircraft" in name else ROTABLE
        return getattr(commands, name)(spark, root, *pick_pair(spark, root, kind))
    if name == "asset_applicable_documents":
        return commands.asset_applicable_documents(spark, root, "ROTABLE", pick_pair(spark, root, ROTABLE)[1])
    if name == "init_events_for_window":
        return commands.init_events_for_window(spark, root, "2025-01-01 00:00:00", "2025-07-01 00:00:00")
    if name == "resume_after_stop":
        store = commands.open_store(spark, root)
        from fleetwise.plans import jobs

        jobs.fleet_maintenance_run(store, steps=jobs.RUN_STEPS[:2], run_id="night")
        return commands.resume_after_stop(spark, root, store.root, "night")
    return getattr(commands, name)(spark, root)


def test_delay_quantiles_within_rank_error(spark, data_dir):
    """p50/p90/p99 must have a rank within 1% of the row count of the exact rank."""
    root = os.path.join(data_dir, "sf0.001")
    got = {(r.asset_kind, r.source): r for r in commands.request_delay_quantiles(spark, root).collect()}
    con = connect(root)
    delays = con.sql(
        """SELECT 'AC' AS k, source, (epoch_us(received_at) - epoch_us(requested_at)) / 1e6 AS d FROM aircraft_requests
           UNION ALL SELECT 'ROTABLE', source, (epoch_us(received_at) - epoch_us(requested_at)) / 1e6 FROM component_requests"""
    ).fetchall()
    groups = {}
    for k, s, d in delays:
        groups.setdefault((k, s), []).append(d)
    assert set(groups) == set(got)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        row = got[key]
        assert row.n_rows == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            exact = q * n
            assert lo - 0.01 * n <= exact <= hi + 0.01 * n, (key, q)
