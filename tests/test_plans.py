"""Physical plans of the bulk jobs: no Cartesian product, nested-loop join or
Python evaluation; filters and column pruning reach the Parquet scans."""

import contextlib
import io

import pytest

from fleetwise.functions.kinds import AC, ROTABLE
from fleetwise.operators import audit, effectivity, events, requests
from fleetwise.sources.tables import load_tables

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


BULK = {
    "init_aircraft_events": lambda t: events.init_events(t, AC),
    "init_component_events": lambda t: events.init_events(t, ROTABLE),
    "map_aircraft_effectivity": lambda t: effectivity.map_effectivity(t, AC),
    "map_component_effectivity": lambda t: effectivity.map_effectivity(t, ROTABLE),
    "rejected_requests": requests.rejected_requests,
    "rebuild_mapping": effectivity.rebuild_mapping,
    "missing_do_events": audit.missing_do_events,
    "document_coverage": audit.document_coverage,
    "rule_match_counts": audit.rule_match_counts,
    "mapping_integrity_report": audit.mapping_integrity_report,
}


@pytest.mark.parametrize("name", sorted(BULK))
def test_no_quadratic_or_python_operators(spark, data_dir, name):
    text = plan(BULK[name](load_tables(spark, f"{data_dir}/sf0.001")))
    for op in FORBIDDEN:
        assert op not in text, f"{name} plans {op}"


def test_event_filter_and_pruning_reach_the_scan(spark, data_dir):
    text = plan(events.init_events(load_tables(spark, f"{data_dir}/sf0.001"), AC))
    scans = [b for b in text.split("\n\n") if "Scan parquet" in b and "maintenance_event" in b]
    assert scans
    scan = scans[0]
    assert "EqualTo(event_type,DO)" in scan and "EqualTo(asset_kind,AC)" in scan
    # Only the key columns are read, not status, created_by or created_at.
    read_schema = [line for line in scan.splitlines() if "ReadSchema" in line][0]
    assert "created_by" not in read_schema and "status" not in read_schema


def test_rules_are_broadcast_not_shuffled(spark, data_dir):
    text = plan(effectivity.map_effectivity(load_tables(spark, f"{data_dir}/sf0.001"), ROTABLE))
    assert "BroadcastHashJoin" in text



def simple_plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue().splitlines()


def ancestors(lines, i):
    """Operator lines above line ``i`` in its path to the root of the tree."""
    def depth(line):
        return len(line) - len(line.lstrip(" :+-"))

    d = depth(lines[i])
    for j in range(i - 1, -1, -1):
        if lines[j].strip() and depth(lines[j]) < d:
            d = depth(lines[j])
            yield lines[j]


@pytest.mark.parametrize("table", ["maintenance_event", "component.parquet", "event_effectivity_mapping"])
def test_single_pair_never_shuffles_stored_tables(spark, data_dir, table):
    from fleetwise.operators.requests import single_request

    t = load_tables(spark, f"{data_dir}/sf0.001")
    one = single_request(spark, ROTABLE, 1, 2)
    lines = simple_plan(effectivity.map_effectivity(t, ROTABLE, one, narrow=True))
    scans = [i for i, line in enumerate(lines) if "FileScan parquet" in line and table in line]
    assert scans
    for i in scans:
        # Up to the first broadcast, the operators above a scan carry that
        # table's rows; none of them may be a shuffle.
        for parent in ancestors(lines, i):
            if "BroadcastExchange" in parent:
                break
            assert "Exchange hashpartitioning" not in parent, parent


def test_bulk_job_does_shuffle_the_event_table(spark, data_dir):
    """The check above is meaningful: without narrowing, the anti join
    shuffles the event scan (when broadcasts are not forced)."""
    t = load_tables(spark, f"{data_dir}/sf0.001")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines = simple_plan(events.init_events(t, ROTABLE))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    scans = [i for i, line in enumerate(lines) if "FileScan parquet" in line and "maintenance_event" in line]
    shuffled = False
    for i in scans:
        for parent in ancestors(lines, i):
            if "BroadcastExchange" in parent:
                break
            shuffled |= "Exchange hashpartitioning" in parent
    assert shuffled
