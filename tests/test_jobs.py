"""Jobs over the delivered tables: windows, compaction, rebuild, quarantine."""

from collections import Counter

from pyspark.sql import functions as F

from fleetwise.functions.kinds import AC, ROTABLE
from fleetwise.operators import effectivity, events, maintenance
from fleetwise.plans import jobs
from fleetwise.sources.store import TableStore
from fleetwise.sources.tables import load_tables

WINDOWS = ["2000-01-01", "2024-07-01", "2025-01-01", "2025-07-01", "2026-01-01", "2100-01-01"]


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def store_over(spark, scratch, root):
    spark.sparkContext.setCheckpointDir(f"{scratch}/rdd")
    return TableStore(spark, f"{scratch}/wh", seed=root)


def test_consecutive_windows_add_what_one_run_adds(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    t = load_tables(spark, root)
    want = bag(events.init_events(t, AC).unionByName(events.init_events(t, ROTABLE)))
    store = store_over(spark, scratch, root)
    got = Counter()
    for lo, hi in zip(WINDOWS, WINDOWS[1:]):
        got += bag(jobs.init_events_for_window(store, lo, hi))
    assert got == want
    assert jobs.init_events_for_window(store, WINDOWS[2], WINDOWS[3]).count() == 0


def test_dedupe_drops_exactly_the_duplicates_and_is_stable(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    t = load_tables(spark, root)
    dropped = {i for r in maintenance.duplicate_do_events(t.maintenance_event).collect() for i in r.drop_event_ids}
    assert dropped
    store = store_over(spark, scratch, root)
    first = jobs.dedupe_event_table(store)
    before = {r.event_id for r in t.maintenance_event.select("event_id").collect()}
    after = {r.event_id for r in first.select("event_id").collect()}
    assert before - after == dropped
    assert bag(jobs.dedupe_event_table(store)) == bag(first)


def test_rebuild_is_stable_and_covers_only_applicable_links(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    store = store_over(spark, scratch, root)
    first = bag(jobs.rebuild_effectivity_mapping(store))
    assert first == bag(effectivity.rebuild_mapping(load_tables(spark, root)))
    assert bag(jobs.rebuild_effectivity_mapping(store)) == first


def test_quarantine_rerun_writes_the_same_set(spark, data_dir, scratch):
    from fleetwise.operators.requests import rejected_requests

    root = f"{data_dir}/odd"
    store = store_over(spark, scratch, root)
    rejected = rejected_requests(load_tables(spark, root))
    jobs.quarantine(store, rejected)
    once = bag(store.read("rejected_requests"))
    jobs.quarantine(store, rejected)
    assert bag(store.read("rejected_requests")) == once == bag(rejected)
    assert any(r[2] is None for r in once)  # null keys are kept and compared null-safe


def test_hot_group_of_copies_changes_nothing(spark, data_dir):
    """One request row copied until it is a third of the log, and one document
    holding most requests, leave every result unchanged."""
    t = load_tables(spark, f"{data_dir}/sf0.001")
    reqs = t.component_requests
    n = reqs.count()
    hot = reqs.where(F.col("docno_i").isNotNull() & F.col("psn").isNotNull()).limit(1)
    copies = hot.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(n // 2)))).select(*reqs.columns)
    noisy = reqs.unionByName(copies)
    assert noisy.count() >= n + n // 2
    assert bag(events.init_events(t, ROTABLE, noisy)) == bag(events.init_events(t, ROTABLE))
    assert bag(effectivity.map_effectivity(t, ROTABLE, noisy)) == bag(effectivity.map_effectivity(t, ROTABLE))
