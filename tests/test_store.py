"""Whole-or-nothing appends and replaces of the table store."""

from threading import Barrier

import pytest
from pyspark.sql import functions as F

from fleetwise.sources.schemas import SCHEMAS
from fleetwise.sources.store import ChangedMeanwhile, TableStore
from fleetwise.sources.tables import SchemaMismatch, read_table
from tests.golden import ROWS, frame, write_seed


def events(spark, rows):
    return frame(spark, "maintenance_event", "event_id asset_kind asset_id docno_i event_type", rows)


def test_missing_table_reads_empty(spark, scratch):
    store = TableStore(spark, f"{scratch}/wh")
    assert store.read("maintenance_event").count() == 0
    assert store.read("maintenance_event").schema == events(spark, []).schema


def test_append_then_replace(spark, scratch):
    seed = write_seed(spark, f"{scratch}/seed")
    store = TableStore(spark, f"{scratch}/wh", seed=seed)
    assert store.read("maintenance_event").count() == 1
    tag = store.append("maintenance_event", events(spark, [(5, "AC", 11, 1, "DO")]))
    assert store.read("maintenance_event").count() == 2
    assert store.read_batch("maintenance_event", tag).count() == 1
    # The same tag again is a no-op: a replayed batch adds nothing.
    store.append("maintenance_event", events(spark, [(6, "AC", 12, 1, "DO")]), tag)
    assert store.read("maintenance_event").count() == 2
    assert store.added("maintenance_event").count() == 1
    store.replace("maintenance_event", events(spark, [(7, "AC", 13, 1, "DO")]), store.state("maintenance_event"))
    assert [r.event_id for r in store.read("maintenance_event").collect()] == [7]
    # Appends after a replace add to the new rows.
    store.append("maintenance_event", events(spark, [(8, "AC", 14, 1, "DO")]))
    assert sorted(r.event_id for r in store.read("maintenance_event").collect()) == [7, 8]


def test_interrupted_write_is_invisible(spark, scratch):
    store = TableStore(spark, f"{scratch}/wh")
    # A write that died while staging leaves files only under _staging.
    events(spark, [(9, "AC", 1, 1, "DO")]).write.parquet(f"{scratch}/wh/maintenance_event/_staging/dead")
    store.append("maintenance_event", events(spark, [(1, "AC", 2, 1, "DO")]))
    assert [r.event_id for r in store.read("maintenance_event").collect()] == [1]


def test_schema_mismatch_fails_the_load(spark, scratch):
    path = f"{scratch}/aircraft.parquet"
    spark.createDataFrame([(1, "x")], "aircraftno_i string, type_code string").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_table(spark, path, "aircraft")


def test_repeated_reference_key_fails_the_run(spark, scratch):
    from fleetwise.plans import jobs
    from fleetwise.sources.tables import KeyViolation

    rows = dict(ROWS)
    cols, data = rows["aircraft"]
    rows["aircraft"] = (cols, data + [(10, "B", 7)])
    store = TableStore(spark, f"{scratch}/wh", seed=write_seed(spark, f"{scratch}/seed", rows))
    with pytest.raises(KeyViolation):
        jobs.fleet_maintenance_run(store)


REJECT = ("AC", 1, 1, "null_key")


def reject(spark):
    return spark.createDataFrame([REJECT], SCHEMAS["rejected_requests"].fieldNames())


def test_writers_that_meet_lose_nothing(spark, scratch, monkeypatch):
    """An append that is committed between any two steps of another write."""
    store, other = (TableStore(spark, scratch) for _ in range(2))
    store.append("rejected_requests", reject(spark), "a")
    stage, tags = TableStore._stage, iter("bcd")

    def stage_and_meet(self, name, df, tag):
        staging = stage(self, name, df, tag)
        if self is store and (met := next(tags, None)):
            other.append(name, reject(spark), met)
        return staging

    monkeypatch.setattr(TableStore, "_stage", stage_and_meet)
    store.append("rejected_requests", reject(spark), "x")  # meets b
    assert store.read("rejected_requests").count() == 3
    with pytest.raises(ChangedMeanwhile):  # meets c
        store.replace("rejected_requests", store.read("rejected_requests"), store.state("rejected_requests"))
    store.rewrite("rejected_requests", lambda: store.read("rejected_requests"))  # meets d, then nothing
    assert store.read("rejected_requests").count() == other.read("rejected_requests").count() == 5
    # What was committed before a rewrite still counts as committed.
    store.append("rejected_requests", reject(spark), "b")
    assert store.read("rejected_requests").count() == store.added("rejected_requests").count() == 5


def test_a_rewrite_that_wins_does_not_hide_an_append(spark, scratch, monkeypatch):
    store, other = (TableStore(spark, scratch) for _ in range(2))
    store.append("rejected_requests", reject(spark), "a")
    stage = TableStore._stage

    def stage_and_meet(self, name, df, tag):
        staging = stage(self, name, df, tag)
        if self is store:
            other.rewrite(name, lambda: other.read(name))
        return staging

    monkeypatch.setattr(TableStore, "_stage", stage_and_meet)
    store.append("rejected_requests", reject(spark), "b")
    assert store.read("rejected_requests").count() == 2


def test_reserved_numbers_are_never_given_twice(spark, scratch):
    from multiprocessing.pool import ThreadPool

    stores = [TableStore(spark, scratch) for _ in range(6)]
    with ThreadPool(6) as pool:
        starts = pool.map(lambda i: stores[i % 6].reserve("event_ids", 10, lambda: 7), range(24))
    assert sorted(starts) == list(range(7, 247, 10))


def test_two_writers_of_one_kind_get_different_ids(spark, scratch):
    from fleetwise.plans import jobs

    stores = [TableStore(spark, f"{scratch}/wh", seed=write_seed(spark, f"{scratch}/seed"))]
    stores.append(TableStore(spark, f"{scratch}/wh", seed=stores[0].seed))
    new = frame(spark, "maintenance_event", "asset_kind asset_id docno_i", [("AC", i, 1) for i in range(50, 60)])
    for i, store in enumerate(stores):
        jobs.append_events(store, new.select("asset_kind", "asset_id", "docno_i"), "test", f"{i}")
    assert sorted(r.event_id for r in stores[0].read("maintenance_event").collect()) == list(range(1, 22))


def test_every_file_needs_the_declared_columns(spark, scratch):
    whole = spark.createDataFrame([], SCHEMAS["effectivity"])
    one = spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in whole.schema])
    odd = {
        "lacking": one.drop("type_code"),
        "typed": one.withColumn("docno_i", F.lit("1")),
        "more": one.withColumn("more", F.lit(1)),
    }
    for name, rows in odd.items():
        one.write.parquet(f"{scratch}/{name}")
        rows.write.mode("append").parquet(f"{scratch}/{name}")
        with pytest.raises(SchemaMismatch):
            read_table(spark, f"{scratch}/{name}", "effectivity")


def test_a_reader_never_gets_the_older_table_of_another(spark, scratch):
    class Overtaken(dict):
        """Where another reader, which looked before the last commit, is always the last to write."""

        def __setitem__(self, name, value):
            super().__setitem__(name, older if older else value)

    store, older = TableStore(spark, f"{scratch}/wh"), None
    store.append("rejected_requests", reject(spark), "first")
    store.read("rejected_requests")
    older = store._frames["rejected_requests"]
    store._frames = Overtaken(store._frames)
    store.append("rejected_requests", reject(spark), "second")
    assert store.read("rejected_requests").count() == 2


def test_compaction_makes_all_tables_at_the_same_time(spark, scratch, monkeypatch):
    from fleetwise.plans import jobs

    store, both = TableStore(spark, f"{scratch}/wh"), Barrier(2, timeout=60)
    rewrite = store.rewrite

    def met(name, make):
        both.wait()  # fails if one table waits for another
        rewrite(name, make)

    monkeypatch.setattr(store, "rewrite", met)
    store.append("rejected_requests", reject(spark), "first")
    store.append("rejected_requests", reject(spark), "second")
    assert jobs.compact_stream_tables(store).count() == 1


def test_compaction_of_stream_tables_keeps_keys_and_tags(spark, scratch):
    from fleetwise.plans import jobs

    store = TableStore(spark, scratch)
    columns = "asset_kind asset_id docno_i effectivity_id mapped_by"
    first = frame(spark, "event_effectivity_mapping", columns, [("AC", 1, 1, 1, "a"), ("AC", None, 1, 1, "a")])
    again = frame(spark, "event_effectivity_mapping", columns, [("AC", 1, 1, 1, "b"), ("AC", None, 1, 1, "b")])
    rejected = frame(spark, "rejected_requests", "asset_kind asset_id docno_i reason", [("AC", 1, None, "null_key")])
    volume = frame(spark, "request_day_volume", "asset_kind n_rows", [("AC", 5)])
    for tag, links in (("x-0", first), ("x-1", again)):
        store.append("event_effectivity_mapping", links, tag)
        store.append("rejected_requests", rejected, tag)
        store.append("request_day_volume", volume, tag)
    want = [
        ("event_effectivity_mapping", "AC", None, 1, 1, None),
        ("event_effectivity_mapping", "AC", 1, 1, 1, None),
        ("rejected_requests", "AC", 1, None, None, "null_key"),
    ]
    for _ in range(2):
        assert sorted(map(tuple, jobs.compact_stream_tables(store).collect()), key=str) == sorted(want, key=str)
    assert {r.mapped_by for r in store.read("event_effectivity_mapping").collect()} == {"a"}
    # A stream that repeats its last batch after a restart adds nothing.
    store.append("request_day_volume", volume, "x-1")
    assert store.read("request_day_volume").agg(F.sum("n_rows")).first()[0] == 10
