"""The jobs on a hand-sized fleet whose answers are known row by row."""

import pytest

from fleetwise.functions.kinds import AC, ROTABLE
from fleetwise.plans import jobs
from fleetwise.sources.store import TableStore
from tests.golden import EXPECTED, write_seed


def rows(df):
    return {tuple(r) for r in df.collect()}


@pytest.fixture
def store(spark, scratch):
    seed = write_seed(spark, f"{scratch}/seed")
    return TableStore(spark, f"{scratch}/warehouse", seed=seed)


def test_init_then_map_then_rerun(spark, store):
    assert rows(jobs.init_events_job(store, AC)) == EXPECTED["init_aircraft_events"]
    assert rows(jobs.init_events_job(store, ROTABLE)) == EXPECTED["init_component_events"]
    assert rows(jobs.map_effectivity_job(store, AC)) == EXPECTED["map_aircraft_effectivity"]
    assert rows(jobs.map_effectivity_job(store, ROTABLE)) == EXPECTED["map_component_effectivity"]
    # Reruns after the appends add nothing.
    for kind in (AC, ROTABLE):
        assert jobs.init_events_job(store, kind).count() == 0
        assert jobs.map_effectivity_job(store, kind).count() == 0
    quarantined = rows(store.read("rejected_requests"))
    assert quarantined == EXPECTED["rejected_requests"]


def test_mapping_before_initialization_creates_nothing(store):
    assert jobs.map_effectivity_job(store, AC).count() == 0
    assert jobs.map_effectivity_job(store, ROTABLE).count() == 0


def test_new_event_ids_are_unique_and_above_existing(store):
    jobs.init_events_job(store, AC)
    jobs.init_events_job(store, ROTABLE)
    ev = store.read("maintenance_event")
    ids = [r.event_id for r in ev.select("event_id").collect()]
    assert len(ids) == len(set(ids)) == 7
    assert min(i for i in ids if i != 1) > 1


def test_fleet_run_counts_and_second_run(store):
    first = {(r.target, r.asset_kind): r.rows_added for r in jobs.fleet_maintenance_run(store).collect()}
    assert first == {
        ("maintenance_event", "AC"): 4,
        ("maintenance_event", "ROTABLE"): 2,
        ("event_effectivity_mapping", "AC"): 4,
        ("event_effectivity_mapping", "ROTABLE"): 1,
        ("rejected", "AC"): 3,
        ("rejected", "ROTABLE"): 1,
    }
    second = {(r.target, r.asset_kind): r.rows_added for r in jobs.fleet_maintenance_run(store).collect()}
    assert second == {**first, **{k: 0 for k in first if k[0] != "rejected"}}
    assert store.read("rejected_requests").count() == 4


@pytest.mark.parametrize("done", [0, 1, 2, 3, 4, 5])
def test_resume_after_any_prefix(store, done):
    jobs.fleet_maintenance_run(store, steps=jobs.RUN_STEPS[:done], run_id="night")
    jobs.dedupe_event_table(store)
    jobs.init_aircraft_event_single(store, 2, 10)  # another job, whose rows are not the run's
    added = jobs.resume_after_stop(store, "night")
    ev = {tuple(r)[1:4] for r in added.where("target = 'maintenance_event'").collect()}
    ln = {tuple(r)[1:] for r in added.where("target = 'event_effectivity_mapping'").collect()}
    want_ev = {e[:3] for e in EXPECTED["init_aircraft_events"] | EXPECTED["init_component_events"]}
    assert ev == want_ev
    assert ln == EXPECTED["map_aircraft_effectivity"] | EXPECTED["map_component_effectivity"]
    assert added.count() == len(want_ev) + len(ln)  # nothing doubled
    assert jobs.resume_after_stop(store, "night").count() == added.count()


def test_single_pair_entry_points(store):
    assert rows(jobs.init_aircraft_event_single(store, 1, 11)) == {("AC", 11, 1, "DO")}
    assert rows(jobs.map_aircraft_effectivity_single(store, 1, 11)) == {("AC", 11, 1, 100), ("AC", 11, 1, 101)}
    assert jobs.init_aircraft_event_single(store, 1, 11).count() == 0
    # An invalid pair returns nothing and is quarantined with its reason.
    assert jobs.init_component_event_single(store, 1, 11).count() == 0
    assert jobs.init_aircraft_event_single(store, None, 10).count() == 0
    held = rows(store.read("rejected_requests"))
    assert ("ROTABLE", 11, 1, "unknown_asset") in held
    assert ("AC", 10, None, "null_key") in held


def test_bulk_equals_union_of_single_pairs(spark, scratch):
    from tests.golden import ROWS

    bulk = TableStore(spark, f"{scratch}/bulk", seed=write_seed(spark, f"{scratch}/seed1"))
    single = TableStore(spark, f"{scratch}/single", seed=write_seed(spark, f"{scratch}/seed2"))
    want = rows(jobs.init_events_job(bulk, AC))
    got = set()
    for _, docno, asset in ROWS["aircraft_requests"][1]:
        got |= rows(jobs.init_aircraft_event_single(single, docno, asset))
    assert got == want
