"""Corrections of several tables, stopped after each of their writes."""

from collections import Counter

import pytest

from fleetwise.operators.audit import type_code_near_misses
from fleetwise.plans import corrections
from fleetwise.sources.store import TableStore

JOBS = {
    "codes": corrections.repair_type_codes,
    "load": lambda store: corrections.withdraw_event_load(store, "batch_loader", "2024-01-01 00:00:00", "2025-01-01 00:00:00"),
}
TABLES = ("aircraft", "effectivity", "maintenance_event", "event_effectivity_mapping")


def contents(store):
    frames = (store.read(n).drop("mapped_at", "mapped_by") for n in TABLES)
    return [Counter(map(tuple, df.collect())) for df in frames]


@pytest.mark.parametrize("name", JOBS)
def test_a_stopped_correction_is_finished_by_the_next(spark, data_dir, scratch, monkeypatch, name):
    job, root, commit = JOBS[name], f"{data_dir}/odd", TableStore._commit
    whole = TableStore(spark, f"{scratch}/whole", seed=root)
    assert job(whole).count() > 0
    want = contents(whole)
    assert job(whole).count() == 0 and contents(whole) == want
    if name == "codes":
        assert type_code_near_misses(whole.tables()).isEmpty()
    store, left = TableStore(spark, f"{scratch}/stopped", seed=root), iter(range(1))

    def commit_once(self, *args):
        if next(left, None) is None:
            raise InterruptedError
        return commit(self, *args)

    monkeypatch.setattr(TableStore, "_commit", commit_once)
    with pytest.raises(InterruptedError):
        job(store)
    monkeypatch.setattr(TableStore, "_commit", commit)
    job(store)
    assert contents(store) == want
