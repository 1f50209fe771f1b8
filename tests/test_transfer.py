"""The transfer of work from superseded documents, whole and stopped after any write."""

from collections import Counter

import pytest

from fleetwise.plans.transfer import transfer_superseded_work
from fleetwise.reference_sql import reference_sql
from fleetwise.sources.store import TableStore
from tests.duck import assert_same, connect
from tests.golden import frame

# Made-up records: 1 -> 2 -> 3 in force; 4 -> 3; 5 is replaced by a cancelled one.
TABLES = {
    "maintenance_document": ("docno_i status", [(1, "SUPERSEDED"), (2, "SUPERSEDED"), (3, None), (4, "SUPERSEDED"), (5, "SUPERSEDED"), (6, "CANCELLED")]),
    "aircraft": ("aircraftno_i type_code serial_no", [(10, "A", 5), (11, "B", 6)]),
    "component": ("psn type_code serial_no", [(10, "P", 5)]),
    "effectivity": (
        "effectivity_id docno_i asset_kind type_code serial_from serial_to",
        [(100, 3, "AC", "A", None, None), (101, 3, "AC", None, 1, 5), (102, 3, "ROTABLE", "Q", None, None)],
    ),
    "aircraft_requests": ("request_id docno_i aircraftno_i", [(1, 1, 10), (2, 4, 10), (3, 1, 99), (4, 5, 10), (5, 1, 10)]),
    "component_requests": ("request_id docno_i psn", [(1, 2, 10)]),
    "maintenance_event": (
        "event_id asset_kind asset_id docno_i event_type status",
        [(1, "AC", 11, 2, "DO", "DEFERRED"), (2, "AC", 11, 2, "DO", "OPEN"), (3, "AC", 11, 3, "DO", "DONE"),
         (4, "ROTABLE", 10, 4, "DO", "DONE"), (5, "AC", 99, 1, "DO", "OPEN"), (6, "AC", 10, 2, "HT", "OPEN")],
    ),
    "event_effectivity_mapping": ("asset_kind asset_id docno_i effectivity_id", [("AC", 10, 3, 100)]),
}
MOVED = {
    ("AC", 10, 1, 3, "request", False, 2), ("AC", 10, 4, 3, "request", False, 2),
    ("AC", 11, 2, 3, "event", True, 0), ("ROTABLE", 10, 2, 3, "request", False, 0),
}


@pytest.fixture
def seed(spark, scratch):
    import datetime as dt

    for name, (columns, rows) in TABLES.items():
        frame(spark, name, columns, rows).coalesce(1).write.parquet(f"{scratch}/seed/{name}.parquet")
    at = dt.datetime(2025, 1, 1)
    columns = "replacement_id docno_i replaced_by recorded_at"
    rows = [(1, 1, 2, at), (2, 2, 3, at), (3, 4, 3, at), (4, 5, 6, at)]
    frame(spark, "document_replacement", columns, rows).write.parquet(f"{scratch}/seed/document_replacement.parquet")
    return f"{scratch}/seed"


def contents(store):
    events = store.read("maintenance_event").select("asset_kind", "asset_id", "docno_i", "event_type", "status")
    links = store.read("event_effectivity_mapping").select("asset_kind", "asset_id", "docno_i", "effectivity_id")
    return [Counter(map(tuple, x.collect())) for x in (events, links, store.read("transferred_work"))]


def test_work_moves_once_wherever_a_run_stops(spark, scratch, seed, monkeypatch):
    whole = TableStore(spark, f"{scratch}/whole", seed=seed)
    assert set(map(tuple, transfer_superseded_work(whole).collect())) == MOVED
    events, links, _ = want = contents(whole)
    assert events["AC", 10, 3, "DO", "OPEN"] == events["ROTABLE", 10, 3, "DO", "OPEN"] == 1
    assert events["AC", 11, 2, "DO", "TRANSFERRED"] == 2 and sum(events.values()) == 8
    assert links == Counter([("AC", 10, 3, 100), ("AC", 10, 3, 101)])
    assert transfer_superseded_work(whole).count() == 0 and contents(whole) == want

    commit = TableStore._commit
    for stop in range(1, 6):  # ids are reserved by a commit as well
        store, left = TableStore(spark, f"{scratch}/{stop}", seed=seed), iter(range(stop))

        def commit_until(self, *args, left=left):
            if next(left, None) is None:
                raise InterruptedError
            return commit(self, *args)

        monkeypatch.setattr(TableStore, "_commit", commit_until)
        with pytest.raises(InterruptedError):
            transfer_superseded_work(store)
            transfer_superseded_work(store)
        monkeypatch.setattr(TableStore, "_commit", commit)
        transfer_superseded_work(store)
        assert contents(store) == want, stop


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_delivered_tables(spark, scratch, data_dir, folder):
    root = f"{data_dir}/{folder}"
    store = TableStore(spark, scratch, seed=root)
    moved = transfer_superseded_work(store)
    assert_same(moved, connect(root), reference_sql("transfer_superseded_work"))
    assert transfer_superseded_work(store).count() == 0
