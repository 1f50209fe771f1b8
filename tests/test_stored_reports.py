"""Reports that are kept in the store and brought up to date from new rows."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from fleetwise.functions.kinds import KINDS
from fleetwise.operators.audit import document_coverage
from fleetwise.operators.request_reports import assets_in_period
from fleetwise.operators.requests import valid_pairs
from fleetwise.plans import coverage, jobs
from fleetwise.sources.store import TableStore
from fleetwise.sources.tables import load_tables
from tests.golden import ROWS, frame


def bag(df):
    return Counter(map(tuple, df.collect()))


def test_coverage_after_each_batch_equals_a_new_count(spark, scratch):
    """Events and links that come before their asset, and assets that change their type."""
    store = TableStore(spark, scratch)
    batches = [
        {"maintenance_event": [(1, "AC", 10, 1, "DO"), (2, "AC", 99, 2, "DO"), (3, "ROTABLE", 10, 1, "HT")]},
        {"aircraft": [(10, "A", 5), (11, "A", 20)], "component": [(10, "P", 5)], "event_effectivity_mapping": [("AC", 11, 1, 100)]},
        {"aircraft": [(10, "B", 5), (99, None, None)], "maintenance_event": [(4, "AC", 11, 1, "DO"), (5, "AC", 11, 1, "DO")]},
        {"component": [(10, "Q", 1), (20, "P", 9)], "event_effectivity_mapping": [("AC", 99, 2, 103)]},
        {},
    ]
    names = [*coverage.DATES]
    columns = {name: ROWS[name][0] for name in names}
    rules = {n: frame(spark, n, *ROWS[n]) for n in ("maintenance_document", "effectivity")}
    so_far = {name: {} for name in names}
    for n, rows in rules.items():
        store.append(n, rows)
    for i, batch in enumerate(batches):
        new = {n: frame(spark, n, columns[n], batch.get(n, [])) for n in names}
        for name, rows in batch.items():
            so_far[name] |= {(r[0] if name in ("aircraft", "component") else r): r for r in rows}
        for _ in range(2):  # a batch that is repeated counts once
            coverage.update_coverage(store, store.tables().with_tables(**new), f"{i}")
        whole = {n: frame(spark, n, columns[n], [*so_far[n].values()]) for n in names}
        want = document_coverage(store.tables().with_tables(**whole))
        assert bag(coverage.stored_coverage(store)) == bag(want), i
    assert coverage.coverage_changed_by(store, "4").count() == 0


def test_an_update_that_stopped_is_repeated(spark, data_dir, scratch, monkeypatch):
    store, append = TableStore(spark, scratch, seed=f"{data_dir}/sf0.001"), TableStore.append
    monkeypatch.setattr(TableStore, "append", lambda s, n, d, t: 1 / 0 if n == "covered_asset" else append(s, n, d, t))
    for again in range(2):
        try:
            coverage.update_coverage(store, store.tables(), "all")
        except ZeroDivisionError:
            monkeypatch.setattr(TableStore, "append", append)
    assert bag(coverage.stored_coverage(store)) == bag(document_coverage(store.tables()))


def test_periods_are_answered_from_monthly_summaries(spark, data_dir, scratch):
    store = TableStore(spark, scratch, seed=f"{data_dir}/sf0.01")
    jobs.summarize_requests(store, p_to="2025-09-01")
    jobs.summarize_requests(store, p_from="2025-08-01")  # some requests twice
    t = load_tables(spark, f"{data_dir}/sf0.01")
    for first, after in ((dt.date(2025, 1, 1), dt.date(2026, 1, 1)), (dt.date(2024, 3, 1), dt.date(2024, 4, 1))):
        exact = Counter()
        for kind in KINDS:
            asked = F.col("requested_at")
            rows = t.requests(kind).where((asked >= F.lit(first).cast("timestamp")) & (asked < F.lit(after).cast("timestamp")))
            exact.update((r.docno_i, r.asset_kind) for r in valid_pairs(t, kind, rows).collect())
        got = {(r.docno_i, r.asset_kind): r.approx_assets for r in assets_in_period(store.read("monthly_assets"), first, after).collect()}
        assert got.keys() == exact.keys() and len(got) > 100
        assert all(abs(got[key] - n) <= 0.05 * n for key, n in exact.items())
