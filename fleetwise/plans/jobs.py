"""The maintenance jobs end to end: validate, quarantine, initialize, link,
commit.

Every job reads the store's current tables, computes only the rows that are
missing, and commits them as one atomic batch (``TableStore.append``). A
rerun therefore adds nothing, and a run that stopped after any subset of its
commits finishes the remaining work when started again: the anti joins skip
whatever an earlier attempt committed.
"""

from __future__ import annotations

import uuid
from itertools import accumulate
from multiprocessing.pool import ThreadPool

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwise.functions.joins import narrowed
from fleetwise.functions.kinds import AC, DOCUMENT_EVENT_TYPE, KINDS, ROTABLE, AssetKind
from fleetwise.functions.stored import stored
from fleetwise.operators.audit import fleet_links
from fleetwise.operators.effectivity import LINK, changed_links, link_requested, map_effectivity, rebuild_mapping
from fleetwise.operators.events import EVENT_COLUMNS, missing_events
from fleetwise.operators.maintenance import RETIRED_DOCUMENT_STATUSES, compact_events
from fleetwise.operators.request_reports import monthly_asset_sketches
from fleetwise.operators.requests import PAIR, checked, distinct_pairs, divided, single_request
from fleetwise.sources.store import TableStore
from fleetwise.sources.tables import check_keys

WRITER = "fleetwise"


def append_events(store: TableStore, new: DataFrame, by: str, tag: str) -> int:
    """Append new events with fresh ids; returns the rows committed.

    The ids are reserved before they are written, so they are unique with any number of
    writers. A row's number is its place in its partition plus the rows of the partitions
    before it."""

    def first_free() -> int:
        top = store.read("maintenance_event").agg(F.max("event_id")).first()[0]
        return 0 if top is None else int(top) + 1

    if not store.has_batch("maintenance_event", tag):
        place = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
        new = stored(new.select("*", F.spark_partition_id().alias("part"), place.alias("place")))
        sizes = sorted(new.groupBy("part").count().collect())  # a row for each partition
        base = store.reserve("event_ids", sum(n for _, n in sizes), first_free) if sizes else 0
        starts = accumulate((n for _, n in sizes), initial=base)
        offsets = store.spark.createDataFrame(
            [(part, start) for (part, _), start in zip(sizes, starts, strict=False)], "part int, start long"
        )
        rows = new.join(F.broadcast(offsets), "part").select(
            (F.col("start") + F.col("place")).alias("event_id"),
            *PAIR,
            F.lit(DOCUMENT_EVENT_TYPE).alias("event_type"),
            F.lit("OPEN").alias("status"),
            F.current_timestamp().alias("created_at"),
            F.lit(by).alias("created_by"),
        )
        store.append("maintenance_event", rows, tag)
    return store.read_batch("maintenance_event", tag).count()


def link_rows(links: DataFrame, by: str) -> DataFrame:
    return links.select(
        *LINK, F.current_timestamp().alias("mapped_at"), F.lit(by).alias("mapped_by")
    )


def quarantine(
    store: TableStore, rejected: DataFrame, tag: str | None = None, few: DataFrame | None = None
) -> str:
    """Append rejected pairs not already quarantined (keys compared null-safe),
    so repeated runs keep one row per rejected pair. ``few``: small request
    pairs to narrow the quarantine table to."""
    held = store.read("rejected_requests")
    if few is not None:
        held = narrowed(held, few, PAIR, null_safe=True, proven_small=True)
    cond = [rejected[c].eqNullSafe(held[c]) for c in PAIR]
    fresh = rejected.join(held.select(*PAIR), cond, "left_anti").select(*PAIR, "reason")
    return store.append("rejected_requests", fresh, tag)


def init_events_job(
    store: TableStore,
    kind: AssetKind,
    requests: DataFrame | None = None,
    tag: str | None = None,
    by: str = WRITER,
    narrow: bool = False,
    pairs: DataFrame | None = None,
) -> DataFrame:
    """Validate requests, quarantine rejects, append missing DO events.

    Returns the appended events (asset_kind, asset_id, docno_i, event_type).
    ``narrow`` marks a request table known to hold at most
    ``BROADCAST_MAX_ROWS`` rows (a micro-batch, one pair): the stored tables
    are then narrowed to its keys by broadcast instead of shuffled. ``pairs``:
    the stored distinct pairs of the requests, if the caller has them.
    """
    t = store.tables()
    tag = tag or uuid.uuid4().hex
    if pairs is None:
        pairs = distinct_pairs(kind, t.requests(kind) if requests is None else requests)
        pairs = stored(pairs) if narrow else pairs
    few = pairs if narrow else None
    v = divided(stored(checked(t, kind, pairs, narrow)))
    quarantine(store, v.rejected.select(*PAIR, "reason"), f"{tag}-{kind.code}", few)
    append_events(store, missing_events(t, kind, v.valid, few), by, tag)
    return store.read_batch("maintenance_event", tag).select(*EVENT_COLUMNS)


def map_effectivity_job(
    store: TableStore,
    kind: AssetKind,
    requests: DataFrame | None = None,
    tag: str | None = None,
    by: str = WRITER,
    narrow: bool = False,
    pairs: DataFrame | None = None,
) -> DataFrame:
    """Append the missing links of requested DO events; returns them. ``narrow`` and
    ``pairs`` are as in ``init_events_job``."""
    t = store.tables()
    tag = tag or uuid.uuid4().hex
    if pairs is None:
        links = map_effectivity(t, kind, requests, narrow)
    else:
        links = link_requested(t, kind, pairs, pairs if narrow else None)
    store.append("event_effectivity_mapping", link_rows(links, by), tag)
    return store.read_batch("event_effectivity_mapping", tag).select(*LINK)


def _single(store, kind, docno_i, asset_id):
    return single_request(store.spark, kind, docno_i, asset_id)


def init_aircraft_event_single(store: TableStore, p_docno_i, p_aircraftno_i) -> DataFrame:
    """Single-pair entry point: the bulk job on a one-row request table, with
    the stored tables narrowed to the pair instead of shuffled."""
    return init_events_job(store, AC, _single(store, AC, p_docno_i, p_aircraftno_i), narrow=True)


def init_component_event_single(store: TableStore, p_docno_i, p_psn) -> DataFrame:
    return init_events_job(store, ROTABLE, _single(store, ROTABLE, p_docno_i, p_psn), narrow=True)


def _map_single(store: TableStore, kind: AssetKind, docno_i, asset_id) -> DataFrame:
    req = _single(store, kind, docno_i, asset_id)
    t = store.tables()
    pairs = distinct_pairs(kind, req)
    rejected = divided(checked(t, kind, pairs, few=True)).rejected
    quarantine(store, rejected, few=pairs)
    return map_effectivity_job(store, kind, req, narrow=True)


def map_aircraft_effectivity_single(store: TableStore, p_docno_i, p_aircraftno_i) -> DataFrame:
    return _map_single(store, AC, p_docno_i, p_aircraftno_i)


def map_component_effectivity_single(store: TableStore, p_docno_i, p_psn) -> DataFrame:
    return _map_single(store, ROTABLE, p_docno_i, p_psn)


# The steps of a whole run, in commit order: events before links.
RUN_STEPS = (
    ("maintenance_event", "AC"),
    ("maintenance_event", "ROTABLE"),
    ("event_effectivity_mapping", "AC"),
    ("event_effectivity_mapping", "ROTABLE"),
    ("rejected", "AC"),
    ("rejected", "ROTABLE"),
)


def fleet_maintenance_run(
    store: TableStore, steps=RUN_STEPS, run_id: str | None = None, by: str = WRITER
) -> DataFrame:
    """Load and check all tables, initialize DO events for both request
    tables, append them, link the requested events on the updated tables,
    append the links, quarantine rejects. Returns (target, asset_kind,
    rows_added) for the steps run.

    Each step commits one batch tagged ``{run_id}-{target}-{kind}``, so a
    step retried within a run is skipped once committed, and a new run
    skips committed work through the anti joins. ``steps`` selects a prefix
    or subset, e.g. to finish part of a run.
    """
    spark = store.spark
    run_id = run_id or uuid.uuid4().hex
    t = store.tables()
    check_keys(t)
    validated = {}
    for k in KINDS:
        # One scan of the request log and one lookup of each pair per run.
        validated[k.code] = divided(stored(checked(t, k, distinct_pairs(k, t.requests(k)))))
    counts = []
    for target, code in steps:
        k = AC if code == "AC" else ROTABLE
        tag = f"{run_id}-{target}-{code}"
        if target != "rejected" and store.has_batch(target, tag):
            n = store.read_batch(target, tag).count()
        elif target == "maintenance_event":
            n = append_events(store, missing_events(store.tables(), k, validated[code].valid), by, tag)
        elif target == "event_effectivity_mapping":
            cur = store.tables()
            links = link_requested(cur, k, validated[code].valid)
            n = store.append_new(target, link_rows(links, by), tag)
        else:
            rejected = validated[code].rejected.select(*PAIR, "reason")
            quarantine(store, rejected, tag)
            n = rejected.count()
        counts.append((target, code, n))
    return spark.createDataFrame(counts, "target string, asset_kind string, rows_added long")


def added_rows(store: TableStore, run_id: str) -> DataFrame:
    """Everything that a run appended, across its attempts: event keys
    (effectivity_id null) and link keys."""
    ev = store.added("maintenance_event", f"{run_id}-").where(F.col("event_type") == DOCUMENT_EVENT_TYPE).select(
        F.lit("maintenance_event").alias("target"),
        *PAIR,
        F.lit(None).cast("long").alias("effectivity_id"),
    )
    ln = store.added("event_effectivity_mapping", f"{run_id}-").select(
        F.lit("event_effectivity_mapping").alias("target"), *LINK
    )
    return ev.unionByName(ln)


def resume_after_stop(store: TableStore, run_id: str, by: str = WRITER) -> DataFrame:
    """Finish the interrupted run ``run_id`` (any subset of its batches
    committed, and tables rewritten since or not) and return all rows that its
    attempts added together."""
    fleet_maintenance_run(store, run_id=run_id, by=by)
    return added_rows(store, run_id)


def release_new_documents(store: TableStore, p_from, p_to, by: str = WRITER) -> DataFrame:
    """For documents issued in [p_from, p_to) and neither superseded nor
    cancelled: open the missing DO event of every asset they cover, and store the
    missing links. Returns the added rows, as ``added_rows``."""
    t, run_id = store.tables(), uuid.uuid4().hex
    issued = t.maintenance_document.where(
        (F.col("issued_at") >= F.lit(p_from).cast("timestamp"))
        & (F.col("issued_at") < F.lit(p_to).cast("timestamp"))
        & ~F.coalesce(F.col("status").isin(*RETIRED_DOCUMENT_STATUSES), F.lit(False))
    )
    links = stored(fleet_links(t.with_tables(maintenance_document=issued)))
    for k in KINDS:
        pairs = links.where(F.col("asset_kind") == k.code).select(*PAIR).dropDuplicates()
        append_events(store, missing_events(t, k, pairs), by, f"{run_id}-{k.code}")
    new = links.dropDuplicates().join(t.event_effectivity_mapping, LINK, "left_anti")
    store.append("event_effectivity_mapping", link_rows(new, by), f"{run_id}-links")
    return added_rows(store, run_id)


def init_events_for_window(store: TableStore, p_from, p_to, by: str = WRITER) -> DataFrame:
    """Initialize DO events for requests received in [p_from, p_to) only,
    for both request tables; the filter is pushed into the Parquet scans.
    Returns the appended events of both kinds."""
    t = store.tables()
    run_id = uuid.uuid4().hex
    out = []
    for k in KINDS:
        window = t.requests(k).where(
            (F.col("received_at") >= F.lit(p_from).cast("timestamp"))
            & (F.col("received_at") < F.lit(p_to).cast("timestamp"))
        )
        out.append(init_events_job(store, k, window, tag=f"{run_id}-{k.code}", by=by))
    return out[0].unionByName(out[1])


def summarize_requests(store: TableStore, p_from=None, p_to=None, tag: str | None = None) -> None:
    """Add the requests received in [p_from, p_to), by default all, to the stored monthly
    summaries. Summarizing a request twice changes nothing."""
    t = store.tables()
    requests = {}
    for k in KINDS:
        rows = t.requests(k)
        if p_from is not None:
            rows = rows.where(F.col("received_at") >= F.lit(p_from).cast("timestamp"))
        if p_to is not None:
            rows = rows.where(F.col("received_at") < F.lit(p_to).cast("timestamp"))
        requests[k.requests_table] = rows
    store.append("monthly_assets", monthly_asset_sketches(t.with_tables(**requests)), tag)


def dedupe_event_table(store: TableStore) -> DataFrame:
    """Rewrite maintenance_event with one row per DO natural key (least
    event_id); readers switch atomically. Returns the new table."""
    store.rewrite("maintenance_event", lambda: compact_events(store.read("maintenance_event")))
    return store.read("maintenance_event")


def rebuild_effectivity_mapping(store: TableStore, by: str = WRITER) -> DataFrame:
    """Replace event_effectivity_mapping with the mapping recomputed from all
    DO events and rules; returns its key columns."""
    store.rewrite("event_effectivity_mapping", lambda: link_rows(rebuild_mapping(store.tables()), by))
    return store.read("event_effectivity_mapping").select(*LINK)


def refresh_changed_asset_links(store: TableStore, p_since, by: str = WRITER) -> DataFrame:
    """Correct the stored links of assets changed at or after ``p_since``;
    returns what was added and removed. The mapping is rewritten only when links
    must go."""
    changes = stored(changed_links(store.tables(), p_since))
    gone = changes.where("action = 'remove'").select(*[F.col(c).alias(f"k_{c}") for c in LINK])
    new = link_rows(changes.where("action = 'add'"), by)
    if gone.isEmpty():
        store.append("event_effectivity_mapping", new)
        return changes
    same = [F.col(c).eqNullSafe(F.col(f"k_{c}")) for c in LINK]

    def corrected() -> DataFrame:
        return store.read("event_effectivity_mapping").join(gone, same, "left_anti").unionByName(new)

    store.rewrite("event_effectivity_mapping", corrected)
    return changes


def compact_stream_tables(store: TableStore) -> DataFrame:
    """Merge the small batches that streams append into few files. The mapping and
    the quarantine then hold each key once (of repeated links the earliest); the
    events and the monitor's tables keep their rows. Returns the keys of the first two.

    Batches keep their tags, so a stream that repeats its last batch afterwards
    adds nothing."""
    stamp = ["mapped_at", "mapped_by"]

    def links() -> DataFrame:
        held = store.read("event_effectivity_mapping").groupBy(*LINK)
        return held.agg(F.min(F.struct(F.col("mapped_at").isNull(), *stamp)).alias("first")).select(
            *LINK, *[f"first.{c}" for c in stamp]
        )

    makers = {"event_effectivity_mapping": links, "rejected_requests": lambda: store.read("rejected_requests").dropDuplicates()}
    for name in ("maintenance_event", "request_day_volume", "request_day_pairs"):
        if store.state(name):
            makers[name] = lambda name=name: store.read(name).hint("rebalance")
    with ThreadPool(len(makers)) as pool:  # the tables don't depend on each other
        pool.starmap(store.rewrite, makers.items())
    mapped = store.read("event_effectivity_mapping").select(
        F.lit("event_effectivity_mapping").alias("target"), *LINK, F.lit(None).cast("string").alias("reason")
    )
    rejected = store.read("rejected_requests").select(
        F.lit("rejected_requests").alias("target"), *PAIR, F.lit(None).cast("long").alias("effectivity_id"), "reason"
    )
    return mapped.unionByName(rejected)
