"""Moving work from superseded documents to those that replace them.

The job changes three tables, and can stop between any two writes. So it first commits what
it is going to move, as one batch of ``transferred_work``. Every later write follows from
that batch alone and does nothing if it was done already; the last one marks the batch as
finished. A new run finishes what earlier ones left before it looks for more work."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwise.functions.joins import bounded_broadcast
from fleetwise.functions.kinds import DOCUMENT_EVENT_TYPE
from fleetwise.functions.stored import stored
from fleetwise.operators.effectivity import LINK
from fleetwise.operators.maintenance import PENDING_STATUSES
from fleetwise.operators.requests import PAIR
from fleetwise.operators.transfers import links_of, moved_to, superseded_work
from fleetwise.plans.jobs import WRITER, append_events, link_rows
from fleetwise.sources.store import TableStore

TRANSFERRED = "TRANSFERRED"  # the status of events whose work has moved


def _with_closed(events: DataFrame, moved: DataFrame) -> DataFrame:
    """``events`` with the open and deferred ones of the ``moved`` pairs closed."""
    moved = moved.select(*PAIR, F.lit(True).alias("moved")).distinct()
    closed = F.col("moved") & (F.col("event_type") == DOCUMENT_EVENT_TYPE) & F.col("status").isin(*PENDING_STATUSES)
    rows = events.join(bounded_broadcast(moved), PAIR, "left")
    return rows.withColumn("status", F.when(closed, TRANSFERRED).otherwise(F.col("status"))).select(events.columns)


def _finish(store: TableStore, run_id: str, by: str) -> None:
    """Everything that follows from the batch ``run_id`` of moved work."""
    work = store.read_batch("transferred_work", run_id)
    targets = stored(moved_to(work))
    append_events(store, targets.join(store.tables().document_events(), PAIR, "left_anti"), by, f"{run_id}-moved")
    from_events = work.where("source = 'event'")
    if not from_events.isEmpty():
        store.rewrite("maintenance_event", lambda: _with_closed(store.read("maintenance_event"), from_events))
    links = links_of(store.tables(), targets).join(store.read("event_effectivity_mapping"), LINK, "left_anti")
    store.append("event_effectivity_mapping", link_rows(links, by), f"{run_id}-moved")


def transfer_superseded_work(store: TableStore, by: str = WRITER) -> DataFrame:
    """Move the pending requests and open events of superseded documents: open the missing
    events of the replacements, link them, and close the old ones. Returns the moved pairs,
    with those of an earlier run that had stopped. Run one transfer at a time."""
    runs = [tag for _, tag in store.state("transferred_work")]
    runs = [run for run in runs if not store.has_batch("event_effectivity_mapping", f"{run}-moved")]
    for run in runs:
        _finish(store, run, by)
    run_id = uuid.uuid4().hex
    moved = store.read("transferred_work").select(*PAIR)
    work = superseded_work(store.tables(), store.read("document_replacement"), moved)
    store.append("transferred_work", work, run_id)
    _finish(store, run_id, by)
    return reduce(DataFrame.unionByName, [store.read_batch("transferred_work", run) for run in [*runs, run_id]])
