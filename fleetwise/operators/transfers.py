"""Work that belongs to superseded documents and moves to those that replace them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwise.functions.joins import bounded_broadcast
from fleetwise.functions.kinds import DOCUMENT_EVENT_TYPE, KINDS
from fleetwise.functions.stored import stored
from fleetwise.operators.documents import superseding_links
from fleetwise.operators.effectivity import match_effectivity
from fleetwise.operators.events import missing_events
from fleetwise.operators.maintenance import PENDING_STATUSES
from fleetwise.operators.requests import PAIR, distinct_pairs, validate
from fleetwise.sources.tables import Tables


def moved_to(work: DataFrame) -> DataFrame:
    """The distinct (asset_kind, asset_id, docno_i) that ``work`` moves to."""
    return work.select("asset_kind", "asset_id", F.col("new_docno_i").alias("docno_i")).distinct()


def links_of(t: Tables, pairs: DataFrame) -> DataFrame:
    """The links of distinct pairs of both kinds to the rules that apply."""
    return reduce(
        DataFrame.unionByName,
        [match_effectivity(t, k, pairs.where(F.col("asset_kind") == k.code)) for k in KINDS],
    )


def superseded_work(t: Tables, replacements: DataFrame, moved: DataFrame) -> DataFrame:
    """Pending requests (source 'request') and open or deferred events ('event') of
    superseded documents, with the document that takes each over (new_docno_i), whether that
    has an event for the asset already (had_event) and how many of its rules apply (n_rules).

    Pairs in ``moved`` were moved before and are left out. Only documents whose chain of
    replacements ends at one in force count. The catalog is small, so requests and events of
    other documents are dropped by a broadcast before any shuffle."""
    ends = superseding_links(t.maintenance_document, replacements).where("outcome = 'replaced'")
    ends = bounded_broadcast(ends.select("docno_i", F.col("final_docno_i").alias("new_docno_i")).distinct())
    parts = []
    for k in KINDS:
        requested = distinct_pairs(k, t.requests(k)).join(ends, "docno_i", "left_semi")
        pending = missing_events(t, k, validate(t, k, requested).valid)
        events = t.maintenance_event.where(
            (F.col("event_type") == DOCUMENT_EVENT_TYPE) & (F.col("asset_kind") == k.code)
        ).join(ends, "docno_i", "left_semi")
        first = events.groupBy(*PAIR).agg(F.min(F.struct("event_id", "status")).alias("first"))
        still_open = first.where(F.col("first.status").isin(*PENDING_STATUSES)).join(t.assets(k), "asset_id", "left_semi")
        parts += [x.select(*PAIR, F.lit(source).alias("source")) for x, source in ((pending, "request"), (still_open, "event"))]
    work = stored(reduce(DataFrame.unionByName, parts).join(moved, PAIR, "left_anti").join(ends, "docno_i"))
    targets = moved_to(work)
    known = t.document_events().join(targets, PAIR, "left_semi").distinct().withColumn("had_event", F.lit(True))
    rules = links_of(t, targets).groupBy(*PAIR).agg(F.count(F.lit(1)).alias("n_rules"))
    target = targets.join(known, PAIR, "left").join(rules, PAIR, "left").withColumnRenamed("docno_i", "new_docno_i")
    return work.join(target, ["asset_kind", "asset_id", "new_docno_i"]).select(
        *PAIR, "new_docno_i", "source", F.coalesce("had_event", F.lit(False)).alias("had_event"),
        F.coalesce("n_rules", F.lit(0)).cast("long").alias("n_rules"),
    )
