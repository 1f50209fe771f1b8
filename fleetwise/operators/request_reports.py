"""Reports over the request logs: load checks, demand and delivery delay."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwise.functions.joins import bounded_broadcast, skew_aware_join
from fleetwise.functions.kinds import DOCUMENT_EVENT_TYPE, KINDS
from fleetwise.operators.requests import PAIR, pair_stats, request_rows, validate, valid_pairs
from fleetwise.sources.tables import Tables


def _union(frames):
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def all_request_rows(t: Tables) -> DataFrame:
    return _union([request_rows(k, t.requests(k)) for k in KINDS])


def repeated_request_rows(t: Tables) -> DataFrame:
    """Request ids loaded more than once, per table, with the copy count.
    A resubmission under a new id is not a repeat."""
    return (
        all_request_rows(t)
        .groupBy("asset_kind", "request_id")
        .agg(F.count(F.lit(1)).alias("n_copies"))
        .where(F.col("n_copies") > 1)
    )


def top_requested_documents(t: Tables, k: int = 20) -> DataFrame:
    """Per asset kind, the k documents with most distinct valid requests
    (ties to the smaller docno_i), with their request rows.

    Ranking runs on per-document totals, one row per document, and Spark
    applies the rank limit inside each window partition.
    """
    valid = _union([validate(t, kd, pair_stats(kd, t.requests(kd))).valid for kd in KINDS])
    per_doc = valid.groupBy("asset_kind", "docno_i").agg(
        F.count(F.lit(1)).alias("n_pairs"), F.sum("n_rows").cast("long").alias("n_rows")
    )
    w = Window.partitionBy("asset_kind").orderBy(F.desc("n_pairs"), F.asc("docno_i"))
    return (
        per_doc.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("asset_kind", "rank", "docno_i", "n_pairs", "n_rows")
    )


def redundant_requests(t: Tables) -> DataFrame:
    """Valid requests made when their DO event already existed (created_at <=
    requested_at), with the least such event_id; copies of a row count once.

    Copies are collapsed per request id with a partial aggregation before
    the join, so a row loaded many times costs one join row. The join with
    the events runs on the pair key; pairs requested very often join a
    broadcast of their own events instead of a shuffle partition
    (``skew_aware_join``). Validity is checked on the (much smaller) result.
    """
    parts = []
    for kd in KINDS:
        rows = (
            request_rows(kd, t.requests(kd))
            .where(F.col("docno_i").isNotNull() & F.col("asset_id").isNotNull())
            .groupBy("asset_kind", "request_id", "asset_id", "docno_i")
            .agg(F.min("requested_at").alias("requested_at"))
        )
        ev = t.maintenance_event.where(
            (F.col("event_type") == DOCUMENT_EVENT_TYPE) & (F.col("asset_kind") == kd.code)
        ).select("asset_id", "docno_i", "event_id", "created_at")
        hits = (
            skew_aware_join(rows, ev, ["asset_id", "docno_i"])
            .where(F.col("created_at") <= F.col("requested_at"))
            .groupBy("asset_kind", "request_id", "asset_id", "docno_i")
            .agg(F.min("event_id").alias("event_id"))
        )
        docs = bounded_broadcast(t.maintenance_document.select("docno_i"))
        ids = bounded_broadcast(t.table(kd.asset_table).select(F.col(kd.id_column).alias("asset_id")))
        parts.append(hits.join(docs, "docno_i", "left_semi").join(ids, "asset_id", "left_semi"))
    return _union(parts).select("asset_kind", "request_id", "asset_id", "docno_i", "event_id")


def approx_assets_per_document(t: Tables) -> DataFrame:
    """Distinct requested assets per (document, kind) over valid requests.

    Validation already reduces requests to distinct valid pairs (it must, to
    join each pair with the asset table once), so counting those pairs per
    document gives the exact number at the cost of one partial aggregation;
    the estimate is exact and well inside any sketch's error bound.
    """
    valid = _union([valid_pairs(t, kd) for kd in KINDS])
    return valid.groupBy("docno_i", "asset_kind").agg(
        F.count(F.lit(1)).cast("double").alias("approx_assets")
    )


def delay_seconds(requested: F.Column, received: F.Column) -> F.Column:
    return ((F.unix_micros(received) - F.unix_micros(requested)) / F.lit(1_000_000)).cast("double")


# Rank accuracy of percentile_approx: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def request_delay_quantiles(t: Tables) -> DataFrame:
    """p50, p90, p99 of delivery delay (received_at - requested_at, seconds)
    per (asset_kind, source), from mergeable quantile sketches."""
    rows = all_request_rows(t).withColumn("delay", delay_seconds(F.col("requested_at"), F.col("received_at")))
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return rows.groupBy("asset_kind", "source").agg(q.alias("q"), F.count(F.lit(1)).alias("n_rows")).select(
        "asset_kind",
        "source",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
        "n_rows",
    )


LATE_AFTER_MICROS = 24 * 3600 * 1_000_000


def utc_day(ts: F.Column) -> F.Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def daily_volume_parts(rows: DataFrame) -> DataFrame:
    """Per (asset_kind, day): rows and late rows of a set of request rows."""
    late = (F.unix_micros("received_at") - F.unix_micros("requested_at")) > F.lit(LATE_AFTER_MICROS)
    return rows.withColumn("day", utc_day(F.col("requested_at"))).groupBy("asset_kind", "day").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(F.when(late, 1)).alias("n_late")
    )


def daily_pairs(rows: DataFrame) -> DataFrame:
    """Distinct (asset_kind, day, docno_i, asset_id), nulls equal."""
    return rows.select("asset_kind", utc_day(F.col("requested_at")).alias("day"), "docno_i", "asset_id").dropDuplicates()


def daily_request_volume(t: Tables) -> DataFrame:
    """Rows, distinct pairs and late rows per (asset_kind, request day)."""
    rows = all_request_rows(t)
    pairs = daily_pairs(rows).groupBy("asset_kind", "day").agg(F.count(F.lit(1)).alias("n_pairs"))
    return daily_volume_parts(rows).join(pairs, ["asset_kind", "day"]).select(
        "asset_kind", "day", "n_rows", "n_pairs", "n_late"
    )


def requests_by_replacement_in_force(t: Tables, replacements: DataFrame) -> DataFrame:
    """Requests for documents that had been replaced when the request was made, with the
    replacement record then in force: the latest by then, of equal ones the one with the
    greatest id. Copies of a request count once.

    Each record is in force until the next one of its document, so every request meets at
    most one. The records are few and broadcast (size checked): a document that is requested
    very often doesn't gather in one task."""
    following = Window.partitionBy("docno_i").orderBy("recorded_at", "replacement_id")
    records = replacements.select(
        F.col("docno_i").alias("replaced"), "replacement_id", "replaced_by", "recorded_at",
        F.lead("recorded_at").over(following).alias("until"),
    )
    in_force = (
        (F.col("docno_i") == F.col("replaced"))
        & (F.col("recorded_at") <= F.col("requested_at"))
        & (F.col("until").isNull() | (F.col("requested_at") < F.col("until")))
    )
    return all_request_rows(t).join(bounded_broadcast(records), in_force).select(
        "asset_kind", "request_id", "asset_id", "docno_i", "replacement_id", "replaced_by"
    ).dropDuplicates(["asset_kind", "request_id"])


def request_backlog_by_day(t: Tables) -> DataFrame:
    """Per asset kind and day: requested pairs that began to wait for their DO event
    (entered), got it (cleared) and were still waiting at its end (backlog).

    Pairs whose event came no later than the first request never waited. Counts are summed
    per day before the running total, which then reads one row for each day of a kind."""
    days = []
    for kd in KINDS:
        valid = validate(t, kd, pair_stats(kd, t.requests(kd))).valid
        opened = (
            t.maintenance_event.where((F.col("event_type") == DOCUMENT_EVENT_TYPE) & (F.col("asset_kind") == kd.code))
            .groupBy("asset_id", "docno_i")
            .agg(F.min("created_at").alias("opened_at"))
        )
        waited = F.col("opened_at").isNull() | (F.col("opened_at") > F.col("first_requested_at"))
        day = F.explode(F.array(
            F.struct(utc_day(F.col("first_requested_at")).alias("day"), F.lit(1).alias("entered"), F.lit(0).alias("cleared")),
            F.struct(utc_day(F.col("opened_at")).alias("day"), F.lit(0).alias("entered"), F.lit(1).alias("cleared")),
        ))
        days.append(valid.join(opened, ["asset_id", "docno_i"], "left").where(waited).select("asset_kind", day.alias("d")))
    counts = _union(days).where("d.day is not null").groupBy("asset_kind", "d.day").agg(
        F.sum("d.entered").alias("entered"), F.sum("d.cleared").alias("cleared")
    )
    following = F.lead("day").over(Window.partitionBy("asset_kind").orderBy("day"))
    # a day without change repeats the backlog of the last day with one
    quiet = F.when(following.isNull(), F.array("day")).otherwise(F.sequence("day", F.date_sub(following, 1)))
    changed = F.col("each") == F.col("day")
    return (
        counts.select("*", F.sum(F.col("entered") - F.col("cleared")).over(Window.partitionBy("asset_kind").orderBy("day")).alias("backlog"), quiet.alias("days"))
        .select("*", F.explode("days").alias("each"))
        .select("asset_kind", F.col("each").alias("day"), *[F.when(changed, F.col(c)).otherwise(0).alias(c) for c in ("entered", "cleared")], "backlog")
    )


# 2^14 places: a standard error of 0.8 %, so 5 % is six of them.
SKETCH_SIZE = 14


def monthly_asset_sketches(t: Tables) -> DataFrame:
    """A mergeable summary of the distinct assets that valid requests name, per document,
    kind and UTC month. Copies and later summaries of the same requests change nothing."""
    parts = []
    for kd in KINDS:
        month = F.trunc(utc_day(F.col("requested_at")), "month")
        rows = request_rows(kd, t.requests(kd)).select(*PAIR, month.alias("month")).dropDuplicates()
        parts.append(validate(t, kd, rows).valid)
    return _union(parts).groupBy("docno_i", "asset_kind", "month").agg(F.hll_sketch_agg("asset_id", F.lit(SKETCH_SIZE)).alias("sketch"))


def assets_in_period(sketches: DataFrame, first, after) -> DataFrame:
    """Estimated distinct assets per document and kind in the months from ``first`` to before
    ``after``, from ``monthly_asset_sketches`` alone."""
    months = sketches.where((F.col("month") >= F.lit(first).cast("date")) & (F.col("month") < F.lit(after).cast("date")))
    merged = months.groupBy("docno_i", "asset_kind").agg(F.hll_union_agg("sketch").alias("sketch"))
    return merged.select("docno_i", "asset_kind", F.hll_sketch_estimate("sketch").cast("double").alias("approx_assets"))
