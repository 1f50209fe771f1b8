"""Request validation.

A request names a document and an asset. It is valid when both numbers are
non-null, the document exists in maintenance_document and the asset exists
in the fleet table of its kind; document status does not matter. Invalid
requests are reported once per distinct (asset_kind, asset_id, docno_i) with
the first reason that applies: null_key, unknown_document, unknown_asset.

Requests are collapsed to distinct pairs before any join. The aggregation is
partial (map-side), so repeated rows and a document that holds a large share
of the log are combined before the shuffle, and the joins then see each pair
once. Lookup keys are made distinct, so repeated ones never multiply a request.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from fleetwise.functions.joins import bounded_broadcast, fits_broadcast, narrowed
from fleetwise.functions.kinds import KINDS, AssetKind
from fleetwise.sources.tables import Tables

PAIR = ["asset_kind", "asset_id", "docno_i"]

NULL_KEY = "null_key"
UNKNOWN_DOCUMENT = "unknown_document"
UNKNOWN_ASSET = "unknown_asset"


def request_rows(kind: AssetKind, requests: DataFrame) -> DataFrame:
    """Request rows in the common shape: asset_kind, asset_id, docno_i,
    request_id, requested_at, received_at, source."""
    return requests.select(
        F.lit(kind.code).alias("asset_kind"),
        F.col(kind.id_column).alias("asset_id"),
        "docno_i",
        "request_id",
        "requested_at",
        "received_at",
        "source",
    )


def distinct_pairs(kind: AssetKind, requests: DataFrame) -> DataFrame:
    """Distinct (asset_kind, asset_id, docno_i) of a request table; nulls equal."""
    return request_rows(kind, requests).select(*PAIR).dropDuplicates()


def pair_counts(kind: AssetKind, requests: DataFrame) -> DataFrame:
    """Request rows (n_rows) per distinct pair, in one partial aggregation."""
    return request_rows(kind, requests).groupBy(*PAIR).agg(F.count(F.lit(1)).alias("n_rows"))


def pair_stats(kind: AssetKind, requests: DataFrame) -> DataFrame:
    """Per distinct pair: n_rows (all rows), n_requests (distinct request_id)
    and first_requested_at.

    Two partial aggregations: first per (pair, request_id), which collapses
    copies of one row, then per pair. Both combine map-side.
    """
    per_request = (
        request_rows(kind, requests)
        .groupBy(*PAIR, "request_id")
        .agg(F.count(F.lit(1)).alias("n"), F.min("requested_at").alias("t"))
    )
    return per_request.groupBy(*PAIR).agg(
        F.sum("n").cast("long").alias("n_rows"),
        F.count("request_id").alias("n_requests"),
        F.min("t").alias("first_requested_at"),
    )


@dataclass(frozen=True)
class Validated:
    """A request pair table split into valid pairs and rejected pairs."""

    valid: DataFrame  # the input columns
    rejected: DataFrame  # the input columns plus ``reason``


def checked(t: Tables, kind: AssetKind, pairs: DataFrame, few: bool = False) -> DataFrame:
    """Distinct request pairs (asset_kind, asset_id, docno_i, ...) with the
    ``reason`` for which each is rejected; null for a valid one.

    Document and asset are looked up once each. Documents are a small catalog
    and are broadcast, as are assets when their count is bounded; otherwise the
    assets are joined with a shuffle on asset_id, where each asset meets at most
    one row per document. ``few``: the pairs are few (a micro-batch, one
    request; at most ``BROADCAST_MAX_ROWS``), so the asset table is narrowed to
    them by broadcast and never shuffled.
    """
    docs = t.maintenance_document.select("docno_i")
    assets = t.table(kind.asset_table).select(F.col(kind.id_column).alias("asset_id"))
    if few:
        assets = narrowed(assets, pairs, ["asset_id"], proven_small=True)
    small = few or fits_broadcast(assets)
    assets = assets.dropDuplicates().withColumn("known_asset", F.lit(True))
    reason = (
        F.when(F.col("docno_i").isNull() | F.col("asset_id").isNull(), NULL_KEY)
        .when(F.col("known_document").isNull(), UNKNOWN_DOCUMENT)
        .when(F.col("known_asset").isNull(), UNKNOWN_ASSET)
    )
    return (
        pairs.join(bounded_broadcast(docs.dropDuplicates().withColumn("known_document", F.lit(True))), "docno_i", "left")
        .join(F.broadcast(assets) if small else assets, "asset_id", "left")
        .select(*pairs.columns, reason.alias("reason"))
    )


def divided(rows: DataFrame) -> Validated:
    """The result of ``checked``, split."""
    return Validated(rows.where(F.col("reason").isNull()).drop("reason"), rows.where(F.col("reason").isNotNull()))


def validate(t: Tables, kind: AssetKind, pairs: DataFrame) -> Validated:
    """Split distinct request pairs into valid and rejected, keeping any extra
    columns of ``pairs``. To use both, write the result of ``checked`` first."""
    return divided(checked(t, kind, pairs))


def validate_requests(t: Tables, kind: AssetKind, requests: DataFrame | None = None) -> Validated:
    """Distinct request pairs of a request table (the kind's log by default),
    split into valid and rejected (with reason)."""
    reqs = t.requests(kind) if requests is None else requests
    return validate(t, kind, distinct_pairs(kind, reqs))


def valid_pairs(t: Tables, kind: AssetKind, requests: DataFrame | None = None) -> DataFrame:
    """Distinct valid (asset_kind, asset_id, docno_i) of a request table."""
    return validate_requests(t, kind, requests).valid


def rejected_pairs(t: Tables, kind: AssetKind, requests: DataFrame | None = None) -> DataFrame:
    """Distinct invalid pairs with their reason."""
    return validate_requests(t, kind, requests).rejected.select(*PAIR, "reason")


def rejected_requests(t: Tables) -> DataFrame:
    """Every distinct unresolvable request of both request tables, with reason."""
    a, b = (rejected_pairs(t, k) for k in KINDS)
    return a.unionByName(b)


def valid_requests(t: Tables) -> DataFrame:
    """Distinct valid requests of both tables with n_rows, n_requests and
    first_requested_at. Statistics are aggregated before validation, so the
    joins see one row per pair."""
    a, b = (validate(t, k, pair_stats(k, t.requests(k))).valid for k in KINDS)
    return a.unionByName(b)


def request_validation_summary(t: Tables) -> DataFrame:
    """Request rows and distinct pairs per (asset_kind, outcome)."""
    a, b = (checked(t, k, pair_counts(k, t.requests(k))) for k in KINDS)
    return a.unionByName(b).groupBy("asset_kind", F.coalesce("reason", F.lit("valid")).alias("outcome")).agg(
        F.sum("n_rows").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_pairs")
    )


SINGLE_REQUEST_SCHEMA = {
    k.code: StructType(
        [StructField("request_id", LongType()), StructField("docno_i", LongType()),
         StructField(k.id_column, LongType())]
    )
    for k in KINDS
}


def single_request(spark: SparkSession, kind: AssetKind, docno_i, asset_id) -> DataFrame:
    """A one-row request table binding the parameters (p_docno_i, asset
    number), so the single-pair entry points run the bulk plans unchanged."""
    row = (None, None if docno_i is None else int(docno_i), None if asset_id is None else int(asset_id))
    schema = SINGLE_REQUEST_SCHEMA[kind.code]
    df = spark.createDataFrame([row], schema)
    return df.select(
        "request_id",
        "docno_i",
        kind.id_column,
        F.lit(None).cast("timestamp").alias("requested_at"),
        F.lit(None).cast("timestamp").alias("received_at"),
        F.lit(None).cast(StringType()).alias("requested_by"),
        F.lit(None).cast(StringType()).alias("source"),
        F.lit(None).cast(StringType()).alias("note"),
    )
