"""Initialization of document-type (DO) maintenance events.

For every distinct valid (document, asset) request that has no DO event yet,
one new event (asset_kind, asset_id, docno_i, 'DO'). Existing events count
however often their key repeats; events of other types, or of the other
asset kind with an equal number, do not count. The operators return the new
rows and write nothing; ``fleetwise.plans`` appends them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwise.functions.joins import bounded_broadcast, narrowed
from fleetwise.functions.kinds import AC, DOCUMENT_EVENT_TYPE, KINDS, ROTABLE, AssetKind
from fleetwise.operators.maintenance import RETIRED_DOCUMENT_STATUSES
from fleetwise.operators.requests import PAIR, validate, validate_requests
from fleetwise.sources.tables import Tables

EVENT_COLUMNS = ["asset_kind", "asset_id", "docno_i", "event_type"]


def missing_events(t: Tables, kind: AssetKind, valid: DataFrame, few: DataFrame | None = None) -> DataFrame:
    """Valid pairs without a DO event of their kind (anti join on the natural
    key; the event side is filtered to the kind and DO in the scan).

    ``few``: the request pairs when they are few (a micro-batch, one
    request; at most ``BROADCAST_MAX_ROWS``). The event table is then first
    narrowed to their keys through a broadcast instead of being shuffled.
    """
    existing = t.document_events(kind).select("asset_id", "docno_i")
    if few is not None:
        existing = narrowed(existing, few, ["asset_id", "docno_i"], proven_small=True)
    return valid.join(existing, ["asset_id", "docno_i"], "left_anti")


def init_events(t: Tables, kind: AssetKind, requests: DataFrame | None = None) -> DataFrame:
    """New DO events for a request table of one kind (the kind's log by default)."""
    valid = validate_requests(t, kind, requests).valid
    return missing_events(t, kind, valid).select(
        *PAIR, F.lit(DOCUMENT_EVENT_TYPE).alias("event_type")
    )


def init_aircraft_events(t: Tables, requests: DataFrame | None = None) -> DataFrame:
    return init_events(t, AC, requests)


def init_component_events(t: Tables, requests: DataFrame | None = None) -> DataFrame:
    return init_events(t, ROTABLE, requests)


def pending_requests_by_document(t: Tables) -> DataFrame:
    """Per (docno_i, asset_kind): requested DO events still missing and the
    earliest request time over all request rows of those pairs."""
    parts = []
    for k in KINDS:
        reqs = t.requests(k)
        firsts = (
            reqs.select(
                F.lit(k.code).alias("asset_kind"),
                F.col(k.id_column).alias("asset_id"),
                "docno_i",
                "requested_at",
            )
            .groupBy(*PAIR)
            .agg(F.min("requested_at").alias("first_requested_at"))
        )
        valid = validate(t, k, firsts).valid
        parts.append(missing_events(t, k, valid))
    pending = parts[0].unionByName(parts[1])
    return pending.groupBy("docno_i", "asset_kind").agg(
        F.count(F.lit(1)).alias("pending"), F.min("first_requested_at").alias("oldest_requested_at")
    )


def retired_document_requests(t: Tables) -> DataFrame:
    """Per document whose status is SUPERSEDED or CANCELLED and asset kind:
    distinct valid requests naming it (n_pairs) and how many of them still
    have no DO event (n_pending), so they can be redirected to the current
    document before events are opened. Document status does not affect the
    initialization jobs themselves."""
    retired = bounded_broadcast(
        t.maintenance_document.where(F.col("status").isin(*RETIRED_DOCUMENT_STATUSES)).select(
            "docno_i", F.col("status").alias("document_status")
        )
    )
    parts = []
    for k in KINDS:
        valid = validate_requests(t, k).valid.join(retired.select("docno_i"), "docno_i", "left_semi")
        pending = missing_events(t, k, valid).withColumn("pending", F.lit(1))
        parts.append(valid.join(pending, PAIR, "left"))
    counts = parts[0].unionByName(parts[1]).groupBy("docno_i", "asset_kind").agg(
        F.count(F.lit(1)).alias("n_pairs"), F.count("pending").alias("n_pending")
    )
    return counts.join(retired, "docno_i").select("docno_i", "asset_kind", "document_status", "n_pairs", "n_pending")
