"""Linking DO events to the effectivity rules that apply to their assets.

``map_effectivity`` fills event_effectivity_mapping for requested pairs: for
each distinct valid request whose DO event exists, one row per applicable
rule of the same document and kind, unless the mapping already holds it.
Mapping never creates events, so it runs after initialization.
``rebuild_mapping`` recomputes the whole mapping from the DO events alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwise.functions.applicability import link_rules
from fleetwise.functions.kinds import AC, KINDS, ROTABLE, AssetKind
from fleetwise.functions.joins import bounded_broadcast, narrowed
from fleetwise.operators.requests import distinct_pairs
from fleetwise.sources.tables import Tables

LINK = ["asset_kind", "asset_id", "docno_i", "effectivity_id"]


def with_asset(t: Tables, kind: AssetKind, events: DataFrame, few: DataFrame | None = None) -> DataFrame:
    """Attach the asset's type_code and serial_no; events of missing assets
    drop. ``few``: small request pairs to narrow the asset table to."""
    assets = t.assets(kind)
    if few is not None:
        assets = narrowed(assets, few, ["asset_id"], proven_small=True)
    return events.join(assets, "asset_id", "inner")


def match_effectivity(t: Tables, kind: AssetKind, events: DataFrame, few: DataFrame | None = None) -> DataFrame:
    """Links (asset_kind, asset_id, docno_i, effectivity_id) of DO events of
    one kind to every rule of their document that applies to their asset;
    events whose asset is unknown get none."""
    return link_rules(with_asset(t, kind, events, few), t.rules(kind))


def new_links(t: Tables, kind: AssetKind, links: DataFrame, few: DataFrame | None = None) -> DataFrame:
    """Links not yet stored in event_effectivity_mapping (repeats there are
    fine). ``few``: small request pairs to narrow the mapping to."""
    stored = t.event_effectivity_mapping.where(F.col("asset_kind") == kind.code).select(
        "asset_id", "docno_i", "effectivity_id"
    )
    if few is not None:
        stored = narrowed(stored, few, ["asset_id", "docno_i"], proven_small=True)
    return links.join(stored, ["asset_id", "docno_i", "effectivity_id"], "left_anti")


def link_requested(
    t: Tables, kind: AssetKind, pairs: DataFrame, few: DataFrame | None = None
) -> DataFrame:
    """New mapping rows for distinct request pairs (asset_kind, asset_id,
    docno_i) of one kind.

    Validation: non-null keys and a known document here; the inner join
    with the assets in ``with_asset`` both checks the asset and attaches its
    attributes, so the asset table is joined once. ``few``: the pairs when
    they are few, to narrow the stored tables by broadcast.
    """
    pairs = pairs.where(F.col("docno_i").isNotNull() & F.col("asset_id").isNotNull())
    docs = bounded_broadcast(t.maintenance_document.select("docno_i"))
    valid = pairs.join(docs, "docno_i", "left_semi")
    existing = t.document_events(kind).select("asset_id", "docno_i")
    if few is not None:
        existing = narrowed(existing, few, ["asset_id", "docno_i"], proven_small=True)
    events = valid.join(existing, ["asset_id", "docno_i"], "left_semi")
    return new_links(t, kind, match_effectivity(t, kind, events, few), few).select(*LINK)


def map_effectivity(
    t: Tables, kind: AssetKind, requests: DataFrame | None = None, narrow: bool = False
) -> DataFrame:
    """New mapping rows for a request table of one kind.

    ``t.maintenance_event`` must already hold the events that initialization
    appends; this operator only links events that exist. ``narrow``: the
    requests are few, so the event, asset and mapping tables are narrowed to
    their keys by broadcast instead of shuffled.
    """
    reqs = t.requests(kind) if requests is None else requests
    pairs = distinct_pairs(kind, reqs)
    return link_requested(t, kind, pairs, pairs if narrow else None)


def map_aircraft_effectivity(t: Tables, requests: DataFrame | None = None) -> DataFrame:
    return map_effectivity(t, AC, requests)


def map_component_effectivity(t: Tables, requests: DataFrame | None = None) -> DataFrame:
    return map_effectivity(t, ROTABLE, requests)


def distinct_document_events(t: Tables, kind: AssetKind) -> DataFrame:
    """Distinct DO event keys of one kind (partial aggregation collapses the
    repeated keys that concurrent writers leave)."""
    return t.document_events(kind).dropDuplicates()


def rebuild_mapping(t: Tables) -> DataFrame:
    """The mapping recomputed from scratch: every DO event linked to every rule
    that applies; stored links and requests play no part."""
    parts = [match_effectivity(t, k, distinct_document_events(t, k)) for k in KINDS]
    return parts[0].unionByName(parts[1])


def changed_links(t: Tables, since) -> DataFrame:
    """How the stored links of assets updated at or after ``since`` differ from
    what the rules say now: one row per link, with action 'add' or 'remove'."""
    parts = []
    for k in KINDS:
        changed = t.table(k.asset_table).where(F.col("updated_at") >= F.lit(since).cast("timestamp"))
        ids = changed.select(F.col(k.id_column).alias("asset_id"))
        events = distinct_document_events(t, k).join(ids, "asset_id", "left_semi")
        wanted = match_effectivity(t, k, events).dropDuplicates()
        held = t.event_effectivity_mapping.where(F.col("asset_kind") == k.code)
        held = held.join(ids, "asset_id", "left_semi").select(*LINK).dropDuplicates()
        parts.append(wanted.join(held, LINK, "left_anti").select(F.lit("add").alias("action"), *LINK))
        parts.append(held.join(wanted, LINK, "left_anti").select(F.lit("remove").alias("action"), *LINK))
    return reduce(DataFrame.unionByName, parts)
