"""Audits of events, rules and links against the fleet.

These reports need no requests: they compare stored DO events and links
with what the effectivity rules say about every asset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwise.functions.applicability import (
    applicable_rules,
    applies_to,
    link_rules,
    parts_by_asset,
    rule_columns,
)
from fleetwise.functions.joins import bounded_broadcast
from fleetwise.functions.kinds import AC, DOCUMENT_EVENT_TYPE, KINDS, ROTABLE, AssetKind
from fleetwise.operators.effectivity import LINK, distinct_document_events, with_asset
from fleetwise.operators.requests import PAIR
from fleetwise.sources.tables import Tables


def _union(frames):
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def fleet(t: Tables) -> DataFrame:
    """All assets as (asset_kind, asset_id, type_code, serial_no)."""
    return _union([t.assets(k).select(F.lit(k.code).alias("asset_kind"), "*") for k in KINDS])


def catalog_rules(t: Tables) -> DataFrame:
    """Rules whose document is in maintenance_document."""
    docs = bounded_broadcast(t.maintenance_document.select("docno_i"))
    return t.rules().join(docs, "docno_i", "left_semi")


def unmapped_do_events(t: Tables) -> DataFrame:
    """DO events that no rule links to, with the first reason:
    unknown_asset, no_rule (no rule of the document and kind) or
    no_applicable_rule."""
    parts = []
    for k in KINDS:
        ev = distinct_document_events(t, k)
        ids = t.assets(k).select("asset_id")
        unknown = ev.join(ids, "asset_id", "left_anti").withColumn("reason", F.lit("unknown_asset"))
        known = with_asset(t, k, ev)
        doc_kinds = bounded_broadcast(t.rules(k).select("docno_i").distinct())
        no_rule = known.join(doc_kinds, "docno_i", "left_anti").withColumn("reason", F.lit("no_rule"))
        ruled = known.join(doc_kinds, "docno_i", "left_semi")
        linked = link_rules(ruled, t.rules(k)).select(*PAIR).distinct()
        none_apply = ruled.join(linked, PAIR, "left_anti").withColumn(
            "reason", F.lit("no_applicable_rule")
        )
        parts += [x.select(*PAIR, "reason") for x in (unknown, no_rule, none_apply)]
    return _union(parts)


def mapping_integrity_report(t: Tables) -> DataFrame:
    """Stored links whose event, rule or applicability no longer holds, with
    the first failing check (no_event, no_rule, unknown_asset,
    not_applicable) and the number of stored rows of the link."""
    parts = []
    for k in KINDS:
        m = (
            t.event_effectivity_mapping.where(F.col("asset_kind") == k.code)
            .groupBy(*LINK)
            .agg(F.count(F.lit(1)).alias("n_rows"))
        )
        ev = t.document_events(k).select("asset_id", "docno_i")
        rules = bounded_broadcast(rule_columns(t.rules(k)))
        rule_key = (F.col("effectivity_id") == F.col("r_eff")) & (F.col("docno_i") == F.col("r_docno_i"))
        rk = rules.select(F.col("effectivity_id").alias("r_eff"), "r_docno_i")
        no_event = m.join(ev, ["asset_id", "docno_i"], "left_anti").withColumn("reason", F.lit("no_event"))
        has_event = m.join(ev, ["asset_id", "docno_i"], "left_semi")
        no_rule = has_event.join(rk, rule_key, "left_anti").withColumn("reason", F.lit("no_rule"))
        ruled = has_event.join(rk, rule_key, "left_semi")
        ids = t.assets(k).select("asset_id")
        unknown = ruled.join(ids, "asset_id", "left_anti").withColumn("reason", F.lit("unknown_asset"))
        attrs = with_asset(t, k, ruled).join(
            rules.withColumnRenamed("effectivity_id", "r_eff"), rule_key, "inner"
        )
        not_applicable = attrs.where(~applies_to()).withColumn("reason", F.lit("not_applicable"))
        parts += [x.select(*LINK, "reason", "n_rows") for x in (no_event, no_rule, unknown, not_applicable)]
    return _union(parts)


def by_asset(assets: DataFrame, parts: int) -> DataFrame:
    """Assets hash-partitioned by (asset_kind, asset_id). Joins and
    aggregations keyed by asset then reuse this partitioning, so the
    fleet-wide (asset, rule) rows, often far more than the assets, are never
    shuffled. ``parts`` comes from ``parts_by_asset``: more assets make more
    parts, not larger ones."""
    return assets.repartition(parts, "asset_kind", "asset_id")


def with_documents(assets: DataFrame, keys: DataFrame, name: str, parts: int) -> DataFrame:
    """Attach to each asset the array of documents for which ``keys``
    (asset_kind, asset_id, docno_i) holds a row, as column ``name``.

    The array per asset is bounded by the document catalog. ``keys`` is
    partitioned like the assets, which ``by_asset`` divided into ``parts``.
    """
    docs = by_asset(keys, parts).groupBy("asset_kind", "asset_id").agg(F.collect_set("docno_i").alias(name))
    return assets.join(docs, ["asset_kind", "asset_id"], "left").withColumn(
        name, F.coalesce(F.col(name), F.array().cast("array<bigint>"))
    )


def fleet_links(t: Tables) -> DataFrame:
    """(asset_kind, asset_id, docno_i, effectivity_id) for every asset and
    every catalog rule that applies to it."""
    assets, rules = fleet(t), catalog_rules(t)
    return applicable_rules(by_asset(assets, parts_by_asset(assets, rules)), rules).select(*LINK)


def missing_do_events(t: Tables) -> DataFrame:
    """(asset, document) pairs covered by a catalog rule but without a DO
    event, with the number of applicable rules.

    Each asset carries the documents it already has events for, so the
    existence test is an array lookup next to the rule join; the count per
    (asset, document) aggregates within the asset partitions.
    """
    assets, rules = fleet(t), catalog_rules(t)
    parts = parts_by_asset(assets, rules)
    assets = with_documents(by_asset(assets, parts), t.document_events(), "event_docs", parts)
    links = applicable_rules(assets, rules)
    missing = links.where(~F.array_contains(F.col("event_docs"), F.col("docno_i")))
    return missing.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("n_rules"))


def installed_components(t: Tables) -> DataFrame:
    """Components on a known aircraft, as assets with ``installed_on``."""
    aircraft = bounded_broadcast(t.aircraft.select(F.col("aircraftno_i").alias("installed_on")))
    return t.component.join(aircraft, "installed_on", "left_semi").select(
        F.lit(ROTABLE.code).alias("asset_kind"),
        F.col("psn").alias("asset_id"),
        "type_code",
        "serial_no",
        "installed_on",
    )


def aircraft_work_package(t: Tables) -> DataFrame:
    """Per (aircraft, document): installed components covered by the document
    but lacking a DO event, with their psns ascending.

    Rules are matched and repeats removed where the components are, so an
    aircraft that carries very many of them is spread over all tasks; only its
    missing (component, document) pairs then meet, per document. A list is
    bounded by the components one aircraft carries.
    """
    assets, rules = installed_components(t), catalog_rules(t).where(F.col("asset_kind") == ROTABLE.code)
    parts = parts_by_asset(assets, rules)
    assets = with_documents(assets, t.document_events(ROTABLE), "event_docs", parts)
    # All assets are of one kind, so Spark drops the kind from the keys by which it groups, and
    # a division by kind would not serve them: it would divide the pairs again, by their bytes.
    links = applicable_rules(assets.repartition(parts, "installed_on", "asset_id"), rules)
    missing = (
        links.where(~F.array_contains(F.col("event_docs"), F.col("docno_i")))
        .select("installed_on", *PAIR)
        .dropDuplicates()
        .repartition(parts, "installed_on", "docno_i")
    )
    return missing.groupBy(F.col("installed_on").alias("aircraftno_i"), "docno_i").agg(
        F.count(F.lit(1)).alias("n_components"),
        F.sort_array(F.collect_list("asset_id")).alias("psns"),
    )


def aircraft_document_status(t: Tables) -> DataFrame:
    """Per (aircraft, document): the assets the document is required of (the
    aircraft itself and its installed components), and for how many of them the
    DO event is done, open or not yet opened. The least event_id decides.

    Each asset carries the documents it has events for, so (asset, rule) rows are
    never shuffled; per (aircraft, document) only partial counts are.
    """
    itself = t.assets(AC).select(F.lit(AC.code).alias("asset_kind"), "*", F.col("asset_id").alias("installed_on"))
    events = (
        t.maintenance_event.where(F.col("event_type") == DOCUMENT_EVENT_TYPE)
        .groupBy(*PAIR)
        .agg(F.min(F.struct("event_id", (F.col("status") == "DONE").alias("done"))).alias("first"))
    )
    assets, rules = itself.unionByName(installed_components(t)), catalog_rules(t)
    parts = parts_by_asset(assets, rules)
    assets = with_documents(by_asset(assets, parts), events, "event_docs", parts)
    assets = with_documents(assets, events.where("first.done"), "done_docs", parts)
    required = (
        applicable_rules(assets, rules)
        .select(
            "installed_on",
            *PAIR,
            F.array_contains("event_docs", F.col("docno_i")).alias("has_event"),
            F.array_contains("done_docs", F.col("docno_i")).alias("is_done"),
        )
        .dropDuplicates(["installed_on", *PAIR])
    )
    return required.groupBy(F.col("installed_on").alias("aircraftno_i"), "docno_i").agg(
        F.count(F.lit(1)).alias("required"),
        F.count(F.when(F.col("is_done"), 1)).alias("done"),
        F.count(F.when(F.col("has_event") & ~F.col("is_done"), 1)).alias("open"),
        F.count(F.when(~F.col("has_event"), 1)).alias("not_opened"),
    )


def coverage_counts(t: Tables, assets: DataFrame) -> DataFrame:
    """Per (docno_i, asset_kind) that covers any of ``assets``: how many, of those with a DO
    event, and of those also linked. Each asset brings the documents of its events and links
    as ``event_docs`` and ``link_docs``.

    Covered pairs are made distinct within the asset partitions, and only per-document
    partial counts are shuffled."""
    covered = (
        applicable_rules(assets, catalog_rules(t))
        .select(
            *PAIR,
            F.array_contains(F.col("event_docs"), F.col("docno_i")).alias("has_event"),
            F.array_contains(F.col("link_docs"), F.col("docno_i")).alias("has_link"),
        )
        .dropDuplicates(PAIR)
    )
    return covered.groupBy("docno_i", "asset_kind").agg(
        F.count(F.lit(1)).alias("covered"),
        F.count(F.when(F.col("has_event"), 1)).alias("with_event"),
        F.count(F.when(F.col("has_event") & F.col("has_link"), 1)).alias("linked"),
    )


COVERAGE = ("covered", "with_event", "linked")


def all_covering(t: Tables, counts: DataFrame) -> DataFrame:
    """``counts`` for every catalog (document, kind) with rules, 0 where it has none."""
    base = catalog_rules(t).select("docno_i", "asset_kind").distinct()
    return base.join(counts, ["docno_i", "asset_kind"], "left").select(
        "docno_i", "asset_kind", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in COVERAGE]
    )


def document_coverage(t: Tables) -> DataFrame:
    """Per catalog (document, kind) with rules: assets covered, of those with
    a DO event, and of those also linked."""
    assets = fleet(t)
    parts = parts_by_asset(assets, catalog_rules(t))
    assets = with_documents(by_asset(assets, parts), t.document_events(), "event_docs", parts)
    assets = with_documents(assets, t.event_effectivity_mapping.select(*PAIR), "link_docs", parts)
    return all_covering(t, coverage_counts(t, assets))


def rule_match_counts(t: Tables) -> DataFrame:
    """Per rule: fleet assets it applies to and distinct stored events linked
    with it; rules matching nothing show 0."""
    rules = t.rules()
    matched = (
        applicable_rules(fleet(t), rules).groupBy("effectivity_id").agg(F.count(F.lit(1)).alias("matched_assets"))
    )
    linked = (
        t.event_effectivity_mapping.select("effectivity_id", *PAIR)
        .distinct()
        .groupBy("effectivity_id")
        .agg(F.count(F.lit(1)).alias("linked_rows"))
    )
    return (
        rules.select("effectivity_id", "docno_i", "asset_kind")
        .join(matched, "effectivity_id", "left")
        .join(linked, "effectivity_id", "left")
        .select(
            "effectivity_id",
            "docno_i",
            "asset_kind",
            F.coalesce("matched_assets", F.lit(0)).cast("long").alias("matched_assets"),
            F.coalesce("linked_rows", F.lit(0)).cast("long").alias("linked_rows"),
        )
    )


def invalid_effectivity_rules(t: Tables) -> DataFrame:
    """Rules that can never link an event, with the first failing check:
    unknown_document, bad_kind, inverted_range, unknown_type."""
    docs = bounded_broadcast(t.maintenance_document.select("docno_i").distinct().withColumn("doc_ok", F.lit(True)))
    types = bounded_broadcast(
        fleet(t).where(F.col("type_code").isNotNull())
        .select("asset_kind", "type_code").distinct().withColumn("type_ok", F.lit(True))
    )
    r = t.effectivity.join(docs, "docno_i", "left").join(types, ["asset_kind", "type_code"], "left")
    reason = (
        F.when(F.col("doc_ok").isNull(), "unknown_document")
        .when(~F.coalesce(F.col("asset_kind").isin(AC.code, ROTABLE.code), F.lit(False)), "bad_kind")
        .when(F.col("serial_from") > F.col("serial_to"), "inverted_range")
        .when(F.col("type_code").isNotNull() & F.col("type_ok").isNull(), "unknown_type")
    )
    return r.select("effectivity_id", reason.alias("reason")).where(F.col("reason").isNotNull())


# Leading and trailing white space by Unicode rules ((?U) makes \s match
# every Unicode White_Space character, not just ASCII).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def clean_type_code(col: F.Column) -> F.Column:
    return F.upper(F.regexp_replace(col, _EDGE_SPACE, ""))


def type_code_near_misses(t: Tables) -> DataFrame:
    """Type codes that differ from their trimmed, upper-cased form, with the
    number of assets carrying each exact code."""
    codes = (
        fleet(t).where(F.col("type_code").isNotNull())
        .groupBy("asset_kind", "type_code")
        .agg(F.count(F.lit(1)).alias("n_assets"))
    )
    return codes.select(
        "asset_kind", "type_code", clean_type_code(F.col("type_code")).alias("clean_code"), "n_assets"
    ).where(F.col("clean_code") != F.col("type_code"))


def asset_applicable_documents(t: Tables, kind: AssetKind, asset_id: int) -> DataFrame:
    """For one asset: each catalog rule of its kind that applies, with whether
    its DO event and its link exist. The asset filter reaches every scan."""
    aid = F.lit(int(asset_id)).cast("long")
    asset = t.assets(kind).where(F.col("asset_id") == aid).select(F.lit(kind.code).alias("asset_kind"), "*")
    rules = catalog_rules(t).where(F.col("asset_kind") == kind.code)
    links = applicable_rules(asset, rules).select("docno_i", "effectivity_id")
    events = (
        t.document_events(kind).where(F.col("asset_id") == aid)
        .select("docno_i").distinct().withColumn("has_event", F.lit(True))
    )
    stored = (
        t.event_effectivity_mapping.where((F.col("asset_kind") == kind.code) & (F.col("asset_id") == aid))
        .select("docno_i", "effectivity_id").distinct().withColumn("linked", F.lit(True))
    )
    return links.join(events, "docno_i", "left").join(stored, ["docno_i", "effectivity_id"], "left").select(
        "docno_i",
        "effectivity_id",
        F.coalesce("has_event", F.lit(False)).alias("has_event"),
        F.coalesce("linked", F.lit(False)).alias("linked"),
    )
