"""When an effectivity rule applies to an asset.

A rule applies to an asset of its asset_kind when

* its type_code is null or exactly equals the asset's (case and blanks count),
* serial_from is null or serial_from <= serial_no,
* serial_to is null or serial_to >= serial_no.

A null asset value fails every test whose rule value is non-null, and an
inverted range (serial_from > serial_to) matches nothing. The document jobs
also require the rule's docno_i to equal the event's; that equality is kept
outside the predicate so Spark plans an equi-join on it.

All of this lives in ``rule_applies`` so the rule can be changed in one place.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwise.functions.joins import bounded_broadcast


def rule_applies(
    rule_type: Column,
    rule_from: Column,
    rule_to: Column,
    asset_type: Column,
    asset_serial: Column,
) -> Column:
    """Boolean column, never null: does the rule apply to the asset."""
    type_ok = rule_type.isNull() | (rule_type == asset_type)
    from_ok = rule_from.isNull() | (rule_from <= asset_serial)
    to_ok = rule_to.isNull() | (rule_to >= asset_serial)
    return F.coalesce(type_ok & from_ok & to_ok, F.lit(False))


def rule_columns(rules: DataFrame) -> DataFrame:
    """Rules renamed so they can be joined with assets without clashes."""
    return rules.select(
        "effectivity_id",
        F.col("docno_i").alias("r_docno_i"),
        F.col("asset_kind").alias("r_asset_kind"),
        F.col("type_code").alias("r_type_code"),
        F.col("serial_from").alias("r_serial_from"),
        F.col("serial_to").alias("r_serial_to"),
    )


def applies_to(assets_prefix: str = "") -> Column:
    """``rule_applies`` over renamed rule columns and asset columns."""
    p = assets_prefix
    return rule_applies(
        F.col("r_type_code"),
        F.col("r_serial_from"),
        F.col("r_serial_to"),
        F.col(p + "type_code"),
        F.col(p + "serial_no"),
    )


def link_rules(events_with_assets: DataFrame, rules: DataFrame) -> DataFrame:
    """Join events (with their asset attributes) to the rules that apply.

    ``events_with_assets`` has asset_kind, asset_id, docno_i, type_code,
    serial_no. The equi-keys are (docno_i, asset_kind), the range and type
    tests are a residual condition. A document has only a few rules, so the
    rules side is broadcast when its size allows; a document covering the
    whole fleet then causes no shuffle skew.
    """
    r = bounded_broadcast(rule_columns(rules))
    cond = (
        (F.col("docno_i") == F.col("r_docno_i"))
        & (F.col("asset_kind") == F.col("r_asset_kind"))
        & applies_to()
    )
    return events_with_assets.join(r, cond, "inner").select(
        "asset_kind", "asset_id", "docno_i", "effectivity_id"
    )


# Serial-number bands for joining assets with rules fleet-wide. Each rule is
# listed once per band its range touches, so an asset only meets the rules of
# its own band and type.
SERIAL_BANDS = 64
NULL_BAND = -1
# Join key for the type test: typed rules under "T" + type_code, untyped rules
# under "U". Each asset is listed under both of its keys.
_UNTYPED = "U"


def _typed_key(col: Column) -> Column:
    return F.concat(F.lit("T"), col)


def _banded(rules: DataFrame, bands: int) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """``rules`` listed once per band, with their join keys (r_asset_kind, r_type_key,
    r_band), and a function that gives assets theirs (asset_kind, a_type_key, a_band)."""
    r = rule_columns(rules)
    lo, hi = r.agg(
        F.least(F.min("r_serial_from"), F.min("r_serial_to")),
        F.greatest(F.max("r_serial_from"), F.max("r_serial_to")),
    ).first()
    lo = 0 if lo is None else int(lo)
    hi = lo if hi is None else int(hi)
    width = max(1, (hi - lo) // bands + 1)

    def band(col: Column) -> Column:
        b = F.floor((col - F.lit(lo)) / F.lit(width)).cast("long")
        return F.least(F.greatest(b, F.lit(0)), F.lit(bands - 1))

    # An open bound reaches the first or last band: assets outside the
    # rules' finite bounds still fall in some band of the grid.
    first = F.when(F.col("r_serial_from").isNull(), F.lit(0).cast("long")).otherwise(band(F.col("r_serial_from")))
    last = F.when(F.col("r_serial_to").isNull(), F.lit(bands - 1).cast("long")).otherwise(band(F.col("r_serial_to")))
    open_both = F.col("r_serial_from").isNull() & F.col("r_serial_to").isNull()
    # A rule with no bounds also matches assets without a serial number.
    band_list = (
        F.when(open_both, F.sequence(F.lit(NULL_BAND).cast("long"), F.lit(bands - 1).cast("long")))
        .when(first <= last, F.sequence(first, last))
        .otherwise(F.array().cast("array<bigint>"))
    )
    banded = r.withColumn("r_band", F.explode(band_list)).withColumn(
        "r_type_key",
        F.when(F.col("r_type_code").isNull(), F.lit(_UNTYPED)).otherwise(_typed_key(F.col("r_type_code"))),
    )

    def keyed(assets: DataFrame) -> DataFrame:
        return assets.withColumn(
            "a_band", F.coalesce(band(F.col("serial_no")), F.lit(NULL_BAND).cast("long"))
        ).withColumn("a_type_key", F.explode(F.array(_typed_key(F.col("type_code")), F.lit(_UNTYPED))))

    return banded, keyed


def _same_keys() -> Column:
    return (
        (F.col("asset_kind") == F.col("r_asset_kind"))
        & (F.col("a_type_key") == F.col("r_type_key"))
        & (F.col("a_band") == F.col("r_band"))
    )


def applicable_rules(assets: DataFrame, rules: DataFrame, bands: int = SERIAL_BANDS) -> DataFrame:
    """Every (asset, rule) pair where the rule applies, fleet-wide.

    ``assets``: asset_kind, asset_id, type_code, serial_no (more columns are
    carried through). ``rules``: the effectivity columns. Output: the asset
    columns plus effectivity_id and the rule's docno_i as ``docno_i``.

    No document is given, so there is no natural equi-key; a plain join on
    asset_kind alone would compare every asset with every rule. Instead the
    rules are banded by serial range and keyed by type, and the join runs on
    (asset_kind, type key, band) with ``rule_applies`` as residual. The rule
    side is small and broadcast (size checked), so the asset side is never
    shuffled by the join and keeps its partitioning: callers that partition
    assets by (asset_kind, asset_id) aggregate per asset with no further
    exchange, whatever the output size. Hot type codes or a fleet-wide rule
    cannot pile up on one task.
    """
    banded, keyed = _banded(rules, bands)
    joined = keyed(assets).join(bounded_broadcast(banded), _same_keys() & applies_to(), "inner")
    return joined.select(*assets.columns, "effectivity_id", F.col("r_docno_i").alias("docno_i"))


# (asset, rule) pairs that one task may have to group by asset and document.
PART_PAIRS = 1_000_000


def parts_by_asset(assets: DataFrame, rules: DataFrame) -> int:
    """Into how many parts to divide ``assets`` so that ``applicable_rules`` gives about
    ``PART_PAIRS`` rows in each, or fewer.

    An asset row is small and matches many rules, so the size of the assets says little about
    the memory that grouping their pairs takes. Assets and rules are counted per join key,
    which bounds the pairs without making them."""
    banded, keyed = _banded(rules, SERIAL_BANDS)
    n_rules = banded.groupBy("r_asset_kind", "r_type_key", "r_band").agg(F.count(F.lit(1)).alias("n_rules"))
    n_assets = keyed(assets.select("asset_kind", "type_code", "serial_no")).groupBy("asset_kind", "a_type_key", "a_band")
    both = n_assets.agg(F.count(F.lit(1)).alias("n_assets")).join(n_rules, _same_keys())
    most = both.agg(F.sum(F.col("n_assets") * F.col("n_rules"))).first()[0] or 0
    return max(1, -(-most // PART_PAIRS))
