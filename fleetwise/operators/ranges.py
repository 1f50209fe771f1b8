"""Serial number ranges of effectivity rules: overlaps and gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GROUP = ["docno_i", "asset_kind", "type_code"]


def effectivity_range_conflicts(rules: DataFrame) -> DataFrame:
    """Per document, asset kind and type code: the longest ranges of serial numbers that two
    or more rules cover ('overlap'), or none between others ('gap'), with the rules that
    cover any of their numbers. Open ends are null.

    A rule without a type code counts for every code of its document and kind; the null code
    stands for all other types. Inverted ranges cover nothing.

    A sweep: each rule adds one where it begins and takes one away after its end, so the
    running sum is the number of rules from there to the next such place. It runs within one
    document, kind and code, which has few rules."""
    codes = rules.select(*GROUP).distinct()
    covering = rules.where("serial_from is null or serial_to is null or serial_from <= serial_to").select(
        "effectivity_id", F.col("docno_i").alias("doc"), F.col("asset_kind").alias("kind"),
        F.col("type_code").alias("code"), "serial_from", "serial_to",
    )
    same = F.col("docno_i").eqNullSafe(F.col("doc")) & F.col("asset_kind").eqNullSafe(F.col("kind"))
    # the lowest number and one above the highest don't fit a long
    number = "decimal(20,0)"
    lowest = F.lit(str(-(1 << 63) - 1)).cast(number)
    rows = codes.join(covering, same & (F.col("code").isNull() | (F.col("code") == F.col("type_code")))).select(
        *GROUP, "effectivity_id",
        F.coalesce(F.col("serial_from").cast(number), lowest).alias("begin"),
        (F.col("serial_to").cast(number) + 1).cast(number).alias("stop"),  # null if open
    )
    ends = rows.select(
        *GROUP, F.explode(F.array(
            F.struct(F.col("begin").alias("at"), F.lit(1).alias("step")), F.struct(F.col("stop").alias("at"), F.lit(-1).alias("step"))
        )).alias("end"),
    )
    places = ends.where("end.at is not null").groupBy(*GROUP, "end.at").agg(F.sum("end.step").alias("step"))
    in_order = Window.partitionBy(*GROUP).orderBy("at")
    n, following = F.sum("step").over(in_order), F.lead("at").over(in_order)
    problem = F.when(n >= 2, "overlap").when((n == 0) & following.isNotNull(), "gap").otherwise("none")
    parts = places.select(*GROUP, "at", following.alias("next"), problem.alias("problem"))
    new = (~F.col("problem").eqNullSafe(F.lag("problem").over(in_order))).cast("int")
    ranges = (
        parts.select("*", new.alias("new"))
        .select("*", F.sum("new").over(in_order).alias("run"))
        .where("problem != 'none'")
        .groupBy(*GROUP, "run", "problem")
        .agg(F.min("at").alias("first"), F.max(F.struct(F.col("next").isNull(), "next"))["next"].alias("after"))
    )
    r, x = ranges.alias("r"), rows.alias("x")
    within = [F.col(f"r.{c}").eqNullSafe(F.col(f"x.{c}")) for c in GROUP]
    touching = (F.col("after").isNull() | (F.col("begin") < F.col("after"))) & (F.col("stop").isNull() | (F.col("stop") > F.col("first")))
    return (
        r.join(x, [*within, touching], "left")
        .groupBy(*[F.col(f"r.{c}") for c in GROUP], "problem", "first", "after")
        .agg(F.array_sort(F.collect_set("effectivity_id")).alias("effectivity_ids"))
        .select(
            *GROUP, "problem", F.when(F.col("first") != lowest, F.col("first")).cast("long").alias("range_from"),
            (F.col("after") - 1).cast("long").alias("range_to"), "effectivity_ids",
        )
    )
