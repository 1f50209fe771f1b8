"""Reports on the document catalog: printed revisions and replacements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwise.functions.stored import stored

# The letter R and digits at the end, before any Unicode white space.
_REVISION_SUFFIX = r"(?U)[Rr]([0-9]+)\s*\z"


def revision_gaps(documents: DataFrame) -> DataFrame:
    """Documents whose doc_ref ends in a revision other than the revision column,
    which effectivity follows. Compared as whole numbers of any length; a doc_ref
    without a revision gives no row, a null revision agrees with none."""
    printed = F.regexp_extract("doc_ref", _REVISION_SUFFIX, 1)
    number = F.regexp_replace("ref_revision", "^0+(?=[0-9])", "")
    return (
        documents.select("docno_i", "doc_ref", printed.alias("ref_revision"), "revision")
        .where(F.col("ref_revision") != "")
        .where(~number.eqNullSafe(F.col("revision").cast("string")))
    )


def superseding_links(documents: DataFrame, replacements: DataFrame) -> DataFrame:
    """For each SUPERSEDED document, what replaces it: the number its latest record
    names (``replaced_by``), and where following such records ends, as ``outcome``
    and ``final_docno_i``. Outcomes: unnamed, unknown, cycle, cancelled, replaced.

    Each round doubles how far every document has looked, so a chain of n documents
    takes about log2(n) joins. What is still on its way after as many steps as there
    are superseded documents goes round in a circle.
    """
    latest = replacements.groupBy("docno_i").agg(
        F.max(F.struct("recorded_at", "replacement_id", "replaced_by")).alias("last")
    )
    status = documents.groupBy(F.col("docno_i").alias("replaced_by")).agg(
        F.lit(True).alias("known"), F.max("status").alias("status")
    )
    old = documents.where(F.col("status") == "SUPERSEDED").select("docno_i")
    outcome = (
        F.when(F.col("replaced_by").isNull(), "unnamed")
        .when(F.col("known").isNull(), "unknown")
        .when(F.col("status") == "CANCELLED", "cancelled")
        .when(F.coalesce(F.col("status") != "SUPERSEDED", F.lit(True)), "replaced")
    )
    first = stored(
        old.distinct()
        .join(latest.select("docno_i", "last.replaced_by"), "docno_i", "left")
        .join(status, "replaced_by", "left")
        .select("docno_i", "replaced_by", F.col("replaced_by").alias("at"), outcome.alias("outcome"))
    )
    steps, n, paths = 1, first.count(), first
    while steps <= n and not paths.where("outcome is null").isEmpty():
        further = paths.select(F.col("docno_i").alias("at"), F.col("at").alias("next"), F.col("outcome").alias("end"))
        going = paths.where("outcome is null").join(further, "at").select(
            "docno_i", "replaced_by", F.col("next").alias("at"), F.col("end").alias("outcome")
        )
        paths = stored(paths.where("outcome is not null").unionByName(going))
        steps *= 2
    found = paths.select(
        "docno_i",
        "replaced_by",
        F.when(F.col("outcome") == "replaced", F.col("at")).alias("final_docno_i"),
        F.coalesce("outcome", F.lit("cycle")).alias("outcome"),
    )
    return old.withColumnRenamed("docno_i", "old_").join(found, F.col("old_").eqNullSafe(F.col("docno_i"))).drop("old_")
