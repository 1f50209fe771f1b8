"""Corpus preparation from raw documents to training sequences.

Each stage reads what the one before it kept, as Parquet, and decides on all of it:

1. ``quality``: documents that the classifier rejects go;
2. ``lines``: repeated and nearly repeated lines go;
3. ``near_duplicates``: one document of each group of near-duplicates stays;
4. ``decontamination``: documents that hold a benchmark text go;
5. ``packing``: what is left is packed into sequences of 2048 tokens.

All but the last return the columns of the documents."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwise.llm import decontamination, lines, near_duplicates, packing, quality
from fleetwise.llm.frames import narrowed, shared_folder
from fleetwise.llm.queries import table, tokenizer_json

MIN_QUALITY = 0.5


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` whose doc_id isn't in ``ids``. Only those that may be are shuffled."""
    others = narrowed(docs, "doc_id", ids, "left_anti")
    return others.unionByName(narrowed(docs, "doc_id", ids).join(ids, "doc_id", "left_anti").select(docs.columns))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are likelier good than not, by a model of the labelled ones."""
    labels = table(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    scored = quality.score(docs, quality.learn(docs, labels))
    return scored.where(F.col("score") >= MIN_QUALITY).select(docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without repeated lines. Those that had text and lost all of it go, as
    each of their lines stands elsewhere."""
    found = lines.drop_repeated_lines(docs)
    emptied = (F.col("n_removed") > 0) & ~F.col("text").rlike(r"(?U)\S")
    size = {"n_chars": F.length("text").cast("long")} if "n_chars" in docs.columns else {}
    return found.where(~F.coalesce(emptied, F.lit(False))).withColumns(size).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    found = near_duplicates.near_duplicates(docs)
    return without(docs, found.where("not kept").select("doc_id").distinct())


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark text."""
    leaks = decontamination.find_leaks(docs, table(spark, sf_dir, "benchmark"))
    return without(docs, leaks.select("doc_id").distinct())


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document lies in the training sequences."""
    return packing.pack(docs, tokenizer_json())


STAGES = [
    ("quality", keep_good),
    ("lines", drop_lines),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs, folder = table(spark, sf_dir, "documents"), f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
