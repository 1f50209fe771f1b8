"""The corpus jobs as functions of (spark, root), where ``root`` holds the
tables as ``{root}/{table}.parquet``."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwise.llm import (
    decontamination, language, licenses, lines, near_duplicates, neighbours, packing, passages, quality,
    toxicity, warc,
)
from fleetwise.llm.frames import shared_folder
from fleetwise.llm.language import id_remainder


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_json(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file from the folder that TOKENIZER_DIR names, read here and
    sent along, as executors may not have that folder."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    return packing.pack(table(spark, root, "documents"), tokenizer_json())


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document. A third of the documents is held out from
    learning, to measure by."""
    docs = table(spark, root, "documents").select(
        "doc_id", "text", "lang", (id_remainder("doc_id", 3) == 1).alias("held_out")
    )
    found = language.learn(docs.where("not held_out").select("text", "lang"))
    return language.identify(docs.drop("lang"), found).drop("text")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is of good quality. A quarter of the documents is
    held out from learning, to measure by."""
    docs = table(spark, root, "documents").select(
        "doc_id", "text", (id_remainder("doc_id", 4) == 2).alias("held_out")
    )
    labels = table(spark, root, "labels").where(id_remainder("doc_id", 4) != 2)
    found = quality.learn(docs, labels.select("doc_id", F.col("quality").alias("label")))
    return quality.score(docs, found).select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic. A third of the documents is held out from
    learning, to measure by."""
    docs = table(spark, root, "documents").select(
        "doc_id", "text", (id_remainder("doc_id", 3) == 1).alias("held_out")
    )
    labels = table(spark, root, "labels").where(id_remainder("doc_id", 3) != 1)
    found = toxicity.learn(docs, labels.select("doc_id", F.col("toxic").alias("label")))
    return toxicity.score(docs, found).select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages as WARC files in the shared folder, read the archives back,
    and return what they hold of each page."""
    path = f"{shared_folder(spark)}/archive-{uuid.uuid4().hex}"
    warc.write(table(spark, root, "pages"), path)
    page = F.regexp_extract(F.col("record_id"), r"^<urn:page:(-?\d+)>$", 1)
    refers = F.regexp_extract(F.col("refers_to"), r"^<urn:page:(-?\d+)>$", 1)
    return warc.read(spark, path).where("problem is null").select(
        page.cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        refers.cast("long").alias("refers_to"),
    )


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that share at least 85 % of their three-word shingles, directly or over
    others, and the one kept of each such component."""
    return near_duplicates.near_duplicates(table(spark, root, "documents"), size=3, percent=85)


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each document without the lines that repeat or nearly repeat an earlier one."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return lines.drop_repeated_lines(docs)


def deduplicated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What stays of each document without passages of 13 words or more that an earlier
    document has, as a count and a digest."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return passages.drop_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each place in a document that holds a benchmark text."""
    return decontamination.find_leaks(table(spark, root, "documents"), table(spark, root, "benchmark"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest others of every fiftieth vector."""
    return neighbours.nearest(table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def licensed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The licences that each document names. Those named by one of the fixed phrases are
    also counted and listed alone, as base."""
    phrases = [p.text for p in licenses.PHRASES]
    base = F.filter("matches", lambda m: m["template"].isin(phrases))

    def names(matches):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["license"]))), ",")

    words = F.transform(base, lambda m: m["word"])
    return licenses.scan(table(spark, root, "documents")).select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(words).alias("first_word"),
        F.array_max(words).alias("last_word"), names(base).alias("base_labels"), names("matches").alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["score"])), F.lit(0.0)).alias("score"),
    )
