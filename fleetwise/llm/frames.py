"""Shared steps of the corpus jobs: cutting lineage and walking Arrow batches
of texts in slices of bounded size."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 19
SLICE_ROWS = 4096
FILTER_WORDS = 1 << 20


def shared_folder(spark: SparkSession) -> str:
    """The folder for intermediate results that all executors share, as the session
    names it in ``spark.checkpoint.dir``. Only a local session without that setting
    gets a temporary folder of its own."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        shared = spark.conf.get("spark.checkpoint.dir", None)
        if shared is None and not re.match(r"local($|\[)", context.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(shared or tempfile.mkdtemp(prefix="checkpoints-"))
    return context.getCheckpointDir()


def checkpointed(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, so that a lost executor
    never costs the steps before it."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """As ``checkpointed``, as a Parquet table: smaller, and steps read only the columns
    that they use."""
    path = f"{shared_folder(df.sparkSession)}/step-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused(df: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def narrowed(df: DataFrame, column: str | list[str], ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows of ``df`` whose ``column`` may be in ``ids`` (first columns), or with
    ``left_anti`` those where it can't be. Several columns count together.

    What is broadcast is a Bloom filter with one hash function: at most ``FILTER_WORDS``
    rows of 64 bits, so its size is bounded for any input. With 5 million ids it lets 7 %
    of the other rows through. Ahead of a join this keeps rows without a partner, and
    their texts, out of the shuffle."""

    def place(*values: Column) -> tuple[Column, Column]:
        key = F.xxhash64(*values)
        bit = F.shiftrightunsigned(key, 58).cast("int")
        return F.pmod(key, F.lit(FILTER_WORDS)), F.call_function("shiftleft", F.lit(1).cast("long"), bit)

    columns = [column] if isinstance(column, str) else column
    word, bit = place(*(F.col(c) for c in ids.columns[: len(columns)]))
    words = ids.select(word.alias("word"), bit.alias("bit")).groupBy("word").agg(F.bit_or("bit").alias("bits"))
    word, bit = place(*(df[c] for c in columns))
    held = (word == words["word"]) & (words["bits"].bitwiseAND(bit) != 0)
    return df.join(F.broadcast(words), held, how)


def slices(
    batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in order, in slices that hold about ``max_bytes`` of the
    string ``column`` each, and at most ``SLICE_ROWS`` rows. A longer text is a slice of
    its own."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        start, held = 0, 0
        for row, size in enumerate(sizes.tolist()):
            if held and held + size > max_bytes or row - start == SLICE_ROWS:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += size
        if start < batch.num_rows:
            yield batch.slice(start)


def widened(df: DataFrame, columns: str) -> StructType:
    """The schema of ``df`` with ``columns`` (as in "a long, b string") added."""
    return StructType([*df.schema.fields, *StructType.fromDDL(columns).fields])
