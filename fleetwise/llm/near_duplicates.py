"""Near-duplicate documents: SuperMinHash signatures, banding, exact verification and
components.

**Signatures.** A document is the set of its word shingles. Each shingle carries its
own random order of the signature's places. In step j all shingles of a document put a
number between j and j + 1 into their j-th place, and the smallest in a place stays. As
soon as every place is filled no later step can lower one, and the document is done, for
most after one or two steps. Places filled this way vary less than independent minima.

**Banding.** Documents that agree in all places of a band are candidates."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwise.llm.frames import checkpointed, slices
from fleetwise.llm.similar import linked
from fleetwise.llm.words import distinct, mix, split, text_bytes, windows

PLACES = 64
BAND = 4
_HASH = np.uint64((1 << 52) - 1)


def shingles(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles of ``size`` words (A-Z in lower case) as sorted
    numbers, and where each text's begin, with the end added. A text with fewer words is
    one shingle. At most 4096 texts."""
    data, offsets = text_bytes(column, lower=True)
    words = split(data, offsets)
    keys, at = windows(words, size)
    text = words.text[at]
    count = np.diff(words.first)
    short = np.flatnonzero((count > 0) & (count < size))
    if len(short):
        own = [windows_of(words.hash[words.first[i] : words.first[i + 1]]) for i in short]
        keys, text = np.concatenate([keys, own]), np.concatenate([text, short])
    keys = distinct(text.astype(np.uint64) << np.uint64(52) | keys & _HASH)
    first = np.searchsorted(keys >> np.uint64(52), np.arange(len(column) + 1, dtype=np.uint64))
    return keys & _HASH, first


def windows_of(hashes: np.ndarray) -> np.uint64:
    """One hash for a short text's words in their order."""
    out = np.array([len(hashes)], dtype=np.uint64)
    for x in hashes:
        out = mix(out ^ x)
    return out[0]


def signatures(keys: np.ndarray, first: np.ndarray, places: int = PLACES) -> np.ndarray:
    """The SuperMinHash signature of each set (rows), as whole numbers."""
    rows = len(first) - 1
    owner = np.repeat(np.arange(rows), np.diff(first))
    out = np.full(rows * places, np.iinfo(np.uint32).max, dtype=np.uint32)
    order = np.tile(np.arange(places, dtype=np.uint8), (len(keys), 1))
    for j in range(places):
        random = mix(keys + np.uint64((j + 1) * 0x632BE59BD9B4E019 % (1 << 64)))
        row = np.arange(len(keys))
        swap = j + ((random >> np.uint64(32)) % np.uint64(places - j)).astype(np.int64)
        place = order[row, swap]
        order[row, swap] = order[:, j]
        value = (np.uint64(j) << np.uint64(24) | random & np.uint64(0xFFFFFF)).astype(np.uint32)
        np.minimum.at(out, owner * places + place, value)
        full = out.reshape(rows, places).max(axis=1) < (j + 1) << 24
        on = ~full[owner]
        if not on.any():
            break
        if not on.all():
            keys, owner, order = keys[on], owner[on], order[on]
    return out.reshape(rows, places)


def bands(signature: np.ndarray, size: int = BAND) -> np.ndarray:
    """A number for each band of each signature."""
    rows, places = signature.shape
    out = np.zeros((rows, places // size), dtype=np.uint64) + np.arange(places // size, dtype=np.uint64)
    for i in range(size):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) ^ signature[:, i::size][:, : places // size].astype(np.uint64))
    return out


def signed(docs: DataFrame, size: int) -> DataFrame:
    """(doc_id, n_shingles, low, high, bands) for each row of ``docs``. ``low`` and
    ``high`` are equal for equal sets only; texts without words have no bands."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            keys, first = shingles(part.column("text"), size)
            own = bands(signatures(keys, first)).astype(np.int64)
            n = np.diff(first)
            sums = np.zeros((2, len(keys) + 1), dtype=np.uint64)
            np.cumsum(mix(keys + np.uint64(1)), out=sums[0, 1:])
            np.cumsum(mix(keys ^ np.uint64(0x5DEECE66D << 8)), out=sums[1, 1:])
            low, high = (sums[:, first[1:]] - sums[:, first[:-1]]).astype(np.int64)
            ends = np.concatenate([[0], np.cumsum(np.where(n > 0, own.shape[1], 0))])
            lists = pa.ListArray.from_arrays(ends.astype(np.int32), own[n > 0].ravel())
            columns = [part.column("doc_id"), *map(pa.array, (n, low, high)), lists]
            yield pa.RecordBatch.from_arrays(
                columns, names=["doc_id", "n_shingles", "low", "high", "bands"]
            )

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, low long, high long, bands array<long>"
    )


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each row of ``docs`` (doc_id, text).

    Texts are linked if their sets of shingles of ``size`` words have 100 * intersection
    >= percent * union. ``component_id`` is the smallest doc_id reachable over links, and
    the one document with that id is kept. A text with fewer than ``size`` words is one
    shingle. Null and empty texts have none and are linked with nothing. Equal sets are
    compared once. Of rows with equal doc_id, all are kept or none."""
    found = checkpointed(signed(docs, size))
    equal = found.where("n_shingles > 0").groupBy("low", "high").agg(
        F.min("doc_id").alias("id"), F.min_by("bands", "doc_id").alias("bands")
    )
    equal = checkpointed(equal)
    texts = docs.select(F.col("doc_id").alias("id"), "text")
    merged = linked(texts, equal.select("id", "bands"), lambda column: shingles(column, size), percent)
    top = equal.join(merged, "id", "left").select(
        "low", "high", F.coalesce("component", "id").alias("component_id")
    )
    # texts without words keep their own id; all others have a set in ``top``
    out = found.where("n_shingles > 0").join(top, ["low", "high"]).unionByName(
        found.where("n_shingles = 0").withColumn("component_id", F.col("doc_id"))
    )
    return out.select(
        "doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept")
    )
