"""From signature bands to verified links, for texts of any kind.

Texts that share a band are candidates. They are not paired within a band: each is tied
to the band's smallest id, and the components of these ties are *groups* in which all
candidates of a text lie. Each group's texts are then compared on their full shingle
sets, in blocks of ``BLOCK`` against each other, so that no task ever holds more than
two blocks. A task returns only as many links as it takes to connect what is similar."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwise.llm.components import components
from fleetwise.llm.frames import checkpointed, narrowed, slices

BLOCK = 256
COLUMNS = 4096

Shingles = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def candidate_groups(signed: DataFrame) -> DataFrame:
    """(id, group) for each id of ``signed`` (id, bands array<long>) that shares a band
    with another id."""
    each = signed.select("id", F.explode("bands").alias("band"))
    first = each.groupBy("band").agg(F.min("id").alias("a"), F.max("id").alias("last"))
    ties = each.join(first.where("a < last").drop("last"), "band").where("a < id")
    return components(ties.select("a", F.col("id").alias("b"))).withColumnRenamed("component", "group")


def verified_links(
    texts: DataFrame, groups: DataFrame, shingles: Shingles, percent: int, keys: tuple[str, ...] = ("id",)
) -> DataFrame:
    """Links (a, b) between the ``texts`` (id, text) of each group (id, group) whose sets
    have 100 * intersection >= percent * union. Similar texts are always connected by
    links, if not by one of their own. A text belongs to the row of ``groups`` with the
    same ``keys``."""
    sizes = groups.groupBy("group").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = groups.join(sizes, "group").withColumn(
        "block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    )
    # a block meets every other block and itself: pair (low, high) has both
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda x: F.struct(F.least(x, F.col("block")).alias("low"), F.greatest(x, F.col("block")).alias("high")),
    )
    spread = (
        narrowed(texts, list(keys), groups.select(*keys)).join(placed, list(keys))
        .select("id", "text", "group", "block", F.explode(pairs).alias("pair"))
        .select("id", "text", "group", "block", "pair.low", "pair.high")
        .repartition("group", "low", "high")
        .sortWithinPartitions("group", "low", "high")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_key, ids, sets, blocks = None, [], [], []
        for part in slices(batches, "text"):
            keys, first = shingles(part.column("text"))
            places = zip(*(part.column(c).to_pylist() for c in ("group", "low", "high")), strict=True)
            own = zip(part.column("id").to_pylist(), part.column("block").to_pylist(), strict=True)
            for i, (key, (row, block)) in enumerate(zip(places, own, strict=True)):
                if key != held_key:
                    yield from _links(ids, sets, blocks, percent)
                    held_key, ids, sets, blocks = key, [], [], []
                ids.append(row)
                blocks.append(block)
                sets.append(keys[first[i] : first[i + 1]])
        yield from _links(ids, sets, blocks, percent)

    return spread.mapInArrow(run, "a long, b long")


def _links(
    ids: list[int], sets: list[np.ndarray], blocks: list[int], percent: int
) -> Iterator[pa.RecordBatch]:
    if len(ids) < 2:
        return
    links = similar_rows(sets, percent, blocks)
    if links:
        a, b = zip(*links, strict=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array([ids[i] for i in x], pa.int64()) for x in (a, b)], names=["a", "b"]
        )


def similar_rows(sets: list[np.ndarray], percent: int, blocks: list[int]) -> list[tuple[int, int]]:
    """Pairs of similar sets, without those that earlier pairs connect already. Of two
    ``blocks`` only pairs between them are returned, and only if they connect more than
    pairs within a block do, which are found where that block meets itself."""
    size = np.array([len(x) for x in sets])
    if len(sets) == 2 and blocks[0] == blocks[1]:  # most groups
        both = len(np.intersect1d(*sets, assume_unique=True))
        return [(0, 1)] if both and 100 * both >= percent * (size.sum() - both) else []
    row = np.repeat(np.arange(len(sets)), size)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    column, row = (np.cumsum(shared) - 1)[column[shared[column]]], row[shared[column]]
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    both = np.zeros((len(sets), len(sets)), dtype=np.float32)
    width = min(COLUMNS, int(shared.sum()))
    for low in range(0, int(shared.sum()), COLUMNS):
        i, j = np.searchsorted(column, (low, low + width))
        part = np.zeros((len(sets), width), dtype=np.float32)
        part[row[i:j], column[i:j] - low] = 1
        both += part @ part.T
    both = both.astype(np.int64)
    enough = 100 * both >= percent * (size[:, None] + size[None, :] - both)
    enough &= (size[:, None] > 0) & (size[None, :] > 0)
    out, root = [], list(range(len(sets)))

    def top(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    enough, block = np.triu(enough, 1), np.array(blocks)
    across = block[:, None] != block[None, :]
    several = bool(across.any())
    for pairs, wanted in ((enough & ~across, not several), (enough & across, True)):
        for a, b in zip(*np.nonzero(pairs), strict=True):
            x, y = top(int(a)), top(int(b))
            if x != y:
                root[y] = x
                if wanted:
                    out.append((int(a), int(b)))
    return out


def linked(texts: DataFrame, signed: DataFrame, shingles: Shingles, percent: int) -> DataFrame:
    """(id, component) for all ids of ``signed`` (id, bands) that are linked with another
    by their ``texts`` (id, text)."""
    groups = checkpointed(candidate_groups(signed))
    return components(checkpointed(verified_links(texts, groups, shingles, percent)))
