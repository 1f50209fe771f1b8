"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwise.llm.frames import checkpointed

LINKS_PER_TASK = 100_000
HELD_IDS = 1_000_000


def components(links: DataFrame) -> DataFrame:
    """(id, component): for each id in ``links`` (a, b), the smallest id that it is
    linked with over any number of links.

    First each task replaces the links it has by the fewest that connect the same ids. Then
    each round links all neighbours of a node to the smallest of them, first the larger
    neighbours and then the smaller ones, until every node hangs on its component's
    smallest. Smallest neighbours are aggregated before they are joined back, so a node
    with very many links is no bottleneck. A link with a null is ignored."""
    held = checkpointed(_contracted(links.select("a", "b")))
    held = held.coalesce(-(-held.count() // HELD_IDS) or 1)
    held = checkpointed(_ordered(_contracted(held)))
    state = _state(held)
    # as many tasks as there is work for
    tasks = -(-state[0] // LINKS_PER_TASK) or 1

    def lowest(pairs: DataFrame) -> DataFrame:
        """(a, b) with b replaced by the smallest b of each a."""
        pairs = pairs.coalesce(tasks)
        low = pairs.groupBy("a").agg(F.min("b").alias("low")).coalesce(tasks)
        return pairs.join(low, "a").select(F.col("b").alias("node"), F.least("a", "low").alias("low"), "a")

    while True:
        both = lowest(held.union(held.select("b", "a")))
        held = both.where("node > a").select(F.col("node").alias("a"), F.col("low").alias("b"))
        both = lowest(_ordered(held))
        held = both.select("node", "low").union(both.select("a", "low")).toDF("a", "b")
        held = checkpointed(_ordered(held.coalesce(tasks)).coalesce(tasks))
        before, state = state, _state(held)
        if state == before:
            roots = held.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
            return held.toDF("id", "component").union(roots)


def _state(links: DataFrame) -> tuple:
    """A count and a hash of all links, to tell whether a round changed any."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _contracted(links: DataFrame) -> DataFrame:
    """Links that connect the same ids as ``links``, from each id to the smallest that its
    task knows. A task holds about ``HELD_IDS`` ids at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        root: dict[int, int] = {}

        def top(x: int) -> int:
            while (up := root.get(x, x)) != x:
                root[x] = root.get(up, up)
                x = up
            return x

        def stars() -> pa.RecordBatch:
            ids = list(root)
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array([top(x) for x in ids], pa.int64())], names=["a", "b"]
            )

        for batch in batches:
            for a, b in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if a is None or b is None:
                    continue
                a, b = top(a), top(b)
                if a != b:
                    root[max(a, b)] = min(a, b)
            if len(root) >= HELD_IDS:
                yield stars()
                root.clear()
        yield stars()

    return links.select(F.col("a").cast("long"), F.col("b").cast("long")).mapInArrow(run, "a long, b long")


def _ordered(links: DataFrame) -> DataFrame:
    """Each link once, from the larger id to the smaller."""
    return (
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )
