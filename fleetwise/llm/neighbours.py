"""Approximate nearest neighbours by learned partitions.

**Partitioning.** On a sample of vectors, the graph of nearest neighbours is cut into parts
of nearly equal size with few neighbours across: vectors move to the part that most of their
neighbours are in, as long as it has room.

**Classifier.** A softmax model learns to tell a vector's part. It places every vector of the
table, and it sends a query to its most probable parts, as many as the sample shows to be
needed for ``RECALL`` of its neighbours.

**Search.** Parts are searched exactly, in blocks of vectors against blocks of queries, so a
part that holds very many equal vectors is spread over many tasks."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwise.llm.frames import checkpointed

SAMPLE = 10_000
NEIGHBOURS = 10
RECALL = 0.95
VECTORS_PER_PART = 2000
MOST_PARTS = 256
BLOCK = 4096


def sample_neighbours(unit: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` nearest others of each unit vector, in blocks."""
    out = []
    unit = unit.astype(np.float32)
    for i in range(0, len(unit), 200):
        far = -(unit[i : i + 200] @ unit.T)
        far[np.arange(len(far)), np.arange(i, i + len(far))] = np.inf
        out.append(np.argpartition(far, k - 1, axis=1)[:, :k].copy())
    return np.concatenate(out)


def balanced_parts(unit: np.ndarray, near: np.ndarray, parts: int, rounds: int = 12) -> np.ndarray:
    """A part for each vector, at most a tenth larger than the mean."""
    room = int(np.ceil(1.1 * len(unit) / parts))
    centre = unit[np.random.default_rng(0).choice(len(unit), parts, replace=False)]
    liking = unit @ centre.T
    for _ in range(rounds):
        order = np.argsort(-np.ptp(liking, axis=1), kind="stable")
        choice = np.argsort(-liking, axis=1, kind="stable")
        part, left = np.empty(len(unit), dtype=np.int64), np.full(parts, room)
        for i in order.tolist():
            for p in choice[i].tolist():
                if left[p]:
                    part[i], left[p] = p, left[p] - 1
                    break
        flat = np.arange(len(unit))[:, None] * parts + part[near]
        votes = np.bincount(flat.ravel(), minlength=len(unit) * parts).reshape(-1, parts)
        sums = np.zeros((parts, unit.shape[1]))
        np.add.at(sums, part, unit)
        centre = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
        liking = votes / near.shape[1] + 0.5 * unit @ centre.T
    return part


def fit_softmax(unit: np.ndarray, part: np.ndarray, parts: int, steps: int = 300) -> np.ndarray:
    """Weights (dimensions and a constant, by parts) by gradient steps with momentum."""
    x = np.concatenate([unit, np.ones((len(unit), 1))], axis=1)
    goal = np.eye(parts)[part]
    weight = np.zeros((x.shape[1], parts))
    speed = np.zeros_like(weight)
    for _ in range(steps):
        p = np.exp(x @ weight * 1.0 - (x @ weight).max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        speed = 0.9 * speed + x.T @ (goal - p) / len(x) * 20
        weight += speed
    return weight


@dataclass
class Router:
    """The classifier's weights, and to how many parts a query goes."""

    weight: np.ndarray
    probes: int

    def ranked(self, vectors: np.ndarray) -> np.ndarray:
        """Each vector's parts, the most probable first."""
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        return np.argsort(-(unit @ self.weight[:-1] + self.weight[-1]), axis=1, kind="stable")


def learn(vectors: np.ndarray, parts: int) -> Router:
    """Learn from a sample of ``vectors``."""
    if parts < 2 or len(vectors) < 4 * parts:
        return Router(np.zeros((vectors.shape[1] + 1 if vectors.ndim == 2 else 1, 1)), 1)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = sample_neighbours(unit, min(NEIGHBOURS, len(unit) - 1))
    weight = fit_softmax(unit, balanced_parts(unit, near, parts), parts)
    ranked = Router(weight, 1).ranked(vectors)
    place = np.argsort(ranked, axis=1)  # of each part in each vector's ranking
    needed = np.take_along_axis(place, ranked[near, 0], axis=1)
    reached = np.cumsum(np.bincount(needed.ravel(), minlength=parts)) / needed.size
    return Router(weight, int(np.searchsorted(reached, RECALL)) + 1)


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector) of the vectors that have a direction: not null, without null or
    non-finite components, and not zero."""
    x = F.col("embedding").cast("array<double>")
    kept = vectors.select("vec_id", x.alias("vector")).where(
        F.col("vec_id").isNotNull()
        & F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
        & F.exists("vector", lambda v: v != 0)
    )
    return kept


def nearest(vectors: DataFrame, queries, k: int = 5, sample: int = SAMPLE) -> DataFrame:
    """(query_id, rank, vec_id, score): for each of ``vectors`` (vec_id, embedding) that
    meets the condition ``queries``, the ``k`` others with the largest cosine that were
    found, ties by smaller vec_id. Vectors without a direction take no part. Of rows with
    equal vec_id, none finds another."""
    own = usable(vectors)
    total = own.count()
    if not total:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    chance = min(1.0, sample / total)
    taken = F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < chance * 1_000_000
    rows = own.where(taken).select("vector").toArrow()["vector"].combine_chunks()
    rows = rows.flatten().to_numpy().reshape(len(rows), -1) if len(rows) else np.zeros((0, 1))
    router = learn(rows, min(MOST_PARTS, total // VECTORS_PER_PART))

    def place(frames):
        for frame in frames:
            if len(frame):
                ranked = router.ranked(np.stack(frame["vector"]))[:, : router.probes]
                yield frame.assign(parts=list(ranked.astype(np.int32)))

    placed = checkpointed(
        own.withColumn("query", queries).mapInPandas(
            place, "vec_id long, vector array<double>, query boolean, parts array<int>"
        )
    )
    stored = placed.select("vec_id", "vector", F.col("parts")[0].alias("part"))
    asked = placed.where("query").select("vec_id", "vector", F.explode("parts").alias("part"))
    # at most MOST_PARTS rows each
    blocks = stored.groupBy("part").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    groups = asked.groupBy("part").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("groups"))
    sizes = F.broadcast(blocks.join(groups, "part"))

    def dealt(df: DataFrame, own_size: str, other_size: str, own_name: str, other_name: str) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.col(other_size) - 1)).alias(other_name)
        block = F.pmod(F.xxhash64("vec_id"), F.col(own_size)).cast("int").alias(own_name)
        return df.join(sizes, "part").select("part", "vec_id", "vector", block, every)

    keys = ["part", "block", "queries"]
    # columns with names of their own, as both sides come from one table
    left = dealt(asked, "groups", "blocks", "queries", "block").toDF(
        "part", "query_id", "asked", "queries", "block"
    ).select(*keys, "query_id", "asked")
    left = left.select(*[F.col(c).alias(c) for c in left.columns]).groupBy(*keys)
    right = dealt(stored, "blocks", "groups", "block", "queries").groupBy(*keys)
    found = left.cogroup(right).applyInPandas(
        lambda q, c: best_of_block(q, c, k), "query_id long, vec_id long, score double"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def best_of_block(queries: pd.DataFrame, stored: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest of a block for each query. Equal vectors must get equal scores, so
    what is near enough by matrix product is scored again pair by pair."""
    none = pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    if not len(queries) or not len(stored):
        return none
    stored = stored.sort_values("vec_id")
    ids, x, q = stored["vec_id"].to_numpy(), np.stack(stored["vector"]), np.stack(queries["asked"])
    size = np.sqrt((x * x).sum(axis=1))
    unit, out = x / size[:, None], []
    for query, vector in zip(queries["query_id"], q, strict=True):
        near = unit @ vector
        near[ids == query] = -np.inf
        least = np.partition(near, -k)[-k] if len(near) > k else -np.inf
        at = np.flatnonzero((near >= least - 1e-9 * np.abs(vector).sum()) & (near > -np.inf))
        score = (x[at] * vector).sum(axis=1) / (size[at] * np.sqrt((vector * vector).sum()))
        best = np.lexsort((ids[at], -score))[:k]
        out.append(pd.DataFrame({"query_id": query, "vec_id": ids[at][best], "score": score[best]}))
    return pd.concat(out) if out else none
