"""Vector search over enough vectors that partitions are learned. The vectors are made up."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from fleetwise.llm import neighbours


def test_learned_partitions_find_nine_of_ten_neighbours(spark):
    random = np.random.default_rng(11)
    centres = random.normal(size=(60, 24))
    x = (centres[random.integers(0, 60, 20_000)] + 0.6 * random.normal(size=(20_000, 24))).astype(np.float32)
    rows = pd.DataFrame({"vec_id": np.arange(len(x)), "embedding": x.tolist()})
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(8)
    got = neighbours.nearest(vectors, F.col("vec_id") % 50 == 0).toPandas()

    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    queries = np.arange(0, len(x), 50)
    cosine = unit[queries] @ unit.T
    cosine[np.arange(len(queries)), queries] = -2
    best = np.argsort(-cosine, axis=1)[:, :5]
    found = got.groupby("query_id").vec_id.agg(set)
    assert len(got) == 5 * len(queries)
    assert np.mean([len(found[q] & set(b)) / 5 for q, b in zip(queries, best.tolist(), strict=True)]) >= 0.9
    assert np.allclose(got.score, (unit[got.query_id] * unit[got.vec_id]).sum(axis=1), atol=1e-9)
