"""Finding candidates: the filter ahead of joins, and bands in packed buckets."""

import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from fleetwise.llm import components, lines, passages
from fleetwise.llm.frames import narrowed
from fleetwise.llm.similar import verified_links


def test_the_filter_stays_selective_with_millions_of_ids(spark):
    ids, rows = spark.range(3_000_000), spark.range(2_990_000, 3_100_000).withColumn("word", F.lit(1))
    kept = narrowed(rows, "id", ids).count()
    assert 10_000 <= kept < 20_000
    assert kept + narrowed(rows, "id", ids, "left_anti").count() == 110_000


def test_any_column_name_may_be_taken(spark):
    text = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen"
    docs = spark.createDataFrame([(1, text, 5), (2, text, 6)], "doc_id long, text string, gone int")
    docs = docs.select("*", *[F.lit(1).alias(c) for c in ("gone_", "word", "bits", "id", "line", "line_no")])
    for drop in (lines.drop_repeated_lines, passages.drop_repeated_passages):
        got = drop(docs).orderBy("doc_id")
        assert [(r.gone, r.n_removed > 0) for r in got.collect()] == [(5, False), (6, True)]
        assert set(docs.columns) < set(got.columns)


def grouped(ids, bands, step):
    """The sets of ids that each group has."""
    rows = [(0, lines.as_steps(ids[i : i + step]), bands[i : i + step].tobytes()) for i in range(0, len(ids), step)]
    columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.binary(), pa.binary()))]
    found = {}
    for part in lines.group_bands(iter([pa.RecordBatch.from_arrays(columns, names=["bucket", "ids", "bands"])])):
        for i, group in zip(*(c.to_pylist() for c in part.columns)):
            found.setdefault(group, set()).add(i)
    return {frozenset(x) for x in found.values()}


def test_a_band_of_very_many_lines_is_passed_on_whole(monkeypatch):
    random = np.random.default_rng(3)
    ids, bands = random.integers(0, 3000, 20_000), random.integers(0, 5000, 20_000).astype(np.uint32)
    bands[random.random(20_000) < 0.4] = 7
    expected = {frozenset(ids[bands == b].tolist()) for b in np.unique(bands)}
    expected = {x for x in expected if len(x) > 1}
    assert grouped(ids, bands, 500) == expected
    monkeypatch.setattr(lines, "BUCKET", 1000)
    monkeypatch.setattr(lines, "LARGE_BAND", 100)
    assert grouped(ids, bands, 500) == expected


def test_many_near_copies_give_few_links(spark):
    line = "all visitors must sign the book at the door and wear a badge in every room of the house, number"
    texts = spark.range(3000).select("id", F.concat(F.lit(line), F.lit(" "), "id").alias("text"))
    links = verified_links(texts, texts.select("id", F.lit(1).alias("group")), lines.shingle_sets, 80).toPandas()
    assert len(links) < 2 * 3000
    reached, more = {0}, True
    while more:
        ends = links[links.a.isin(reached) | links.b.isin(reached)]
        more = len(reached) < len(reached := reached | set(ends.a) | set(ends.b))
    assert len(reached) == 3000


def test_components_of_links_over_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(components, "HELD_IDS", 50)
    links = spark.range(1, 2000).select(F.col("id").alias("a"), (F.col("id") - F.col("id") % 7).alias("b"))
    chain = spark.range(10_000, 10_300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    odd = spark.createDataFrame([(None, 3), (4, None), (5, 5)], "a long, b long")
    got = components.components(links.union(chain).union(odd).repartition(9)).collect()
    expected = {i: i - i % 7 for i in range(1, 2000)} | {i - i % 7: i - i % 7 for i in range(1, 2000)}
    assert len(got) == len({r.id for r in got})
    assert {r.id: r.component for r in got} == expected | {i: 10_000 for i in range(10_000, 10_301)}


def test_lines_with_the_same_id_by_chance_keep_their_own_bands():
    # made-up lines
    texts = ["the first line of a menu", "quite another text, by chance", "the first line of a menu"]
    batch = pa.RecordBatch.from_pydict({"id": [7, 7, 7], "line": texts})
    bands = [b for part in lines.pack_bands(1)(iter([batch])) for b in part.column("bands").to_pylist()]
    assert sum(map(len, bands)) == 2 * lines.BANDS * 4


def test_a_bucket_of_bands_takes_little_memory():
    # made-up bands, in packs as they come from other tasks
    size, packs = 1 << 14, lines.BUCKET >> 14
    random = np.random.default_rng(1)

    def batches():
        for _ in range(packs):
            ids, bands = np.sort(random.integers(0, 1 << 32, size)), random.integers(0, 1 << 32, size, dtype=np.uint32)
            row = {"bucket": [0], "ids": [lines.as_steps(ids)], "bands": [bands.tobytes()]}
            yield pa.RecordBatch.from_pydict(row)

    tracemalloc.start()
    try:
        assert sum(part.num_rows for part in lines.group_bands(batches())) > 0
        assert tracemalloc.get_traced_memory()[1] < 64 << 20
    finally:
        tracemalloc.stop()
