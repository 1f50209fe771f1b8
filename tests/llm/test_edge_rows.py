"""Every corpus operator on odd rows and on no rows. All texts are made up."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fleetwise.llm import (
    decontamination, language, lines, near_duplicates, neighbours, packing, passages, quality,
    toxicity, warc,
)

COLUMNS = "doc_id long, text string, score string, id int, component string, n_removed int"
LONG = " ".join(f"word{i % 977}" for i in range(30_000))
TEXTS = [None, "", " \n\t", "a", "!!!", "same text here and there", "same text here and there", LONG, "ß É x\n\n"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, x, "s", 1, None, None) for i, x in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[5], (None, "no id", None, None, None, None)], COLUMNS)


def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def items(docs):
    return docs.sparkSession.createDataFrame([(1, None), (2, "same text here and there"), (3, "")], "item_id long, text string")


def labels(docs):
    return docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("label"))


EACH_ROW = {
    "passages": passages.drop_repeated_passages,
    "lines": lines.drop_repeated_lines,
    "near_duplicates": near_duplicates.near_duplicates,
    "quality": lambda d: quality.score(d, quality.learn(d, labels(d))),
    "toxicity": lambda d: toxicity.score(d, toxicity.learn(d, labels(d))),
    "language": lambda d: language.identify(d, language.learn(d.select("text", F.lit("xx").alias("lang")))),
}


@pytest.mark.parametrize("name", EACH_ROW)
def test_one_row_for_each_document(docs, name):
    assert EACH_ROW[name](docs).count() == docs.count()
    assert EACH_ROW[name](docs.limit(0)).count() == 0


def removed_lines(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.n_removed for r in lines.drop_repeated_lines(docs).orderBy("doc_id").collect()]


def test_lines_that_differ_in_a_character_or_word_are_repeats(spark):
    line = "Subscribe to our weekly letter and read every new story before all the others do"
    russian = "Подпишитесь на нашу рассылку и читайте каждую новую историю раньше всех остальных"
    texts = [line, line.replace("letter", "lettex"), line.replace("new", "old"), russian, russian.replace("новую", "новый")]
    other = "Subscribe to the paper by post, or call the office for prices and a sample copy"
    assert removed_lines(spark, [*texts, other]) == [0, 1, 1, 0, 1, 0]


def test_short_lines_are_repeats_if_equal(spark):
    texts = ["Home\n\nAbout us\n今天天气很好。", "home\n\nAbout me\n今天天气很好。", "Homes\n \n今天天气不好。"]
    assert removed_lines(spark, texts) == [0, 2, 0]


def test_packing_takes_every_token_once(docs):
    got = packing.pack(docs, tokenizer()).toPandas()
    assert len(got.groupby("sequence_id")) == -(-got.length.sum() // 2048)
    assert got[got.doc_id == 0].length.tolist() == [1]
    assert packing.pack(docs.limit(0), tokenizer()).count() == 0


def test_leaks_in_odd_rows(docs):
    found = decontamination.find_leaks(docs, items(docs))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(5, 2), (5, 2), (6, 2)]
    assert decontamination.find_leaks(docs.limit(0), items(docs)).count() == 0
    assert decontamination.find_leaks(docs, items(docs).limit(0)).count() == 0


def test_a_nearly_whole_leak_may_lack_its_answer():
    item = list(range(25))

    def leak(words, answer):
        found = decontamination.common_subsequence(decontamination.places_of(item), len(item), words)
        return decontamination.enough(found, len(item), answer)

    assert leak(item[:-1], answer=1)
    assert not leak(item[:20], answer=5)
    assert leak(item[:15] + item[20:], answer=5)


def test_vectors_without_direction_take_no_part(spark):
    nan = float("nan")
    rows = [(0, [1.0, 0.0]), (50, [1.0, 0.1]), (3, None), (4, [0.0, 0.0]), (5, [nan, 1.0]), (6, [None, 1.0]), (7, [1.0, 0.1]), (8, [1.0, 0.1])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = neighbours.nearest(vectors, F.col("vec_id") % 50 == 0, 2).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.rank, r.vec_id) for r in got] == [(0, 1, 7), (0, 2, 8), (50, 1, 7), (50, 2, 8)]
    assert neighbours.nearest(vectors.limit(0), F.lit(True)).count() == 0


def test_damaged_archives_lose_damaged_records_only(spark, tmp_path):
    pages = spark.createDataFrame(
        [(1, "http://a.example/", "WARC/1.1\r\n in a page"), (2, None, None), (3, "x", "three"), (4, "y", "three")],
        "page_id long, url string, html string",
    ).coalesce(1)
    warc.write(pages, f"{tmp_path}/a")
    kept = warc.read(spark, f"{tmp_path}/a", payloads=True).where("problem is null").collect()
    assert sorted((r.record_id, r.record_type) for r in kept) == [
        ("<urn:page:1>", "response"), ("<urn:page:2>", "response"),
        ("<urn:page:3>", "response"), ("<urn:page:4>", "revisit"),
    ]
    data = b"".join(p.read_bytes() for p in sorted((tmp_path / "a").glob("part-*")))
    # corrupted on purpose: a changed letter, and bytes that belong to no record
    damaged = data.replace(b"in a page", b"in a cage") + b"noise"
    found = list(warc.salvage(damaged))
    assert [x.headers["warc-record-id"] for x in found if not x.problem].count("<urn:page:1>") == 0
    assert sum(not x.problem for x in found) == 3
    assert sum(x.bytes for x in found) == len(damaged)
    import gzip

    zipped = gzip.compress(data) + b"junk" + gzip.compress(data)
    assert sum(not x.problem for x in warc.salvage(zipped)) == 8


def test_stages_keep_the_columns(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, root).write.parquet(f"{tmp_path}/{i}")
        after = spark.read.parquet(f"{tmp_path}/{i}")
        assert after.columns == docs.columns and 0 < after.count() <= docs.count()
        docs = after
