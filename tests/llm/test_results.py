"""Corpus operators against plain Python over the same rows, and accuracy on rows held out
from learning."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from fleetwise.llm import queries
from fleetwise.llm.packing import plan
from fleetwise.llm.toxicity import Automaton

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def texts(spark, root):
    rows = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()
    return {r.doc_id: r.text or "" for r in sorted(rows)}


def groups(sets, percent):
    """The lowest key that each key reaches over similar sets."""
    top, having = {k: k for k in sets}, defaultdict(list)

    def find(x):
        while top[x] != x:
            x = top[x]
        return x

    for key, own in sets.items():
        for other, both in Counter(o for x in own for o in having[x]).items():
            if 100 * both >= percent * (len(own) + len(sets[other]) - both):
                low, high = sorted((find(key), find(other)))
                top[high] = low
        for x in own:
            having[x].append(key)
    return {k: find(k) for k in sets}


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def test_near_duplicates(spark, root, texts):
    sets = {}
    for key, text in texts.items():
        words = WORD.findall(lower(text))
        sets[key] = {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()
    want = groups(sets, 85)
    got = queries.near_duplicate_documents(spark, root).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        k: (len(sets[k]), want[k], want[k] == k) for k in sets
    }


def test_repeated_lines(spark, root, texts):
    lines = {(k, i): lower(x) for k, t in texts.items() for i, x in enumerate(t.split("\n")) if x.strip()}
    top = groups({k: {x[i : i + 5] for i in range(max(1, len(x) - 4))} if len(x) >= 20 else {x.lower()} for k, x in lines.items()}, 80)
    gone = Counter(k[0] for k in lines if top[k] != k)
    got = queries.deduplicated_lines(spark, root).collect()
    same = sum(r.n_removed == gone[r.doc_id] for r in got)
    assert same >= 0.998 * len(texts) == 0.998 * len(got)  # banding may miss a pair near the border


def test_repeated_passages(spark, root, texts):
    first, want = {}, {}
    for key, text in texts.items():
        words = WORD.findall(text)
        gone = np.zeros(len(words), dtype=bool)
        for i in range(len(words) - 12):
            if first.setdefault(tuple(words[i : i + 13]), key) != key:
                gone[i : i + 13] = True
        kept = " ".join(w for w, g in zip(words, gone, strict=True) if not g)
        want[key] = (len(words), int(gone.sum()), hashlib.sha256(kept.encode()).hexdigest())
    got = queries.deduplicated_passages(spark, root).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in got} == want


def test_held_out_accuracy(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{root}/labels.parquet")
    langs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang")
    for query, table, right, least in (
        (queries.document_quality, labels, "predicted = quality", 0.98),
        (queries.document_toxicity, labels, "predicted = toxic", 0.97),
        (queries.document_languages, langs, "lang_pred = lang", 0.99),
    ):
        scored = query(spark, root).where("held_out").join(table, "doc_id")
        assert scored.selectExpr(f"avg(cast({right} as double))").first()[0] >= least


def test_every_fiftieth_vector_finds_its_neighbours(spark, root):
    rows = spark.read.parquet(f"{root}/embeddings.parquet").orderBy("vec_id").collect()
    ids, x = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], dtype=float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    got = defaultdict(set)
    for r in queries.nearest_vectors(spark, root).collect():
        got[r.query_id].add(r.vec_id)
    hits = []
    for i in np.flatnonzero(ids % 50 == 0):
        score = x @ x[i]
        score[i] = -2
        hits.append(len(got[ids[i]] & set(ids[np.argsort(-score)[:5]].tolist())) / 5)
    assert np.mean(hits) >= 0.9


@pytest.mark.parametrize("n", [0, 1, 7, 500, 20_000])
def test_packing_plan_is_close_to_the_bound(n):
    lengths = Counter(np.random.default_rng(n).integers(1, 2049, n).tolist())
    found = plan(dict(lengths))
    assert found.ranks == lengths
    bound = -(-sum(k * v for k, v in lengths.items()) // 2048)
    assert bound <= found.sequences <= 1.06 * bound + 2


def test_misspelled_terms_match():
    automaton = Automaton.build(["scum", "stupid"])
    _, words, found = automaton.find("stupid stuppid stpid stuqid scum scom stapler a")
    assert dict(zip(words.tolist(), found.tolist(), strict=True)) == {0: 2, 1: 3, 2: 3, 3: 3, 4: 0}
