"""Benchmark texts that very many documents hold, and very long ones. Texts are made up."""

import random

import pytest

from fleetwise.llm import decontamination


def sentences(seed, n, kinds=4000):
    """Words in sentences of ten."""
    chance = random.Random(seed)
    words = [f"w{chance.randrange(kinds)}x" for _ in range(n)]
    return ". ".join(" ".join(words[i : i + 10]) for i in range(0, n, 10))


def paraphrase(text, every=9):
    words = text.split(" ")
    return " ".join("other" if i % every == 4 else w for i, w in enumerate(words))


ITEMS = {1: sentences("short", 40), 2: sentences("long", 2000), 3: sentences("rare", 30)}


@pytest.mark.parametrize("words", [60, 400])
def test_texts_that_a_third_of_all_documents_hold(spark, words):
    texts = [sentences(i, words) for i in range(1200)]
    leaks = {}
    for i in range(0, 1200, 3):
        leaks[i] = 1
        texts[i] = f"{texts[i][:150]} {paraphrase(ITEMS[1]) if i % 2 else ITEMS[1]} {texts[i][150:]}"
    for i, text in ((1, ITEMS[2]), (4, paraphrase(ITEMS[2])), (7, paraphrase(ITEMS[3]))):
        texts[i], leaks[i] = f"{texts[i]} {text}. {texts[i]}", 3 if i == 7 else 2
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    items = spark.createDataFrame(list(ITEMS.items()), "item_id long, text string")
    found = [(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, items).collect()]
    assert dict(found) == leaks and len(found) == len(leaks)
