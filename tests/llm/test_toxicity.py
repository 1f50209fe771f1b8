"""Toxic terms in odd spellings, and rare and short ones. All texts are made up."""

import random
from itertools import product

from pyspark.sql import functions as F

from fleetwise.llm import toxicity
from fleetwise.llm.toxicity import END, Automaton

WORDS = [a + b + c for a, b, c in product(("ba", "ro", "mi", "tel", "gar"), ("ne", "lu", "fo", "sti"), ("k", "dan", "ving", "s"))]


def found(terms, text):
    """The place and kind of each match."""
    _, words, matches = Automaton.build(terms).find(text)
    return dict(zip(words.tolist(), matches.tolist(), strict=True))


def spellings(word, letters):
    """``word`` with one edit, but its first letter as it is."""
    out = set()
    for i in range(1, len(word)):
        out |= {word[:i] + c + word[i + 1 :] for c in letters} | {word[:i] + c + word[i:] for c in letters}
        if i + 1 < len(word):
            out |= {word[:i] + word[i + 1 :], word[:i] + word[i + 1] + word[i] + word[i + 2 :]}
    return out - {word}


def test_every_single_edit_matches():
    automaton = Automaton.build(["grumble"])
    for word in spellings("grumble", "aelmz1*"):
        if not word[-1].isalpha():  # a sign at the end isn't between letters
            continue
        _, words, matches = automaton.find(word)
        assert matches[:1].tolist() in ([0], [1]) and words[0] == 0, word
    for word in ("grmbel", "gruxxle", "rumble", "grumb", "g rumble", "gr**ble", "grum 1ble"):
        assert not len(automaton.find(word)[1]), word


def test_short_terms_are_whole_words_as_written():
    text = "oaf, oafs loaf oa oxf o*f the-oaf oaf"
    assert list(found(["oaf" + END], text).values()) == [0, 0, 0]
    assert found(["oaf" + END], "oaf") == {0: 0}


def test_rare_and_short_terms_are_learned(spark):
    random.seed(5)

    def text(*extra):
        words = random.choices(WORDS, k=60)
        for x in extra:
            words.insert(random.randrange(60), x)
        return " ".join(words)

    rows = [(text(), 0) for _ in range(1500)] + [(text("grumblecake"), 1) for _ in range(1400)]
    rows += [(text("snoutling"), 1) for _ in range(25)] + [(text("oaf"), 1) for _ in range(25)]
    copied = text("grumblecake", "harmless")  # a word of one toxic text with many copies
    rows += [(copied, 1)] * 50
    docs = spark.createDataFrame([(i, *x) for i, x in enumerate(rows)], "doc_id long, text string, label int")
    lexicon = toxicity.learn(docs, docs.select("doc_id", "label"))
    assert "oaf" + END in lexicon.stems and any("snoutling".startswith(x) for x in lexicon.stems)
    assert not any("harmless".startswith(x) for x in lexicon.stems)
    texts = [text("oaf"), text("snoutling"), text("grumb1ecake"), text("gurmblecake"), text("harmless"), text(), ""]
    tests = spark.createDataFrame([(i, x, 5) for i, x in enumerate(texts)], "doc_id long, text string, label int")
    got = toxicity.score(tests, lexicon).orderBy("doc_id").select((F.col("score") >= 0.7).alias("toxic")).collect()
    assert [r.toxic for r in got] == [True] * 4 + [False] * 3
