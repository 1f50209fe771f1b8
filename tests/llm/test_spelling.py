"""Spelling variants against a comparison of all pairs. Words are made up."""

import random

from fleetwise.llm import spelling


def near(a, b):
    """Whether one edit turns one word into the other."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(counts, times=10):
    form, out = {}, {}
    for word in counts:
        others = sorted((-counts[x], x) for x in counts if near(word, x))
        best = others[0] if others and -others[0][0] >= times * counts[word] else None
        form[word] = best and best[1]
        out[word] = [form[word], None, counts[word], len(others), best and -best[0]]
    for word, row in out.items():
        root = word
        while form[root]:
            root = form[root]
        row[1] = root
    return {word: tuple(row) for word, row in out.items()}


def found(spark, counts):
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    return {r[0]: tuple(r[1:]) for r in spelling.variants(words).collect()}


def test_variants_equal_those_of_all_pairs(spark):
    random.seed(3)
    words = {"".join(random.choices("abé", k=random.randint(1, 6))) for _ in range(400)}
    counts = {w: 10 ** random.randint(0, 4) + random.randint(0, 2) for w in sorted(words)}
    assert found(spark, counts) == plain_variants(counts)


def test_forms_are_followed_to_the_last(spark):
    chain = {"aaaaaaa": 2, "aaaaaab": 20, "aaaaabb": 200, "aaaabbb": 2000, "aaabbbb": 20_000, "other": 5}
    rows = found(spark, chain)
    assert {rows[w][1] for w in list(chain)[:5]} == {"aaabbbb"} and rows["other"][:2] == (None, "other")


def test_long_words_have_variants_too(spark):
    for size in (spelling.LONG - 1, spelling.LONG, spelling.LONG + 1, 100_000):
        word = ("abcdefg" * size)[:size]
        counts = {word: 50, word[:-1]: 3, word + "x": 4, word[:90] + "z" + word[91:]: 5, word[:90] + "d" + word[90:]: 5, word[1:] + "a": 6}
        assert found(spark, counts) == plain_variants(counts)


def test_words_of_odd_texts(spark):
    texts = [None, "", "short one", "Ähnliche ÄHNLICHE Ähnliche-Wörter", "x" * 50_000, "x" * 50_000, "naïvely NAïVELY ÷×÷×÷×÷"]
    docs = spark.createDataFrame([(1, t, 0) for t in texts], "doc_id int, text string, word int")
    words = spelling.counted(spelling.runs(docs))
    assert {r.word: r.n for r in words.collect() if len(r.word) < 99} == {"Ähnliche": 3, "naïvely": 2}
    assert words.count() == 3
    assert found(spark, {"x": 1}) == {"x": (None, "x", 1, 0, None)}
    assert spelling.variants(words.limit(0)).count() == 0
