"""Licence search against a plain search, and on notices with changes. Texts are made up
around published licence notices."""

import re

from fleetwise.llm import licenses

WORDS = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def plain_words(text):
    return re.findall(WORDS, "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def plain_places(text):
    words, found = plain_words(text), []
    for phrase in licenses.PHRASES:
        wanted = plain_words(phrase.text)
        found += [(i, phrase.license) for i in range(len(words)) if words[i : i + len(wanted)] == wanted]
    return sorted(found)


def scanned(spark, texts, **options):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    return [row for row in licenses.scan(docs, **options).orderBy("doc_id").collect()]


def test_phrases_are_found_where_a_plain_search_finds_them(spark):
    texts = [
        None, "", " ", "under the MIT License", "Under the\nmit-license, UNDER THE MIT license.", "under the mit licenses",
        "ünder the mit license", "the CC BY-NC 4.0 and cc by nc", "apache license version 2", "Apache License, Version 20",
        "under under the mit license the mit license", "a\x00cc\x7fby~nc", "cc by nc cc by nc by nc", "license " * 5000,
        "word " * 300_000 + "under the MIT License",
    ]
    rows = scanned(spark, [*texts, texts[3]], templates=licenses.PHRASES)
    for text, row in zip([*texts, texts[3]], rows, strict=True):
        assert row.n_words == len(plain_words(text))
        assert [(m.word, m.license) for m in row.matches] == plain_places(text)
        assert all(m.score == 1 for m in row.matches)
    assert scanned(spark, []) == []


def test_changed_notices_are_found_and_their_versions_told_apart(spark):
    gpl = next(t.text for t in licenses.NOTICES if t.license == "gpl-3")
    changed = "Acme Rockets: " + gpl.replace("redistribute it", "hand it on").replace("published", "it was published")
    isc = next(t.text for t in licenses.NOTICES if t.license == "isc")
    texts = [changed, gpl.replace("version 3", "version 2"), gpl[:60], isc, "software and license of the public version 3"]
    found = [{m.license for m in row.matches} for row in scanned(spark, texts)]
    assert found == [{"gpl-3"}, {"gpl-2"}, set(), {"isc"}, set()]
