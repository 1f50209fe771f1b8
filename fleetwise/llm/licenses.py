"""Licence notices in texts, found by a positional index of rare words.

Each template is a licence phrase or notice. Its *anchors* are its rarest words, by how
many of the documents have them, and the index lists where each anchor stands in which
template. An anchor at word ``i`` of a text and at word ``p`` of a template says that the
template would begin at ``i - p``. Where enough anchors, by weight, agree on that
beginning, the template's key phrases are looked for word for word.

A phrase must be whole: all its anchors agree exactly. As every occurrence has all its
anchors, none is missed. In a notice, words may be missing, added or changed, so the
beginnings may lie ``slack`` words apart.

Words are runs of letters, digits and characters beyond ASCII; A-Z count as a-z."""

from __future__ import annotations

from array import array
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetwise.llm.frames import slices

ANCHORS = 12
PIECE_BYTES = 1 << 20
# Bytes of A-Z become those of a-z, and other ASCII signs than letters and digits a space.
SEPARATED = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))


@dataclass(frozen=True)
class Template:
    """``keys`` must stand in the text word for word; by default all of ``text``."""

    license: str
    text: str
    keys: tuple[str, ...] = ()
    slack: int = 0
    share: float = 1.0


def notice(license: str, text: str, *keys: str) -> Template:
    """A longer text that counts as found with 60 % of its anchors' weight."""
    return Template(license, text, keys, slack=12, share=0.6)


PHRASES = (
    Template("mit", "under the MIT License"),
    Template("apache-2", "Apache License, Version 2"),
    Template("cc-by-nc", "CC BY-NC"),
)

# The opening or the usual notice of common licences, as their publishers word them.
NOTICES = (
    notice(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software without restriction, including "
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software",
        "to deal in the Software without restriction",
    ),
    notice(
        "apache-2",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
        "except in compliance with the License",
        "apache.org/licenses/LICENSE-2",
    ),
    notice(
        "gpl-3",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
        "by the Free Software Foundation, either version 3 of the License",
        "GNU General Public License",
        "version 3 of the License",
    ),
    notice(
        "gpl-2",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
        "by the Free Software Foundation; either version 2 of the License",
        "GNU General Public License",
        "version 2 of the License",
    ),
    Template("gpl-3", "GNU General Public License, version 3"),
    Template("gpl-2", "GNU General Public License, version 2"),
    notice(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        "use in source and binary forms",
    ),
    notice(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
        "for any purpose with or without fee",
    ),
    Template("mpl-2", "Mozilla Public License, v. 2.0"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
)


def pieces(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text in order, in lists from about a megabyte of it each."""
    text, start = text.translate(SEPARATED), 0
    while start < len(text):
        stop = text.find(b" ", start + PIECE_BYTES)
        stop = len(text) if stop < 0 else stop
        yield text[start:stop].split()
        start = stop


def words_of(text: str) -> list[bytes]:
    return [word for part in pieces(text.encode()) for word in part]


def document_counts(docs: DataFrame, vocabulary: set[bytes]) -> tuple[int, dict[bytes, int]]:
    """The number of documents, and of those with each word of ``vocabulary``. Each task
    counts its own; what comes together is a row for each word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()
        for part in slices(batches, "text"):
            for text in part.column("text").cast(pa.binary()).to_pylist():
                found[b""] += 1
                found.update(set().union(*(vocabulary.intersection(words) for words in pieces(text or b""))))
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())], names=["word", "n"]
        )

    rows = docs.select("text").mapInArrow(run, "word binary, n long").groupBy("word").sum("n").collect()
    counts = {bytes(word): n for word, n in rows}
    return counts.pop(b"", 0), counts


class Index:
    """Where the anchors of all templates stand, for looking texts up."""

    def __init__(self, templates: tuple[Template, ...], total: int, counts: dict[bytes, int]):
        self.templates = templates
        texts = [words_of(t.text) for t in templates]
        self.number = {w: i for i, w in enumerate(sorted({w for text in texts for w in text}), 1)}
        self.keys = [[self.ids(words_of(k)) for k in t.keys or (t.text,)] for t in templates]
        self.length = [len(text) for text in texts]
        self.postings = defaultdict(list)  # word number -> (template, place in it, weight)
        self.is_anchor = np.zeros(len(self.number) + 1, dtype=bool)
        for t, text in enumerate(texts):
            idf = {w: log((total + 1) / (counts.get(w, 0) + 1)) + 1e-6 for w in text}
            anchors = sorted(idf, key=lambda w: (-idf[w], w))[:ANCHORS]
            places = [(p, w) for p, w in enumerate(text) if w in anchors]
            whole = sum(idf[w] for _, w in places)
            for p, w in places:
                self.postings[self.number[w]].append((t, p, idf[w] / whole))
                self.is_anchor[self.number[w]] = True

    def ids(self, words: list[bytes]) -> bytes:
        """Words as numbers of two bytes each, 0 for those in no template."""
        return array("H", map(self.number.get, words, repeat(0))).tobytes()

    def has_keys(self, template: int, text: array, start: int) -> bool:
        slack = self.templates[template].slack
        near = text[max(0, start - slack) : start + self.length[template] + slack].tobytes()

        def stands(key: bytes) -> bool:
            at = near.find(key)
            while at > 0 and at % 2:  # between two words
                at = near.find(key, at + 1)
            return at >= 0

        return all(stands(key) for key in self.keys[template])

    def find(self, text: bytes) -> tuple[int, list[tuple]]:
        """The number of words, and (license, template, word, score) of each match."""
        ids = array("H")
        for words in pieces(text):
            ids.frombytes(self.ids(words))
        begins = defaultdict(list)
        if ids:
            numbers = np.frombuffer(ids, dtype=np.uint16)
            for i in np.flatnonzero(self.is_anchor[numbers]).tolist():
                for t, p, weight in self.postings[ids[i]]:
                    begins[t].append((i - p, p, weight))
        found = []
        for t, votes in begins.items():
            template, votes = self.templates[t], sorted(votes)
            i = 0
            while i < len(votes):
                # anchors that agree with the first, each place counted once
                stop, agree = i, {}
                while stop < len(votes) and votes[stop][0] - votes[i][0] <= template.slack:
                    agree[votes[stop][1]] = votes[stop][2]
                    stop += 1
                score = min(1.0, sum(agree.values()))
                start = max(0, votes[i][0])
                if score >= template.share - 1e-9 and self.has_keys(t, ids, start):
                    found.append((template.license, template.text, start, score))
                    i = stop
                else:
                    i += 1
        return len(ids), sorted(found, key=lambda x: (x[2], x[0], x[1]))


MATCHES = "array<struct<license: string, template: string, word: long, score: double>>"
_MATCHES = pa.list_(
    pa.struct([("license", pa.string()), ("template", pa.string()), ("word", pa.int64()), ("score", pa.float64())])
)


def scan(docs: DataFrame, templates: tuple[Template, ...] = PHRASES + NOTICES) -> DataFrame:
    """For each row of ``docs`` (doc_id, text; other columns are left out): its n_words, and
    as ``matches`` the license, template and first word (from 0) of each place that holds a
    template, with the share of the template's weight found there.

    Null texts have no words. Repeated rows give repeated results."""
    vocabulary = {w for t in templates for w in words_of(t.text)}
    index = Index(templates, *document_counts(docs, vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            found = [index.find(text or b"") for text in part.column("text").cast(pa.binary()).to_pylist()]
            matches = [[dict(zip(("license", "template", "word", "score"), m, strict=True)) for m in ms] for _, ms in found]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([n for n, _ in found], pa.int64()), pa.array(matches, _MATCHES)],
                names=["doc_id", "n_words", "matches"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, n_words long, matches {MATCHES}")
