"""Language identification by filters of byte n-grams that hold a bit for each
language.

**Learning.** The n-grams of the labelled texts are counted by language over all
rows. A language keeps the n-grams that make up at least ``min_share`` of its
own, so at most ``1 / min_share`` of them, however large the corpus.

**Filter.** A Bloom filter for each language, stored bit-sliced: one table whose
entries hold a bit for each language. The entries that an n-gram hashes to,
combined with *and*, are the set of all languages that contain it.

**Decision.** Over a text's n-grams, each language's bits are counted. A language
whose filter is fuller also gets more bits by chance; with ``p`` the chance of a
false bit, ``(hits - n * p) / (1 - p)`` takes them away. The largest number wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwise.llm.frames import checkpointed, slices, widened
from fleetwise.llm.words import mix, text_bytes

GRAM = 4
MIN_SHARE = 2e-5
HASHES = 3
BITS_A_GRAM = 12
UNKNOWN = "und"

# ASCII other than letters counts as a space
LETTERS = np.arange(256, dtype=np.uint8)
LETTERS[[c for c in range(128) if not chr(c).isalpha()]] = 32


def grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams of the lower-case texts as numbers, and each one's text."""
    data, offsets = text_bytes(pc.utf8_lower(column))
    data = LETTERS[data].astype(np.uint32)
    n = max(0, len(data) - GRAM + 1)
    keys = data[:n].copy()
    for i in range(1, GRAM):
        keys |= data[i : i + n] << np.uint32(8 * i)
    text = np.repeat(np.arange(len(column), dtype=np.int32), np.diff(offsets))
    inside = text[:n] == text[GRAM - 1 :][:n]
    return keys[inside], text[:n][inside]


def count_grams(texts: DataFrame) -> DataFrame:
    """(lang, gram, n) over all rows of ``texts`` (text, lang)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}

        def summed(parts: list) -> tuple[np.ndarray, np.ndarray]:
            keys, at = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
            return keys, np.bincount(at, np.concatenate([n for _, n in parts])).astype(np.int64)

        for part in slices(batches, "text"):
            for lang in pc.unique(part.column("lang")).to_pylist():
                own = part.column("text").filter(pc.equal(part.column("lang"), lang))
                parts = held.setdefault(lang, [])
                parts.append(np.unique(grams(own)[0], return_counts=True))
                if len(parts) > 8:
                    parts[:] = [summed(parts)]
        for lang, parts in held.items():
            keys, n = summed(parts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(keys), pa.string()), pa.array(keys.astype(np.int64)), pa.array(n)],
                names=["lang", "gram", "n"],
            )

    counted = texts.select("text", "lang").mapInArrow(run, "lang string, gram long, n long")
    return counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


@dataclass
class LanguageFilter:
    """``table[slot]`` has a bit for each of ``languages`` (eight to a byte);
    ``chance`` is the share of n-grams that each would contain by chance."""

    languages: list[str]
    table: np.ndarray
    chance: np.ndarray

    def slots(self, keys: np.ndarray) -> Iterator[np.ndarray]:
        mixed = mix(keys.astype(np.uint64) + np.uint64(1))
        for i in range(HASHES):
            yield (mixed >> np.uint64(21 * i)).astype(np.int64) & (len(self.table) - 1)

    @classmethod
    def build(cls, kept: dict[str, np.ndarray]) -> LanguageFilter:
        languages = sorted(kept)
        most = max((len(x) for x in kept.values()), default=1)
        size = 1 << min(21, int(np.ceil(np.log2(max(2, most * BITS_A_GRAM)))))
        out = cls(languages, np.zeros((size, -(-len(languages) // 8)), np.uint8), np.zeros(0))
        for i, lang in enumerate(languages):
            for slot in out.slots(kept[lang]):
                out.table[slot, i // 8] |= np.uint8(1 << i % 8)
        full = [
            (out.table[:, i // 8] >> np.uint8(i % 8) & 1).mean() for i in range(len(languages))
        ]
        out.chance = np.array(full) ** HASHES
        return out

    def counts(self, column: pa.Array) -> np.ndarray:
        """Corrected hits of each language (columns) in each text (rows)."""
        keys, text = grams(column)
        masks = None
        for slot in self.slots(keys):
            got = self.table[slot]
            masks = got if masks is None else masks & got
        bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
        hits = [
            np.bincount(text.astype(np.int64) * 256 + masks[:, i], minlength=len(column) * 256)
            .reshape(-1, 256) @ bits
            for i in range(self.table.shape[1])
        ]
        n = np.bincount(text, minlength=len(column))[:, None]
        hits = np.concatenate(hits, axis=1)[:, : len(self.languages)]
        return np.maximum(hits - n * self.chance, 0) / np.maximum(1 - self.chance, 1e-9)


def learn(texts: DataFrame, min_share: float = MIN_SHARE) -> LanguageFilter:
    """Learn from all rows of ``texts`` (text, lang) with a language."""
    counts = checkpointed(count_grams(texts.where("lang is not null")))
    totals = {r.lang: r.n for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    if not totals:
        return LanguageFilter.build({})
    least = F.create_map(*[F.lit(x) for k, n in totals.items() for x in (k, n * min_share)])
    # at most 1 / min_share rows for each language
    kept = counts.where(F.col("n") >= least[F.col("lang")]).select("lang", "gram").toArrow()
    langs, keys = kept["lang"].to_numpy(), kept["gram"].to_numpy()
    return LanguageFilter.build({lang: keys[langs == lang] for lang in totals})


def identify(docs: DataFrame, languages: LanguageFilter) -> DataFrame:
    """Add lang_pred and score (0 to 1: how far the best language leads the
    second) to each row of ``docs``, by its whole ``text``.

    Texts that are null or have no letter are ``und`` with score 0, and so is
    every text if no language was learned. Of languages with equal counts, the
    first by name is taken. Columns of these names are replaced."""
    docs = docs.drop("lang_pred", "score")
    schema = widened(docs, "lang_pred string, score double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            text = part.column("text")
            known = pc.fill_null(pc.match_substring_regex(text, r"\pL"), False)
            known = known.to_numpy(zero_copy_only=False) & bool(languages.languages)
            if languages.languages:
                hits = languages.counts(text)
                best = hits.argmax(axis=1)
                top = hits[np.arange(len(best)), best]
                hits[np.arange(len(best)), best] = 0
                score = np.where(known & (top > 0), top / np.maximum(top + hits.max(axis=1), 1e-9), 0)
                names = np.array(languages.languages, dtype=object)[best]
            else:
                names, score = np.full(len(known), UNKNOWN, dtype=object), np.zeros(len(known))
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array(np.where(known, names, UNKNOWN), pa.string()), pa.array(score)],
                names=schema.names,
            )

    return docs.mapInArrow(run, schema)


def id_remainder(column: str, parts: int) -> Column:
    """A lasting split of rows by id: crc32 of the id as text, modulo ``parts``."""
    return F.crc32(F.col(column).cast("string")) % parts
