"""Documents that contain benchmark texts, word for word or paraphrased.

**Latent space.** Passages are TF-IDF vectors over the benchmark's words; other words say
nothing about it. A randomised singular value decomposition of all passages finds the
directions in which they vary most: the vectors are multiplied with a few random ones and
back, summed over all tasks, and the sum is decomposed. What passages share by topic and
phrase stays close in that space even if single words are replaced.

**Weights.** A word weighs more the fewer contexts it has, its two neighbours. Copies of a
text add no contexts, so a benchmark text keeps its weight if a third of all documents hold it.

**Search.** A benchmark text is cut into parts of up to ``PART`` words, and a document is
covered by windows of about a part's length. Those whose cosine with it is at least
``COSINE``, and that reach ``MASS`` of its length in its direction, are candidates. The place
is then widened to the whole benchmark text.

**Checks.** The longest common subsequence of words must have ``COMMON`` of the benchmark
text's words. Unless it has nearly all (``NEARLY``), it must also have half of the answer's:
of the words of the last sentence."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwise.llm.frames import slices
from fleetwise.llm.words import Words, mix, split, text_bytes

RANK = 48
PART = 400  # words of a benchmark text that are searched together
RECENT = 1 << 18  # contexts of words that a task remembers
WINDOWS = 8192  # windows that are compared at once
COMMON_WORD = 4.0
MASS = 0.6
STEP = 8
COSINE = 0.5
COMMON = 0.7
ANSWER = 0.5
NEARLY = 0.9
WIDTHS = np.array([3, 4, 5, 6, 8, 11, 16, 25, 50, 100])

PLAIN = np.arange(256, dtype=np.uint8)
PLAIN[[c for c in range(128) if not chr(c).isalnum()]] = 32


def plain_words(column: pa.Array) -> Words:
    """Words of letters and digits, in lower case."""
    data, offsets = text_bytes(pc.utf8_lower(column))
    return split(PLAIN[data], offsets)


@dataclass
class Benchmark:
    """Items as lists of word hashes, how many of the last belong to the answer, and the
    sorted ``vocabulary``."""

    ids: list[int]
    items: list[np.ndarray]
    answers: list[int]
    vocabulary: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> Benchmark:
        """From (item_id, text). Null and empty texts are left out. Words of many items are
        not in the vocabulary, unless an item has hardly any others."""
        ids, items, answers = [], [], []
        for item, text in zip(rows["item_id"].to_pylist(), rows["text"].to_pylist(), strict=True):
            parts = [p for p in re.split(r"[.?!]\s|\n", text or "") if p.strip()]
            own = plain_words(pa.array([text or "", parts[-1] if parts else ""]))
            if own.first[1]:
                ids.append(item)
                items.append(own.hash[: own.first[1]])
                answers.append(int(own.first[2] - own.first[1]))
        if not items:
            return cls(ids, items, answers, np.zeros(0, np.uint64))
        each, n = np.unique(np.concatenate([np.unique(x) for x in items]), return_counts=True)
        rare = each[n <= max(3, len(items) // 20)]
        few = [x for x in items if np.isin(x, rare).sum() < 3]
        return cls(ids, items, answers, np.unique(np.concatenate([rare, *few])))

    def parts(self) -> list[tuple[int, int, int]]:
        """(item, begin, end) of the parts into which items are cut, of about equal length."""
        out = []
        for i, item in enumerate(self.items):
            ends = np.linspace(0, len(item), -(-len(item) // PART) + 1).astype(int).tolist()
            out += [(i, *ends[j : j + 2]) for j in range(len(ends) - 1)]
        return out

    def steps(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Texts are cut into steps of ``STEP`` words. Returns the first step of each text,
        with the end added, and for each known word its number, its step and its place."""
        count = -(-np.diff(words.first) // STEP)
        first = np.concatenate([[0], np.cumsum(count)])
        maybe = np.zeros(1 << 20, dtype=bool)
        maybe[(self.vocabulary & np.uint64((1 << 20) - 1)).astype(np.int64)] = True
        at = np.flatnonzero(maybe[(words.hash & np.uint64((1 << 20) - 1)).astype(np.int64)])
        word = np.searchsorted(self.vocabulary, words.hash[at])
        known = self.vocabulary[np.minimum(word, len(self.vocabulary) - 1)] == words.hash[at]
        at, word = at[known], word[known]
        text = words.text[at]
        return first, word, first[text] + (at - words.first[text]) // STEP, at


def sum_rows(values: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """Sums of ``values`` by ``row``, which is sorted."""
    out = np.zeros((rows, values.shape[1]), dtype=values.dtype)
    if len(row):
        start = np.flatnonzero(np.concatenate([[True], row[1:] != row[:-1]]))
        out[row[start]] = np.add.reduceat(values, start, axis=0)
    return out


def latent_space(docs: DataFrame, benchmark: Benchmark, rank: int) -> np.ndarray:
    """A row of ``rank`` numbers for each word: its weight times its part in the leading
    directions of a randomised singular value decomposition of all passages (four steps
    each), scaled so that each direction counts alike.

    One pass multiplies the passages with random vectors and back, and counts the contexts of
    each word. Words in a context met a short while ago are left out of both, or else the
    leading directions would be those in which copies of one text differ. Words with more than
    one context for each ``e ** COMMON_WORD`` steps weigh nothing."""
    size = len(benchmark.vocabulary)
    rank = min(rank, size)
    chance = np.random.default_rng(0).normal(size=(size, rank)).astype(np.float32)
    names = ["n", *(f"d{i}" for i in range(rank))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = np.zeros((size + 1, rank + 1))  # the last row counts the steps
        recent = np.zeros(RECENT, dtype=np.uint64)
        for part in slices(batches, "text"):
            words = plain_words(part.column("text"))
            first, word, step, at = benchmark.steps(words)
            around = np.concatenate([[0], words.hash, [0]]).astype(np.uint64)
            context, one = np.unique(mix(around[at] ^ mix(around[at + 1] ^ mix(around[at + 2]))), return_index=True)
            slot = (context & np.uint64(RECENT - 1)).astype(np.int64)
            new = recent[slot] != context
            recent[slot] = context
            one = np.sort(one[new])  # repeated words say nothing new of how passages vary
            word, step = word[one], step[one]
            out[:size, 0] += np.bincount(word, minlength=size)
            out[size, 0] += first[-1]
            passage = step // 4
            there = sum_rows(chance[word], passage, int(first[-1]) // 4 + 1)
            order = np.argsort(word, kind="stable")
            out[:size, 1:] += sum_rows(there[passage[order]], word[order], size)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(size + 1)), *map(pa.array, out.T)], names=["word", *names]
        )

    parts = docs.select("text").mapInArrow(run, "word long, " + ", ".join(f"{n} double" for n in names))
    got = parts.groupBy("word").agg(*[F.sum(n).alias(n) for n in names]).orderBy("word").toArrow()
    if not got.num_rows:
        return np.zeros((size, rank), dtype=np.float32)
    n, *back = (got[x].to_numpy() for x in names)
    weight = np.maximum(np.log((n[-1] + 1) / (n[:-1] + 0.5)) - COMMON_WORD, 1e-3)[:, None]
    left, spread, _ = np.linalg.svd(weight * np.stack(back, axis=1)[:-1], full_matrices=False)
    return (weight * left / np.sqrt(np.maximum(spread / max(spread[0], 1e-9), 1e-6))).astype(np.float32)


def places_of(item: list[int]) -> dict[int, int]:
    """A bit mask of the places of each word."""
    places: dict[int, int] = {}
    for i, x in enumerate(item):
        places[x] = places.get(x, 0) | 1 << i
    return places


def common_subsequence(places: dict[int, int], length: int, words: list[int]) -> int:
    """A bit mask of the places of an item in a longest common subsequence, by the
    bit-parallel method: a row of the usual table is the bits of one number."""
    full = (1 << length) - 1
    row = full
    for match in map(places.get, words):
        if match:
            both = row & match
            row = ((row + both) | (row - both)) & full
    return ~row & full


def enough(found: int, length: int, answer: int) -> bool:
    """Whether the places ``found`` of an item of ``length`` words, the last ``answer`` of
    which are its answer, make a leak."""
    n = found.bit_count()
    return n >= COMMON * length and (
        n >= NEARLY * length or (found >> length - answer).bit_count() >= ANSWER * answer
    )


def find_leaks(docs: DataFrame, items: DataFrame, rank: int = RANK) -> DataFrame:
    """(doc_id, item_id, cosine, common, word, stop) for each place in ``docs`` (doc_id,
    text) that holds a text of the benchmark ``items`` (item_id, text).

    ``common`` is the share of its words found in order, ``word`` and ``stop`` bound the
    place in words of letters and digits. Null and empty texts hold and give none. Equal
    rows are reported each. The benchmark must fit on the driver."""
    schema = "doc_id long, item_id long, cosine double, common double, word long, stop long"
    benchmark = Benchmark.of(items.select("item_id", "text").toArrow())
    if not benchmark.ids:
        return docs.sparkSession.createDataFrame([], schema)
    space = latent_space(docs, benchmark, rank)
    parts = benchmark.parts()
    texts = [benchmark.items[i][begin:end] for i, begin, end in parts]
    known = [np.searchsorted(benchmark.vocabulary, x[np.isin(x, benchmark.vocabulary)]) for x in texts]
    own = np.stack([space[x].sum(axis=0) for x in known])
    mass = np.maximum(np.linalg.norm(own, axis=1), 1e-9)
    own /= mass[:, None]
    places = [places_of(x.tolist()) for x in benchmark.items]
    # wherever a part begins, a window of its width holds all of it
    steps = [-(-len(x) // STEP) + 1 for x in texts]
    width = np.minimum(np.searchsorted(WIDTHS, steps), len(WIDTHS) - 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            words = plain_words(part.column("text"))
            first, word, step, _ = benchmark.steps(words)
            total = int(first[-1])
            sums = np.zeros((total + 1, space.shape[1]), dtype=np.float32)
            np.cumsum(sum_rows(space[word], step, total), axis=0, out=sums[1:], dtype=np.float32)
            text = np.repeat(np.arange(part.num_rows), np.diff(first))
            rows, whole = [], {}
            for kind in np.unique(width):
                stop = np.minimum(np.arange(total) + WIDTHS[kind], first[text + 1])
                window = sums[stop] - sums[:-1]
                reach = np.sqrt(np.einsum("ij,ij->i", window, window))
                chosen = np.flatnonzero(width == kind)
                heavy = np.flatnonzero(reach >= MASS * mass[chosen].min())
                hits = []
                for low in range(0, len(heavy), WINDOWS):
                    some = heavy[low : low + WINDOWS]
                    along = own[chosen] @ window[some].T
                    item, at = np.nonzero(along >= np.maximum(COSINE * reach[some], MASS * mass[chosen, None]))
                    hits.append((item, some[at], along[item, at] / reach[some[at]]))
                if not hits:
                    continue
                item, at, cosine = map(np.concatenate, zip(*hits, strict=True))
                order = np.lexsort((at, item))
                item, at, cosine = item[order], at[order], cosine[order]
                # neighbouring windows are one place
                new = np.ones(len(at), dtype=bool)
                new[1:] = (item[1:] != item[:-1]) | (at[1:] > at[:-1] + 1) | (text[at[1:]] != text[at[:-1]])
                begin = np.flatnonzero(new)
                end = np.append(begin[1:], len(at))[: len(begin)]
                for i, j in zip(begin.tolist(), end.tolist(), strict=True):
                    (which, before, end_of_part), doc = parts[chosen[item[i]]], int(text[at[i]])
                    low, high = words.first[doc], words.first[doc + 1]
                    length = len(benchmark.items[which])
                    # the rest of a long text, which may have a tenth more words here
                    before, after = before * 11 // 10, (length - end_of_part) * 11 // 10
                    start = int(max(low, low + (at[i] - first[doc] - 1) * STEP - before))
                    last = int(min(high, low + (stop[at[j - 1]] - first[doc] + 1) * STEP + after))
                    seen = whole.setdefault((doc, which), [])
                    if any(min(last, y) - max(start, x) > length // 2 for x, y in seen):
                        continue  # another part of a long text has found this place
                    if before or after:
                        seen.append((start, last))
                    found = common_subsequence(places[which], length, words.hash[start:last].tolist())
                    if enough(found, length, benchmark.answers[which]):
                        best = float(cosine[i:j].max())
                        rows.append((
                            doc, benchmark.ids[which], best, found.bit_count() / length,
                            start - int(low), last - int(low),
                        ))
            if rows:
                doc, *others = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(doc)), *map(pa.array, others)],
                    names=["doc_id", "item_id", "cosine", "common", "word", "stop"],
                )

    return docs.select("doc_id", "text").mapInArrow(run, schema)
