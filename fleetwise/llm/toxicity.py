"""Toxicity by a learned lexicon, matched with spelling errors, in context.

**Lexicon.** Terms are stems: beginnings of words that occur in toxic texts too often for
chance and hardly in others. Words of two or three letters are terms only as a whole. Near
copies of a text count once, so that its other rare words don't become terms. Of beginnings
that contain each other, the longest that loses few of the texts is taken, so "stupid" rather
than "stup".

**Automaton.** The stems form a trie. It is intersected with the Levenshtein
automata of words within one edit of a stem (none for short ones): a state is the
set of (trie node, edits) that the letters read so far can have reached. Two swapped
letters are one edit, and so is a digit or symbol between letters, as in "st*pid". The
reachable states are numbered once, and then all words of many texts walk the
table together, letter by letter; nearly all drop out after a few letters.

**Context.** A match counts by what stands around it: for the words and quotation
marks within ``REACH`` words it is learned how often they stand near a match in
toxic and in other texts. So reported speech can weigh less than abuse.

**Score.** The weights of a text's matches are added up, and a logistic curve
turns the sum into a probability."""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwise.llm.frames import checkpointed, slices, widened
from fleetwise.llm.near_duplicates import shingles
from fleetwise.llm.quality import fit_curve, labelled_sample

SAMPLE_ROWS = 20_000
STEM = range(4, 17)
WHOLE = range(2, 4)
CHANCE = 1e-6
FEW_TEXTS = 3
MIN_SHARE = 0.01
MIN_RATIO = 20.0
KEPT_SHARE = 0.75
EDIT_LENGTH = 5
REACH = 5
CONTEXTS = 4096
END = " "
LETTERS = re.compile(r"[^\W\d_]+")
# letters with single digits or symbols between them
JOINED = re.compile(r"[^\W\d_]+(?:(?:[^\w\s]|[\d_])[^\W\d_]+)*")
AROUND = re.compile(r"[^\W\d_]+|[\"'«»„“”‚‘’`]")


def stems_of(text: str) -> set[str]:
    """Beginnings of the text's words, and its short words with ``END``."""
    out = set()
    for joined in set(JOINED.findall(text.lower())):
        words = LETTERS.findall(joined)
        out |= {w[:n] for w in words for n in STEM if n <= len(w)}
        if len(words[-1]) in WHOLE:
            out.add(words[-1] + END)
    return out


def telling(n_toxic: int, n_other: int) -> Column:
    """Whether a term's numbers of toxic and other texts, ``n1`` and ``n0``, tell that it is
    toxic: its share of the toxic texts is ``MIN_RATIO`` times that of the others, and by
    Chernoff's bound chance gives such numbers with a probability under ``CHANCE``."""
    n0, n1 = F.col("n0"), F.col("n1")
    share = n_toxic / (n_toxic + n_other)
    both = n0 + n1
    surprise = n1 * F.log(n1 / (both * share))
    if n_other:
        surprise += F.when(n0 > 0, n0 * F.log(n0 / (both * (1 - share)))).otherwise(0.0)
    often = n1 / n_toxic >= MIN_RATIO * (n0 + 1) / max(1, n_other)
    return (n1 > 0) & often & (surprise >= -log(CHANCE))


def choose_stems(toxic: dict[str, int]) -> list[str]:
    """The longest of the beginnings that contain each other, from the numbers of toxic
    texts that have each."""
    good = set(toxic)
    longer = defaultdict(list)
    for s in good:
        longer[s[:-1]].append(s)
    chosen = set()
    for s in good:
        if s[:-1] in good:
            continue
        ahead = [s]
        while ahead:
            s = ahead.pop()
            kept = [x for x in longer[s] if toxic[x] >= KEPT_SHARE * toxic[s]]
            ahead += kept
            if not kept:
                chosen.add(s)
    return sorted(chosen)


def drop_redundant(stems: list[str], texts: list[list[str]]) -> list[str]:
    """Stems in order of the toxic ``texts`` they account for. At first a text counts half for
    each chosen stem that it has, until no other stem accounts for ``MIN_SHARE`` of them.
    Then only texts without a chosen stem count, and each rare stem needs ``FEW_TEXTS`` of them.
    What is dropped are other rare words of the same texts."""
    where = defaultdict(list)
    for i, own in enumerate(texts):
        for stem in own:
            where[stem].append(i)
    left, chosen, rest = np.ones(len(texts)), [], set(where) & set(stems)
    for less, least in ((0.5, max(1, MIN_SHARE * len(texts))), (0.0, FEW_TEXTS)):
        left[left < 1] *= less > 0
        while rest:
            best = max(sorted(rest), key=lambda s: left[where[s]].sum())
            if left[where[best]].sum() < least:
                break
            chosen.append(best)
            rest.discard(best)
            left[where[best]] *= less
    return sorted(chosen)


@lru_cache(maxsize=1)
def kinds_of_characters() -> np.ndarray:
    """For characters up to U+2FFFF: 2 for letters, 0 for blanks, and 1 for all others."""
    return np.array([2 if chr(c).isalpha() else 0 if chr(c).isspace() else 1 for c in range(0x30000)])


@dataclass
class Automaton:
    """``step[state, letter]`` is the next state, 0 the dead one and 1 the start.
    ``match[state]`` is 2 * term for a term as it is, 2 * term + 1 for one with an
    edit, or -1. ``letter`` numbers the letters; 0 stands for all others. A word's end is
    read as ``END``, which only whole words in the lexicon have."""

    letter: dict[str, int]
    step: np.ndarray
    match: np.ndarray

    @classmethod
    def build(cls, stems: list[str]) -> Automaton:
        letter = {c: i + 1 for i, c in enumerate(sorted({END, *"".join(stems)}))}
        children, ends, room = [{}], {}, [0]
        for term, stem in enumerate(stems):
            node = 0
            for c in stem:
                if letter[c] not in children[node]:
                    children[node][letter[c]] = len(children)
                    children.append({})
                    room.append(0)
                node = children[node][letter[c]]
            ends[node] = term
            if len(stem) >= EDIT_LENGTH:
                node = 0
                for c in stem:  # edits may happen on the way to long enough stems only
                    room[node] = 1
                    node = children[node][letter[c]]
                room[node] = 1

        def closed(places: set[tuple[int, int]]) -> frozenset[tuple[int, int]]:
            """With the letters of a stem that may have been left out."""
            left_out = {
                (child, 1)
                for node, edits in places if not edits and node
                for child in children[node].values() if room[child] and child not in ends
            }
            all_places = places | left_out
            return frozenset(p for p in all_places if p[1] != 1 or (p[0], 0) not in all_places)

        start = closed({(0, 0)})
        number, states, step = {frozenset(): 0, start: 1}, [frozenset(), start], []
        for state in states:
            row = []
            for c in range(len(letter) + 1):
                after = set()
                for node, edits in state:
                    if edits > 1:  # of two swapped letters, the first has still to come
                        after |= {(node, 1)} if c == edits - 1 else set()
                        continue
                    if c in children[node]:
                        after.add((children[node][c], edits))
                    if not edits and node and c != letter[END]:  # the first letter is always as written
                        after |= {(x, 1) for x in children[node].values() if room[x]}
                        if room[node] and node not in ends:
                            after.add((node, 1))
                        after |= {
                            (children[x][c], first + 1)
                            for first, x in children[node].items() if c in children[x] and room[children[x][c]]
                        }
                after = closed(after)
                if after not in number:
                    number[after] = len(states)
                    states.append(after)
                row.append(number[after])
            step.append(row)
        match = [
            min((2 * ends[n] + e for n, e in s if n in ends and e < 2), key=lambda m: (m % 2, m), default=-1)
            for s in states
        ]
        return cls(letter, np.array(step, dtype=np.int32), np.array(match, dtype=np.int32))

    def find(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where each word of a lower-case text begins; the matched words and what
        they match."""
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        kind = kinds_of_characters()
        codes = np.append(np.minimum(codes, len(kind) - 1), ord(END))
        kind = kind[codes]
        seen = kind == 2
        start = np.flatnonzero(seen & ~np.append(False, seen[:-1]))
        numbers = np.zeros(0x30000, dtype=np.int32)
        for c, i in self.letter.items():
            numbers[ord(c)] = i
        read = np.where(seen, numbers[codes], self.letter[END])
        between = np.flatnonzero((kind[1:-1] == 1) & seen[:-2] & seen[2:]) + 1
        read[between], seen[between] = 0, True
        found = np.full(len(start), -1, dtype=np.int32)
        alive, at = np.arange(len(start)), start.copy()
        state = np.ones(len(start), dtype=np.int32)
        while len(alive):
            state = self.step[state, read[at]]
            match = self.match[state]
            new = (match >= 0) & ((found[alive] < 0) | (match % 2 == 0))
            found[alive[new]] = match[new]
            on = (state > 0) & seen[at]
            alive, at, state = alive[on], at[on] + 1, state[on]
        words = np.flatnonzero(found >= 0)
        return start, words, found[words]


def matches(automaton: Automaton, texts: list[str]) -> Iterator[tuple[int, int, list[int]]]:
    """(text, match, contexts) for each matched word."""
    texts = [x.lower() for x in texts]
    joined = "\n".join(texts)
    begins = np.cumsum([0, *(len(x) + 1 for x in texts)])
    start, words, found = automaton.find(joined)
    owner = np.searchsorted(begins, start[words], side="right") - 1
    for word, match, text in zip(words.tolist(), found.tolist(), owner.tolist(), strict=True):
        low = max(int(start[max(0, word - REACH)]) - 1, int(begins[text]))
        high = int(start[word + REACH]) if word + REACH < len(start) else len(joined)
        around = set(AROUND.findall(joined[low : min(high, int(begins[text + 1]))]))
        own = (JOINED if match % 2 else LETTERS).match(joined, int(start[word])).group()
        around.difference_update(LETTERS.findall(own))
        yield text, match, [zlib.crc32(x.encode("utf-8", "replace")) % CONTEXTS for x in around]


@dataclass
class Lexicon:
    """Stems with the weight of each match (as written, with an edit) and of each
    context."""

    stems: list[str]
    weight: np.ndarray
    context: np.ndarray
    slope: float = 1.0
    shift: float = -3.0
    automaton: Automaton = field(init=False)

    def __post_init__(self):
        self.automaton = Automaton.build(self.stems)

    def sums(self, texts: list[str]) -> np.ndarray:
        best: dict[tuple[int, int], float] = {}
        for text, match, around in matches(self.automaton, texts):
            value = self.weight[match] + self.context[around].mean() if around else self.weight[match]
            best[text, match] = max(best.get((text, match), 0.0), value)
        out = np.zeros(len(texts))
        for (text, _), value in best.items():
            out[text] += value
        return out

    def score(self, texts: list[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.sums(texts) + self.shift, -500, 500)))


def count_by_label(texts: DataFrame, find, key: str) -> DataFrame:
    """(key, n0, n1): for each key that ``find(text list)`` gives for a text, how
    many texts of label 0 and 1 have it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = (Counter(), Counter())
        for part in slices(batches, "text"):
            own = [x or "" for x in part.column("text").to_pylist()]
            for label, keys in zip(part.column("label").to_pylist(), find(own), strict=True):
                counts[label].update(keys)
        keys = list(counts[0] | counts[1])
        numbers = [pa.array([c[k] for k in keys], pa.int64()) for c in counts]
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), *numbers], names=[key, "n0", "n1"])

    found = texts.select("text", "label").mapInArrow(run, f"{key} string, n0 long, n1 long")
    return found.groupBy(key).agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1"))


def without_copies(texts: DataFrame) -> DataFrame:
    """One of the ``texts`` (text, label) with the same smallest shingle of five words, as most
    near copies have."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            keys, first = shingles(part.column("text"), 5)
            least = np.append(keys, 0)[np.where(np.diff(first) > 0, first[:-1], len(keys))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(least.astype(np.int64)), part.column("text"), part.column("label")],
                names=["least", "text", "label"],
            )

    found = texts.select("text", "label").mapInArrow(run, "least long, text string, label int")
    return checkpointed(found.groupBy("least").agg(F.min("text").alias("text"), F.min("label").alias("label")).drop("least"))


def learn(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Lexicon:
    """Learn from the texts of ``docs`` (doc_id, text) with ``labels`` (doc_id,
    label 0 or 1), a sample of about ``sample_rows`` labelled rows chosen by id.
    Without toxic texts the lexicon is empty."""
    sample = labelled_sample(docs, labels, sample_rows)
    total = {r.label: r.n for r in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}
    n_other, n_toxic = total.get(0, 0), total.get(1, 0)
    none = Lexicon([], np.zeros(0), np.zeros(CONTEXTS))
    if not n_toxic:
        return none

    texts = without_copies(sample.where("label = 1"))
    n_distinct = texts.count()
    stems = count_by_label(
        texts.unionByName(sample.where("label = 0").select("text", "label")), lambda texts: map(stems_of, texts), "stem"
    )
    stems = choose_stems({r.stem: r.n1 for r in stems.where(telling(n_distinct, n_other)).collect()})
    wanted = frozenset(stems)

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            found = [sorted(stems_of(x or "") & wanted) for x in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.string()))], names=["stems"])

    # short lists for the toxic texts of the sample
    lists = texts.select("text").mapInArrow(own, "stems array<string>")
    stems = drop_redundant(stems, lists.toArrow()["stems"].to_pylist())
    out = Lexicon(stems, np.zeros(0), np.zeros(CONTEXTS))
    if not out.stems:
        return none

    def parts(texts: list[str]) -> Iterator[set[str]]:
        keys = [set() for _ in texts]
        for text, match, around in matches(out.automaton, texts):
            keys[text] |= {f"m{match}", *(f"c{x}" for x in around)}
        return iter(keys)

    out.weight = np.zeros(2 * len(out.stems))
    near = {r.key: (r.n0, r.n1) for r in count_by_label(sample, parts, "key").collect()}
    texts_near = [sum(n[i] for k, n in near.items() if k[0] == "m") for i in (0, 1)]
    for key, (n0, n1) in near.items():
        if key[0] == "m":
            ratio = (n1 + 0.5) / (n_toxic + 1) / ((n0 + 0.5) / (n_other + 1))
            out.weight[int(key[1:])] = np.log(ratio)
        else:  # 5: a context that was rarely seen says nothing
            usual = (texts_near[1] + 1) / (texts_near[0] + 1)
            out.context[int(key[1:])] = np.log((n1 + 5 * usual) / (n0 + 5) / usual)

    # an edit that the sample lacks counts as its term, less what edits in other texts speak against it
    edited = [sum(n[i] for k, n in near.items() if k[0] == "m" and int(k[1:]) % 2) for i in (0, 1)]
    edited[1] *= (n_other + 1) / (n_toxic + 1)
    for match in range(1, len(out.weight), 2):
        if f"m{match}" not in near:
            whole = out.weight[match - 1]
            out.weight[match] = min(whole, np.log((edited[1] + 5 * np.exp(whole)) / (edited[0] + 5)))

    def margins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            sums = out.sums([x or "" for x in part.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([pa.array(sums), part.column("label")], names=["sum", "label"])

    # about ``sample_rows`` rows of two numbers
    got = sample.select("text", "label").mapInArrow(margins, "sum double, label int").toArrow()
    labels = np.where(got["label"].to_numpy() == 1, 1, -1)
    out.slope, out.shift = fit_curve(got["sum"].to_numpy(), labels)
    return out


def score(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add ``score``, the probability that the whole text is toxic, to each row. Null
    and empty texts have no matches and get the lowest score. A column of this name
    is replaced."""
    docs = docs.drop("score")
    schema = widened(docs, "score double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            got = lexicon.score([x or "" for x in part.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(got)], names=schema.names)

    return docs.mapInArrow(run, schema)
