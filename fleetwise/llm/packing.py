"""Best-fit packing of documents into training sequences of a fixed length.

Lengths are whole numbers up to the capacity, so the number of documents of
each length (at most ``capacity`` counts) describes the whole packing problem.
The plan is made from these counts alone:

1. **Linear grouping.** Large lengths, sorted, are cut into groups holding
   equally many documents, and each is rounded up to its group's largest.
2. **Few-size configurations.** For these few sizes a linear programme over
   the ways to fill one sequence (column generation, a knapsack for each new
   column) finds how often to use each way. Fractions are rounded down.
3. **Substitution.** Actual documents take the places of the rounded ones.
4. **Best fit.** What is left of the large ones, then all small ones, longest
   first, go where the least room remains.

The plan is a list of *runs*: the r-th document of a length lies in a sequence
and at an offset that follow from r. So documents are never brought together:
each only needs its rank among those of equal length, which comes from counts
by task.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwise.llm.frames import checkpointed, slices

CAPACITY = 2048
GROUPS = 48
SMALL_SHARES = (0.25, 1 / 3, 0.5)
CACHED_WORDS = 600_000
ENCODED_BYTES = 1 << 21

PIECES = (
    "doc_id long, piece int, start long, length long, ids_crc32 long, task int, nth long"
)


@dataclass
class Bins:
    """``count`` alike sequences from number ``first``, with ``free`` places each."""

    first: int
    count: int
    free: int


@dataclass
class Plan:
    """Runs of (length, rank, n, per, first, offset): documents ``rank`` to
    ``rank + n - 1`` of ``length`` lie ``per`` to a sequence, from sequence
    ``first`` on, the first of each at ``offset``."""

    capacity: int
    runs: list[tuple[int, int, int, int, int, int]] = field(default_factory=list)
    sequences: int = 0
    ranks: dict[int, int] = field(default_factory=lambda: defaultdict(int))

    def place(self, length: int, bins: Bins, n: int, per: int) -> None:
        self.runs.append(
            (length, self.ranks[length], n, per, bins.first, self.capacity - bins.free)
        )
        self.ranks[length] += n

    def open(self, count: int) -> Bins:
        self.sequences += count
        return Bins(self.sequences - count, count, self.capacity)


def linear_groups(counts: dict[int, int], groups: int) -> list[list[tuple[int, int]]]:
    """(length, count) lists of groups with equally many documents, longest
    first. A length may lie in two groups."""
    total = sum(counts.values())
    if len(counts) <= groups:
        return [[(length, counts[length])] for length in sorted(counts, reverse=True)]
    bounds = [total * (g + 1) // groups for g in range(groups)]
    out, at, seen = [[]], 0, 0
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            take = min(left, bounds[at] - seen)
            if take:
                out[-1].append((length, take))
            left, seen = left - take, seen + take
            if seen == bounds[at] and at + 1 < groups:
                at += 1
                if out[-1]:
                    out.append([])
    return [group for group in out if group]


def configurations(
    sizes: np.ndarray, demand: np.ndarray, capacity: int, steps: int = 2000
) -> list[tuple[np.ndarray, int]]:
    """Ways to fill a sequence with the given sizes, and how often to use each
    (rounded down), from the linear programme that needs the fewest."""
    fill = np.diag(capacity // sizes).astype(float)
    used = demand / fill.diagonal()
    for _ in range(steps):
        worth = np.linalg.solve(fill.T, np.ones(len(sizes)))
        best, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
        for room in range(int(sizes.min()), capacity + 1):
            fits = np.flatnonzero(sizes <= room)
            gains = best[room - sizes[fits]] + worth[fits]
            pick = int(gains.argmax())
            if gains[pick] > best[room - 1] + 1e-12:
                best[room], last[room] = gains[pick], fits[pick]
            else:
                best[room] = best[room - 1]
        if best[capacity] <= 1 + 1e-7:
            break
        column, room = np.zeros(len(sizes)), capacity
        while room > 0:
            if last[room] < 0:
                room -= 1
            else:
                column[last[room]] += 1
                room -= sizes[last[room]]
        change = np.linalg.solve(fill, column)
        with np.errstate(divide="ignore", invalid="ignore"):
            ratio = np.where(change > 1e-9, used / change, np.inf)
        out = int(ratio.argmin())
        used = np.maximum(used - ratio[out] * change, 0)
        used[out] = ratio[out]
        fill[:, out] = column
    return [(fill[:, i].astype(int), int(used[i] + 1e-9)) for i in range(len(sizes))]


def plan(
    counts: dict[int, int],
    capacity: int = CAPACITY,
    groups: int = GROUPS,
    small_shares: tuple[float, ...] = SMALL_SHARES,
) -> Plan:
    """Where the documents of each length go; ``counts`` has how many there are
    of each length from 1 to ``capacity``. Lengths up to a share of the capacity
    are small; of the plans for ``small_shares``, the one with the fewest
    sequences is taken."""
    plans = [plan_once(counts, capacity, groups, share) for share in small_shares]
    return min(plans, key=lambda x: x.sequences)


def plan_once(counts: dict[int, int], capacity: int, groups: int, small_share: float) -> Plan:
    out, open_bins = Plan(capacity), defaultdict(list)
    rest = {length: n for length, n in counts.items() if n and length == capacity}
    large = {s: n for s, n in counts.items() if n and small_share * capacity < s < capacity}
    for length, n in rest.items():
        out.place(length, out.open(n), n, 1)

    if large:
        grouped = linear_groups(large, groups)
        merged: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for group in grouped:
            merged[group[0][0]] += group
        sizes = np.array(sorted(merged, reverse=True))
        demand = np.array([sum(n for _, n in merged[s]) for s in sizes])
        queues = [merged[s][::-1] for s in sizes]
        for pattern, copies in configurations(sizes, demand, capacity):
            slots = [g for g, times in enumerate(pattern) for _ in range(times)]
            while copies and all(queues[g] for g in slots):
                # as many copies as have documents of one length in each place
                need = defaultdict(int)
                for g in slots:
                    need[g] += 1
                n = min(copies, *(queues[g][-1][1] // need[g] for g in need))
                if n:
                    lengths = [queues[g][-1][0] for g in slots]
                    for g in need:
                        length, left = queues[g].pop()
                        if left > n * need[g]:
                            queues[g].append((length, left - n * need[g]))
                else:  # one sequence across a change of lengths
                    n, lengths = 1, []
                    if any(sum(x for _, x in queues[g]) < need[g] for g in need):
                        break
                    for g in slots:
                        length, left = queues[g].pop()
                        lengths.append(length)
                        if left > 1:
                            queues[g].append((length, left - 1))
                bins = out.open(n)
                for length in lengths:
                    out.place(length, bins, n, 1)
                    bins.free -= length
                open_bins[bins.free].append(bins)
                copies -= n
        large = defaultdict(int)
        for queue in queues:
            for length, n in queue:
                large[length] += n

    left = dict(large) | {s: n for s, n in counts.items() if n and s <= small_share * capacity}
    for length in sorted(left, reverse=True):
        n = left[length]
        for room in range(length, capacity):
            while n and open_bins[room]:
                bins, per = open_bins[room].pop(), room // length
                full = min(bins.count, n // per)
                if full:
                    out.place(length, bins, full * per, per)
                    n -= full * per
                    open_bins[room - per * length].append(
                        Bins(bins.first, full, room - per * length)
                    )
                if full < bins.count:
                    other = Bins(bins.first + full, bins.count - full, room)
                    if n:
                        last = Bins(other.first, 1, room)
                        out.place(length, last, n, n)
                        open_bins[room - n * length].append(Bins(last.first, 1, room - n * length))
                        other, n = Bins(other.first + 1, other.count - 1, room), 0
                    if other.count:
                        open_bins[room].append(other)
            if not n:
                break
        per = capacity // length
        for count, each in ((n // per, per), (1, n % per)):
            if count and each:
                bins = out.open(count)
                out.place(length, bins, count * each, each)
                open_bins[capacity - each * length].append(
                    Bins(bins.first, count, capacity - each * length)
                )
    return out


class Encoder:
    """Token ids of texts as little-endian unsigned 32-bit bytes.

    No token of a byte-level vocabulary reaches across a space that follows a
    visible character, so texts are cut there and each distinct part is encoded
    once. Texts with a space after white space, or that hold the name of a special token, are
    encoded whole."""

    WHITE = "".join(chr(c) for c in range(0x3001) if chr(c).isspace())

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = "|".join([f"[{self.WHITE}] ", *special])
        self.known: dict[str, bytes] = {}
        vocab = self.tokenizer.get_vocab()
        # Byte-level vocabularies write a space as chr(256 + 32).
        self.begins = np.zeros(max(vocab.values(), default=0) + 1, dtype=bool)
        self.begins[[i for token, i in vocab.items() if token[:1] == chr(256 + 32)]] = True

    def encode(self, texts: list[str]) -> list[bytes]:
        got = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", x.ids).tobytes() for x in got]

    def learn(self, words: list[str]) -> list[bytes]:
        """Encode words with a space before each, a thousand at a time. A token that begins
        with a space begins a word. Common words come early, so those learned last are
        forgotten first."""
        if len(self.known) + len(words) > CACHED_WORDS:
            self.known = dict(islice(self.known.items(), CACHED_WORDS // 2))
        found: dict[str, bytes] = {}
        joined = [w for w in words if w and not w[-1].isspace()]
        blocks = [joined[i : i + 1000] for i in range(0, len(joined), 1000)]
        for block, ids in zip(blocks, self.encode([f" {' '.join(b)}" for b in blocks]), strict=True):
            starts = (np.flatnonzero(self.begins[np.frombuffer(ids, dtype="<u4")]) * 4).tolist()
            if len(starts) == len(block):  # else it isn't a byte-level vocabulary
                found.update(zip(block, map(ids.__getitem__, map(slice, starts, [*starts[1:], None])), strict=True))
        alone = [w for w in words if w not in found]
        found.update(zip(alone, self.encode([f" {w}" for w in alone]), strict=True))
        self.known |= found
        return [found[w] for w in words]

    def __call__(self, texts: list[str]) -> list[bytes]:
        column = pa.array(texts, pa.string())
        whole = pc.match_substring_regex(column, self.whole)
        parts = pc.split_pattern(pc.if_else(whole, "", column), " ")
        first = parts.offsets.to_numpy()
        coded = parts.values.dictionary_encode()
        words, code = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy().copy()
        # what no space comes before: a text's first word, or a whole text
        heads = pc.if_else(whole, column, parts.values.take(parts.offsets[:-1])).to_pylist()
        code[first[:-1]] = len(words) + np.arange(len(texts))
        ids = list(map(self.known.get, words))
        new = [i for i, x in enumerate(ids) if x is None]
        for i, x in zip(new, self.learn([words[i] for i in new]), strict=True):
            ids[i] = x
        ids += self.encode(heads)

        # each word's ids, put in the places where it stands
        size = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        start = np.cumsum(size) - size
        ends = np.append(0, np.cumsum(size[code]))
        from_place = np.repeat(start[code] - ends[:-1], size[code])
        out = np.frombuffer(b"".join(ids), dtype="<u4")[from_place + np.arange(ends[-1])].tobytes()
        ends = (ends[first] * 4).tolist()
        return [out[i:j] for i, j in zip(ends[:-1], ends[1:], strict=True)]


@lru_cache(maxsize=1)
def encoder(tokenizer_json: str) -> Encoder:
    """One encoder for all tasks that a Python worker runs, with the words it knows."""
    return Encoder(tokenizer_json)


def cut_pieces(
    docs: DataFrame, tokenizer_json: str, capacity: int = CAPACITY, end_id: int = 0
) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text; null text: empty) and end each with
    ``end_id``. Longer ones are cut into pieces of ``capacity`` tokens, of which
    the first may be shorter. ``nth`` counts the pieces of equal length before
    this one in its ``task``."""
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task = encoder(tokenizer_json), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, dtype=np.int64)
        for part in slices(batches, "text", ENCODED_BYTES):
            rows = []
            texts = [x or "" for x in part.column("text").to_pylist()]
            for doc_id, ids in zip(part.column("doc_id").to_pylist(), encode(texts), strict=True):
                ids += end
                total = len(ids) // 4
                first = total % capacity or capacity
                start, stop, piece = 0, first, 0
                while start < total:
                    length = stop - start
                    crc = zlib.crc32(ids[4 * start : 4 * stop])
                    rows.append((doc_id, piece, start, length, crc, task, seen[length]))
                    seen[length] += 1
                    start, stop, piece = stop, stop + capacity, piece + 1
            if rows:
                columns = zip(*rows, strict=True)
                kinds = (pa.int64(), pa.int32(), *[pa.int64()] * 3, pa.int32(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                    names=[x.split()[0] for x in PIECES.split(", ")],
                )

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)


def pack(
    docs: DataFrame,
    tokenizer_json: str,
    capacity: int = CAPACITY,
    groups: int = GROUPS,
    small_shares: tuple[float, ...] = SMALL_SHARES,
    end_id: int = 0,
) -> DataFrame:
    """Pack whole documents into sequences of at most ``capacity`` tokens.

    Returns a row for each piece: doc_id, piece, start, length, ids_crc32,
    sequence_id, offset. Sequences have no gaps. A null or empty text is the end
    token alone; equal rows are packed once each; other columns of ``docs`` are
    ignored; no rows give no rows."""
    pieces = checkpointed(cut_pieces(docs, tokenizer_json, capacity, end_id))
    counts = checkpointed(pieces.groupBy("length", "task").agg(F.count("*").alias("n")))
    # at most ``capacity`` rows
    total = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = np.array(sorted(plan(total, capacity, groups, small_shares).runs), dtype=np.int64)
    runs = runs.reshape(-1, 6)
    width = 1 << 50  # more than there are documents of one length

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = runs[:, 0] * width + runs[:, 1]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            _, first_rank, _, per, first, offset = runs[
                np.searchsorted(keys, length * width + rank, side="right") - 1
            ].T
            sequence, place = np.divmod(rank - first_rank, per)
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns[:5],
                    pa.array(first + sequence),
                    pa.array(offset + place * length),
                ],
                names=[*batch.schema.names[:5], "sequence_id", "offset"],
            )

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select(
        "length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")
    )
    return (
        pieces.join(before, ["length", "task"])
        .select(
            "doc_id", "piece", "start", "length", "ids_crc32",
            (F.col("before") + F.col("nth")).alias("rank"),
        )
        .mapInArrow(
            place,
            "doc_id long, piece int, start long, length long, ids_crc32 long, "
            "sequence_id long, offset long",
        )
    )
