"""Removal of passages that repeat word for word in other documents.

A *window* is a run of ``size`` words. Consecutive windows mostly share their
*minimiser*, the word that comes first in a fixed order, so they travel together as one
packed string: the text they cover,
compressed with a dictionary. Equal windows have equal minimisers and so meet in one
place, where sorting shows in which document each window occurs first.

**Order.** Long words come first, and words of one length by hash. Frequent words are
short and so are hardly ever a minimiser, and no bucket gets much more than others.

**Repeats near by.** Each task remembers, in a table of fixed size, windows that it has
seen and their documents. A window known from a smaller document is a repeat, whatever
other tasks have, and isn't sent. So a passage that a third of all documents share sends
about one string from each task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwise.llm.frames import SLICE_BYTES, checkpointed, narrowed, slices, unused, widened
from fleetwise.llm.words import mix, split, text_bytes, windows

WINDOW = 13
REMEMBERED = 1 << 20
DICTIONARY_BYTES = 256 << 10


def minimisers(words, at: np.ndarray, size: int) -> np.ndarray:
    """The first word in the fixed order of each window, as a number."""
    length = np.minimum(words.end - words.start, 15).astype(np.uint64)
    least = (np.uint64(15) - length) << np.uint64(60) | words.hash >> np.uint64(4)
    width = 1
    while width < size:  # the smallest of runs of growing width
        step = min(width, size - width)
        least = np.minimum(least[: len(least) - step], least[step:])
        width += step
    return least[at]


def learn_dictionary(docs: DataFrame, texts: int = 2000) -> bytes:
    """A compression dictionary for packed strings, from a few thousand of them. It
    changes how many bytes they take and nothing else."""
    some = [x[:2000] for (x,) in docs.where("text is not null").select("text").limit(texts).collect()]
    parts = [x[i : i + 120].encode() for x in some for i in range(0, len(x), 120)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, parts).as_bytes()
    except zstandard.ZstdError:  # too little text to learn from
        return b""


def parameters(dictionary: bytes) -> dict:
    data = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return {"dict_data": data} if data else {}


def runs(on: np.ndarray, *same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last places of the runs where ``on`` holds and ``same`` don't change."""
    new = np.ones(len(on) + 1, dtype=bool)
    new[1:-1] = on[1:] != on[:-1]
    for x in same:
        new[1:-1] |= x[1:] != x[:-1]
    edge = np.flatnonzero(new)
    first, last = edge[:-1], edge[1:] - 1
    return first[on[first]], last[on[first]]


def packed_windows(docs: DataFrame, size: int, dictionary: bytes) -> DataFrame:
    """(minimiser, doc_id, word, words) with the text of windows that begin from ``word``
    on. Without ``words`` it is a known repeat from ``word`` to before ``minimiser``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.zeros((2, REMEMBERED), dtype=np.uint64)
        known_doc = np.zeros(REMEMBERED, dtype=np.int64)
        plain = zstandard.ZstdCompressionParameters.from_level(
            3, format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_dict_id=False
        )
        own = parameters(dictionary)
        if own:
            own["dict_data"].precompute_compress(compression_params=plain)
        compress = zstandard.ZstdCompressor(compression_params=plain, **own).compress
        for part in slices(batches, "text"):
            data, offsets = text_bytes(part.column("text"))
            words = split(data, offsets)
            keys, at = windows(words, size)
            if not len(keys):
                continue
            least = minimisers(words, at, size)
            text = words.text[at]
            doc = part.column("doc_id").to_numpy()[text]
            slot = (keys & np.uint64(REMEMBERED - 1)).astype(np.int64)
            # within this slice the last writer of a slot wins; order by doc, so the smallest does
            order = np.argsort(-doc, kind="stable")
            better = (known[0, slot] != keys) | (known[1, slot] != least) | (doc < known_doc[slot])
            order = order[better[order]]
            for i, x in enumerate((keys, least)):
                known[i, slot[order]] = x[order]
            known_doc[slot[order]] = doc[order]
            repeat = (known[0, slot] == keys) & (known[1, slot] == least) & (known_doc[slot] < doc)
            number = at - words.first[text]
            first, last = runs(~repeat, least, text)
            gone, gone_last = runs(repeat, text)
            raw = data.tobytes()
            spans = zip(words.start[at[first]].tolist(), words.end[at[last] + size - 1].tolist(), strict=True)
            packed = pa.array([compress(raw[i:j]) for i, j in spans], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([(least[first] >> np.uint64(33)).astype(np.int32), number[gone_last] + size]).astype(np.int32)),
                    pa.array(np.concatenate([doc[first], doc[gone]])),
                    pa.array(np.concatenate([number[first], number[gone]]).astype(np.int32)),
                    pa.concat_arrays([packed, pa.nulls(len(gone), pa.binary())]),
                ],
                names=["minimiser", "doc_id", "word", "words"],
            )

    return docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(
        run, "minimiser int, doc_id long, word int, words binary"
    )


def repeated_ranges(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """(doc_id, word, stop): ranges of words, from ``word`` to before ``stop``, covered by
    windows that also begin in a document with a smaller doc_id. They may overlap."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_key = held_doc = np.zeros(0, dtype=np.int64)
        held = None
        decompress = zstandard.ZstdDecompressor(
            format=zstandard.FORMAT_ZSTD1_MAGICLESS, **parameters(dictionary)
        ).decompress
        for part in slices(batches, "words", SLICE_BYTES // 2):
            found = part.filter(pc.is_null(part.column("words")))
            if found.num_rows:
                yield found.select(["doc_id", "word", "minimiser"]).rename_columns(["doc_id", "word", "stop"])
            part = part.filter(pc.is_valid(part.column("words")))
            if not part.num_rows:
                continue
            texts = pa.array([decompress(x) for x in part.column("words").to_pylist()], pa.binary())
            words = split(*text_bytes(texts))
            keys, at = windows(words, size)
            row = words.text[at]
            least, doc, word = (part.column(c).to_numpy() for c in ("minimiser", "doc_id", "word"))
            keys = keys ^ mix(least.astype(np.uint64))[row]
            number = word[row] + at - words.first[row]
            # rows come by minimiser and document: what came before is from smaller documents
            if held != least[0]:
                held_key = held_doc = np.zeros(0, dtype=np.int64)
            all_keys = np.concatenate([held_key.astype(np.uint64), keys])
            all_docs = np.concatenate([held_doc, doc[row]])
            order = np.lexsort((all_docs, all_keys))
            new = np.ones(len(order), dtype=bool)
            new[1:] = all_keys[order][1:] != all_keys[order][:-1]
            lowest = np.empty(len(order), dtype=np.int64)
            lowest[order] = all_docs[order][new][np.cumsum(new) - 1]
            repeat = (lowest < all_docs)[len(held_key) :]
            own = np.concatenate([np.full(len(held_key), least[0]), least[row]])[order] == least[-1]
            held, held_key, held_doc = least[-1], all_keys[order][new & own], all_docs[order][new & own]
            first, last = runs(repeat, row)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(doc[row[first]]),
                    pa.array(number[first].astype(np.int32)),
                    pa.array((number[last] + size).astype(np.int32)),
                ],
                names=["doc_id", "word", "stop"],
            )

    dictionary = learn_dictionary(docs)
    packed = packed_windows(docs, size, dictionary).repartition("minimiser")
    return packed.sortWithinPartitions("minimiser", "doc_id").mapInArrow(
        run, "doc_id long, word int, stop int"
    )


def drop_repeated_passages(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """``docs`` (doc_id, text and any other columns) without the words of repeated windows,
    and with n_words (before) and n_removed.

    The words that stay are joined by one space. Null texts become empty. Which windows
    repeat is judged on the input, so the document with the smallest doc_id keeps a passage
    whole. Documents without an id keep all their words and give no repeats. Columns named
    n_words or n_removed are replaced."""
    docs = docs.drop("n_words", "n_removed")
    hidden = unused(docs, "gone")
    gone = checkpointed(
        repeated_ranges(docs, size)
        .groupBy("doc_id")
        .agg(F.flatten(F.collect_list(F.array("word", "stop"))).alias(hidden))
    )
    changed = narrowed(docs, "doc_id", gone).join(gone, "doc_id", "left").select(*docs.columns, hidden)
    same = narrowed(docs, "doc_id", gone, "left_anti").withColumn(hidden, F.lit(None).cast("array<int>"))
    columns, schema = docs.columns, widened(docs, "n_words long, n_removed long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            texts, n_words, n_removed = [], [], []
            column = part.column("text").cast(pa.binary())
            for text, ranges in zip(column.to_pylist(), part.column(hidden), strict=True):
                words = (text or b"").split()
                n_words.append(len(words))
                if ranges.is_valid:
                    inside = np.zeros(len(words) + 1, dtype=np.int64)
                    np.add.at(inside, ranges.values.to_numpy()[::2], 1)
                    np.add.at(inside, ranges.values.to_numpy()[1::2], -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(inside[:-1]) == 0)]
                n_removed.append(n_words[-1] - len(words))
                texts.append(b" ".join(words))
            new = {"text": pa.array(texts, pa.binary()).cast(pa.string())}
            yield pa.RecordBatch.from_arrays(
                [new.get(c, part.column(c)) for c in columns]
                + [pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())],
                names=schema.names,
            )

    return changed.unionByName(same).mapInArrow(run, schema)
