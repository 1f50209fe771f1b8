"""Removal of repeated and nearly repeated lines.

**Signatures.** A line is the set of its shingles, ``SHINGLE`` characters each in lower
case: few enough that a changed character or word leaves most of them as they are. All
shingles are hashed once; the hash says which place of the signature a shingle belongs to,
and each place keeps its smallest. A place without shingles takes the value of another that
a fixed order names.

**Banding.** Lines that agree in all places of one of ``BANDS`` bands are candidates:
99.7 % of those with a similarity of 0.8, and nearly all above. Bands travel packed, many to
a row, to the *bucket* that their hash names, where sorting brings equal ones together. They
carry the first bits of their line's id only, ``SPARE_BITS`` more than it takes to number all
lines. Lines that chance gives the same bits, about one in a thousand, become candidates together,
which costs a comparison and loses none.

**Comparison.** Candidates that hang together over any bands are compared with each other on
their full shingle sets; so most texts are sent and read once. Large sets of candidates that only
chance holds together are compared band by band, where that takes fewer comparisons.
Links then form components, of which one line is kept: the first by document id and line
number.

**Short lines.** Lines under ``MIN_CHARS`` characters, such as those of menus, have too few
shingles to tell a near repeat from another line. They are repeats only if they are equal."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwise.llm.components import components
from fleetwise.llm.frames import checkpointed, narrowed, slices, unused, written
from fleetwise.llm.similar import BLOCK, verified_links
from fleetwise.llm.words import distinct, mix, text_bytes

SHINGLE = 5
BANDS = 20
BAND = 6
PLACES = BANDS * BAND
MIN_CHARS = 20
PERCENT = 80
SIGNED_BYTES = 1 << 17
PACKED = 1 << 20
BUCKET = 1 << 20
LARGE_BAND = 1024
SPARE_BITS = 10
_POWERS = np.array([pow(0x9E3779B97F4A7C15, i, 1 << 64) for i in range(SHINGLE)], dtype=np.uint64)


def characters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number for each character of the UTF-8 ``data``, and where each text begins."""
    follows = data & 0xC0 == 0x80
    if not follows.any():
        return data.astype(np.uint64), offsets
    at = np.flatnonzero(~follows)
    out, on = data[at].astype(np.uint64), np.ones(len(at), dtype=bool)
    data, follows = np.append(data, [0] * 3).astype(np.uint64), np.append(follows, [False] * 3)
    for i in range(1, 4):
        on &= follows[at + i]
        out[on] = out[on] << np.uint64(8) | data[at[on] + i]
    return out, np.searchsorted(at, offsets)


def shingle_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each shingle of each text, and the text's number. A text shorter than
    a shingle is one."""
    data, offsets = characters(*text_bytes(column, lower=True))
    size = np.diff(offsets)
    long = data + np.uint64(1)
    n = max(0, len(data) - SHINGLE + 1)
    keys, width = long, 1
    while width < SHINGLE:  # runs of growing width, put together from two shorter ones
        step = min(width, SHINGLE - width)
        keys = keys[: len(keys) - step] + keys[step:] * _POWERS[step]
        width += step
    keys = keys[:n]
    row = np.repeat(np.arange(len(size)), size)
    inside = row[:n] == row[SHINGLE - 1 :][:n]
    keys, row = keys[inside], row[:n][inside]
    short = np.flatnonzero((size > 0) & (size < SHINGLE))
    if len(short):
        own = [(long[offsets[i] : offsets[i + 1]] * _POWERS[: size[i]]).sum() for i in short]
        keys = np.concatenate([keys, np.array(own, dtype=np.uint64)])
        row = np.concatenate([row, short])
    return mix(keys), row


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles and where each text's begin, with the end added."""
    keys, row = shingle_hashes(column)
    keys = distinct(row.astype(np.uint64) << np.uint64(52) | keys >> np.uint64(12))
    first = np.searchsorted(keys >> np.uint64(52), np.arange(len(column) + 1, dtype=np.uint64))
    return keys & np.uint64((1 << 52) - 1), first


def line_bands(column: pa.Array) -> np.ndarray:
    """A number for each band of each text (rows)."""
    keys, row = shingle_hashes(column)
    empty = np.uint32(0xFFFFFFFF)
    places = np.full(len(column) * PLACES, empty, dtype=np.uint32)
    place = (keys >> np.uint64(40)) % np.uint64(PLACES)
    np.minimum.at(places, row * PLACES + place.astype(np.int64), keys.astype(np.uint32) >> np.uint32(1))
    places = places.reshape(-1, PLACES)
    missing = places == empty
    order = np.random.default_rng(7)
    for _ in range(20 * PLACES):
        if not missing.any():
            break
        source = order.permutation(PLACES)
        filled = np.where(missing & ~missing[:, source], places[:, source], places)
        places, missing = filled, filled == empty
    out = np.arange(BANDS, dtype=np.uint64) + np.zeros((len(column), 1), dtype=np.uint64)
    for i in range(BAND):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) ^ places[:, i::BAND].astype(np.uint64))
    return out


def split_lines(docs: DataFrame) -> DataFrame:
    """(id, doc_id, line_no, line) for each line that isn't blank. Equal lines, apart from
    their case, have the same id."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    lines = lines.where(F.col("line").rlike(r"(?U)\S"))
    return lines.select(F.xxhash64(F.lower("line")).alias("id"), "doc_id", "line_no", "line")


def as_steps(ids: np.ndarray) -> bytes:
    steps = np.diff(ids.astype(np.uint64), prepend=np.uint64(0))
    return steps.view(np.uint8).reshape(-1, 8).T.tobytes()


def from_steps(data: bytes) -> np.ndarray:
    steps = np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64)
    return np.cumsum(steps.ravel(), dtype=np.uint64).astype(np.int64)


def pack_bands(buckets: int):
    """A function for mapInArrow from lines (id, line) to rows (bucket, ids, bands), each
    with all that about ``PACKED`` bands have for one bucket. Ids are in order, so they are
    sent as steps, which compress better: first all lowest bytes, then all second ones."""

    def packed(ids: list[np.ndarray], bands: list[np.ndarray]) -> pa.RecordBatch:
        own, band = np.concatenate(ids), np.concatenate(bands)
        whole = band.sum(axis=1)  # tells lines apart that have the same id by chance
        order = np.lexsort((whole, own))
        own, whole = own[order], whole[order]
        new = np.append(True, (own[1:] != own[:-1]) | (whole[1:] != whole[:-1]))  # equal lines once
        own, band = own[new], band[order[new]].ravel()
        bucket = (band >> np.uint64(32)) % np.uint64(buckets)
        order = np.argsort(bucket, kind="stable")
        bucket = bucket[order]
        start = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
        ends = np.append(start, len(bucket)).astype(np.int64)
        own, band = own[order // BANDS], band[order].astype(np.uint32)
        spans = list(zip(ends[:-1], ends[1:], strict=True))
        columns = [
            pa.array(bucket[start].astype(np.int64)),
            pa.array([as_steps(own[i:j]) for i, j in spans], pa.binary()),
            pa.array([band[i:j].tobytes() for i, j in spans], pa.binary()),
        ]
        return pa.RecordBatch.from_arrays(columns, names=["bucket", "ids", "bands"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, bands, held = [], [], 0
        for part in slices(batches, "line", SIGNED_BYTES):
            ids.append(part.column("id").to_numpy())
            bands.append(line_bands(part.column("line")))
            held += bands[-1].size
            if held >= PACKED:
                yield packed(ids, bands)
                ids, bands, held = [], [], 0
        if held:
            yield packed(ids, bands)

    return run


def shared_bands(ids: np.ndarray, bands: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct (id, band) of bands with several ids, sorted by band, and where each
    band begins, with the end added."""
    order = np.argsort(bands)
    same = bands[order[1:]] == bands[order[:-1]]
    order = order[np.append(same, False) | np.append(False, same)]
    order = order[np.lexsort((ids[order], bands[order]))]
    ids, bands = ids[order], bands[order]
    new = np.append(True, (ids[1:] != ids[:-1]) | (bands[1:] != bands[:-1]))[: len(ids)]
    ids, bands = ids[new], bands[new]
    start = np.flatnonzero(np.append(True, bands[1:] != bands[:-1])[: len(ids)])
    size = np.diff(np.append(start, len(ids)))
    several = np.repeat(size > 1, size)
    return ids[several], bands[several], np.append(0, np.cumsum(size[size > 1]))


def group_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows (bucket, ids, bands), sorted by bucket, to (id, group) for each line that
    shares a band. Bands with the same lines are one group.

    When a bucket outgrows its size, the bands with very many lines are passed on as they
    are and no longer held, so memory stays bounded."""

    def out(ids: np.ndarray, group: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(group.astype(np.int64))], names=["id", "group"])

    def named(bands: np.ndarray) -> np.ndarray:
        return mix(bands.astype(np.uint64) ^ np.uint64(bucket << 32))

    def groups() -> pa.RecordBatch:
        own, _, first = shared_bands(np.concatenate(ids), np.concatenate(bands))
        if not len(own):
            return out(own, own)
        return out(own, np.repeat(mix(np.add.reduceat(mix(own.astype(np.uint64)), first[:-1])), np.diff(first)))

    bucket, ids, bands, held, most, large = None, [], [], 0, 2 * BUCKET, np.zeros(0, np.uint32)
    for batch in batches:
        for key, own, band in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if key != bucket:
                if ids:
                    yield groups()
                bucket, ids, bands, held, most, large = key, [], [], 0, 2 * BUCKET, np.zeros(0, np.uint32)
            own, band = from_steps(own), np.frombuffer(band, np.uint32)
            if len(large):
                known = np.isin(band, large)
                yield out(own[known], named(band[known]))
                own, band = own[~known], band[~known]
            ids.append(own)
            bands.append(band)
            held += len(own)
            if held > most:
                own, band = np.concatenate(ids), np.concatenate(bands)
                shared, name, first = shared_bands(own, band)
                size = np.diff(first)
                many = np.repeat(size >= LARGE_BAND, size)
                yield out(shared[many], named(name[many]))
                large = np.append(large, name[first[:-1][size >= LARGE_BAND]])
                rest = ~np.isin(band, large)
                ids, bands, held = [own[rest]], [band[rest]], int(rest.sum())
                most = max(most, 2 * held)
    if ids:
        yield groups()


def candidate_lines(lines: DataFrame, n_lines: int) -> DataFrame:
    """(id, group) for each line (id, line) that is to be compared with the others of its
    group."""
    buckets = n_lines * BANDS // BUCKET + 1
    packed = lines.mapInArrow(pack_bands(buckets), "bucket long, ids binary, bands binary")
    sorted_bands = packed.repartition("bucket").sortWithinPartitions("bucket")
    groups = written(sorted_bands.mapInArrow(group_bands, "id long, group long").distinct())
    first = checkpointed(groups.groupBy("group").agg(F.min("id").alias("a"), F.count("*").alias("n")))
    whole = components(groups.join(first, "group").select("a", F.col("id").alias("b")))
    sizes = whole.groupBy("component").agg(F.count("*").alias("size"))
    apart = first.join(whole, first["a"] == whole["id"]).groupBy("component")
    apart = apart.agg(F.sum(F.col("n") * F.col("n")).alias("pairs"))
    # sets of candidates that take fewer comparisons band by band
    loose = apart.join(sizes, "component").where((F.col("size") > BLOCK) & (F.col("size") * F.col("size") > F.col("pairs")))
    loose = checkpointed(whole.join(loose, "component", "left_semi").select("id"))
    tight = whole.join(loose, "id", "left_anti").select("id", F.col("component").alias("group"))
    return tight.union(groups.join(loose, "id", "left_semi"))


def short_id(n_lines: int) -> Column:
    """The first bits of an ``id``, enough to tell nearly all of ``n_lines`` apart."""
    return F.shiftrightunsigned("id", max(1, 64 - n_lines.bit_length() - SPARE_BITS))


def repeated_lines(docs: DataFrame, percent: int = PERCENT, min_chars: int = MIN_CHARS) -> DataFrame:
    """(doc_id, line_no) of all lines to remove."""
    lines = split_lines(docs)
    found = written(lines.select("id", "doc_id", "line_no"))
    place = F.struct("doc_id", "line_no")
    equal = written(found.groupBy("id").agg(F.min(place).alias("first"), F.count("*").alias("n")))
    long = lines.where(F.length("line") >= min_chars)
    n_lines = found.count()
    short = short_id(n_lines)
    groups = candidate_lines(long.select(short.alias("id"), "line"), n_lines).toDF("short", "group")

    # the text of each candidate, from the first place where it stands
    whole = equal.withColumn("short", short)
    at = checkpointed(narrowed(whole, "short", groups).join(groups, "short").select("id", "group", "first.*"))
    texts = long.select("id", "doc_id", "line_no", F.col("line").alias("text"))
    links = verified_links(texts, at, shingle_sets, percent, ("id", "doc_id", "line_no"))
    merged = components(checkpointed(links))
    known = equal.where("n > 1").union(narrowed(equal.where("n = 1"), "id", merged)).join(merged, "id", "left")
    known = known.where("n > 1 or component is not null")
    known = checkpointed(known.select("id", "first", F.coalesce("component", "id").alias("component")))
    kept = known.groupBy("component").agg(F.min("first").alias("kept"))
    known = checkpointed(known.join(kept, "component").select("id", "kept"))
    return (
        narrowed(found, "id", known)
        .join(known, "id")
        .where(place != F.col("kept"))
        .select("doc_id", "line_no")
    )


def drop_repeated_lines(
    docs: DataFrame, percent: int = PERCENT, min_chars: int = MIN_CHARS
) -> DataFrame:
    """``docs`` (doc_id, text and any other columns) without repeated lines, and with
    n_lines and n_removed.

    Lines are similar if their shingle sets have 100 * intersection >= percent * union.
    Those under ``min_chars`` characters are similar only if they are equal apart from their
    case. Blank lines stay, as they part paragraphs. Null texts stay null. A text that loses all
    its lines becomes empty. Rows with equal doc_id lose the same line numbers. Columns named n_lines or n_removed are replaced."""
    docs = docs.drop("n_lines", "n_removed")
    hidden = unused(docs, "gone")
    gone = checkpointed(
        repeated_lines(docs, percent, min_chars)
        .groupBy("doc_id")
        .agg(F.collect_set("line_no").alias(hidden))
    )
    lines = F.split("text", "\n")
    count = F.coalesce(F.size(lines), F.lit(0))
    stay = F.filter(lines, lambda _, i: ~F.array_contains(hidden, i))
    changed = narrowed(docs, "doc_id", gone).join(gone, "doc_id", "left")
    changed = changed.select(
        *[
            F.when(F.col(hidden).isNull(), F.col("text")).otherwise(F.array_join(stay, "\n")).alias("text")
            if c == "text" else F.col(c)
            for c in docs.columns
        ],
        count.alias("n_lines"),
        F.coalesce(F.size(hidden), F.lit(0)).alias("n_removed"),
    )
    same = narrowed(docs, "doc_id", gone, "left_anti")
    return changed.unionByName(same.select("*", count.alias("n_lines"), F.lit(0).alias("n_removed")))
