"""Remove passages that occur more than once, byte by byte.

A byte goes if it lies in a string of ``length`` bytes that also starts anywhere
else.  Equal strings have the same smallest k-gram hash, so texts are cut into
segments by that hash and equal strings always meet in one task.  There the segments
are dealt to shards.  Each shard's suffixes are sorted once; then the sorted shards
are interleaved by refinement: the order by the first bytes gives each suffix a
bucket, and pairs of buckets give the order at twice the depth.  As every shard is in
its final order, a refinement only merges and never sorts all suffixes anew.
Buckets with several suffixes at full depth are the intervals of repeated strings.

A short passage that very many texts share gives one anchor more segments than a task
can hold.  The strings of such segments are counted by their digests instead, which
spreads them over all tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.staging import stage

# Bytes of the k-gram whose hash sends a string to its task.
ANCHOR = 96
# Bits of the filter that tells anchors seen twice; a wrong yes costs work, never results.
# Anchors are the smallest hashes around, so only their low bits are spread evenly.
FILTER_BITS = 27
# Bytes of segments that are put in order together, and shards that they are dealt to.
# The strings of an anchor with more bytes than this are counted one by one.
CHUNK_BYTES = 3_000_000
SHARDS = 4
# Strings of a longer text are looked at part by part, each with the bytes that its last string needs.
PART_BYTES = 4_000_000
# Segments that a task remembers, to write the bytes of each only once.
REMEMBERED_SEGMENTS = 500_000

_MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def _joined(left: np.ndarray, right: np.ndarray, factor: np.uint64) -> np.ndarray:
    out = (left[: len(right)] ^ (right >> np.uint64(7))) * factor
    out += right
    out ^= out >> np.uint64(32)
    return out


def _first_bytes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position as one big-endian number."""
    one = data.astype(np.uint64)
    two = one[:-1] << np.uint64(8) | one[1:]
    four = two[:-2] << np.uint64(16) | two[2:]
    return four[:-4] << np.uint64(32) | four[4:]


def _anchor_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the ``ANCHOR`` bytes from each position."""
    by_8 = _first_bytes(data)
    by_16 = _joined(by_8, by_8[8:], _MIX[0])
    by_32 = _joined(by_16, by_16[16:], _MIX[1])
    by_64 = _joined(by_32, by_32[32:], _MIX[2])
    return _joined(by_64, by_32[64:], _MIX[0])


def _over_windows(choose: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``choose`` (minimum or maximum) over each window of ``width`` values."""
    span = 1
    while span * 2 <= width:
        values = choose(values[:-span], values[span:])
        span *= 2
    return choose(values[: len(values) - (width - span)], values[width - span :]) if width > span else values


def anchors_of(data: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all places that are the smallest in some string of ``length`` bytes."""
    hashes, width = _anchor_hashes(data), length - ANCHOR + 1
    least = np.pad(_over_windows(np.minimum, hashes, width), width - 1)
    return hashes[_over_windows(np.maximum, least, width) == hashes]


def segments(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last string start of each segment, and the anchor hash that its strings share."""
    least = _over_windows(np.minimum, _anchor_hashes(data), length - ANCHOR + 1)
    cuts = np.flatnonzero(least[1:] != least[:-1]) + 1
    starts = np.concatenate([[0], cuts])
    return starts, np.append(cuts, len(least)) - 1, least[starts].view(np.int64)


def parts(content: bytes, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """Start and bytes of parts that together hold every string of ``length`` bytes once."""
    data = np.frombuffer(content, dtype=np.uint8)
    for start in range(0, len(data) - length + 1, PART_BYTES):
        yield start, data[start : start + PART_BYTES + length - 1]


def _buckets(keys: np.ndarray) -> np.ndarray:
    """Dense bucket numbers of sorted keys."""
    return np.concatenate([[0], np.cumsum(keys[1:] != keys[:-1])])


def _depths(length: int) -> list[int]:
    """Steps from each depth to the next: doubling, then what is left."""
    steps, depth = [], 8
    while depth < length:
        steps.append(min(depth, length - depth))
        depth += steps[-1]
    return steps


def sort_shard(data: np.ndarray, length: int) -> np.ndarray:
    """Starts of all suffixes in order of their first ``length`` bytes (zeros follow the end)."""
    n = len(data)
    keys = _first_bytes(np.concatenate([data, np.zeros(7, dtype=np.uint8)]))
    order = np.argsort(keys, kind="stable")
    bucket = np.empty(n, dtype=np.int64)
    bucket[order] = _buckets(keys[order])
    for step in _depths(length):
        # Suffixes alone in their bucket have their place.
        placed = bucket[order]
        crowded = np.zeros(n, dtype=bool)
        crowded[1:] = placed[1:] == placed[:-1]
        crowded[:-1] |= crowded[1:]
        at = np.flatnonzero(crowded)
        if not len(at):
            break
        pair = placed * (n + 1) + np.append(bucket, np.full(step, -1))[order + step] + 1
        sorted_at = at[np.argsort(pair[at], kind="stable")]
        order[at], pair[at] = order[sorted_at], pair[sorted_at]
        bucket[order] = _buckets(pair)
    return order


def interleave(shards: list[np.ndarray], orders: list[np.ndarray], length: int) -> np.ndarray:
    """Bucket at depth ``length`` of every position of the shards, one shard after another."""
    data = [np.concatenate([x, np.zeros(length, dtype=np.uint8)]) for x in shards]
    offsets = np.cumsum([0] + [len(x) for x in data])
    sequence = np.concatenate([order + base for order, base in zip(orders, offsets, strict=False)])
    whole = np.concatenate(data)
    keys = _first_bytes(np.concatenate([whole, np.zeros(7, dtype=np.uint8)]))
    bucket = np.zeros(len(whole), dtype=np.int64)
    sequence = sequence[np.argsort(keys[sequence], kind="stable")]
    bucket[sequence] = _buckets(keys[sequence]) + 1  # 0 is left for what follows a shard's end
    for step in _depths(length):
        pair = bucket[sequence] * (len(whole) + 1) + bucket[sequence + step]
        merged = np.argsort(pair, kind="stable")  # runs that are in order are merged, not sorted
        sequence, pair = sequence[merged], pair[merged]
        bucket[sequence] = _buckets(pair) + 1
    return np.concatenate([bucket[base : base + len(x)] for base, x in zip(offsets, shards, strict=False)])


def repeated_starts(texts: list[bytes], length: int) -> list[np.ndarray]:
    """Starts within each text of the strings of ``length`` bytes that start more than once in all of them."""
    dealt = [texts[at::SHARDS] for at in range(SHARDS) if texts[at::SHARDS]]
    shards = [np.frombuffer(b"".join(part), dtype=np.uint8) for part in dealt]
    buckets = interleave(shards, [sort_shard(x, length) for x in shards], length)
    flat = [text for part in dealt for text in part]
    sizes = np.array([len(x) for x in flat])
    ends = np.repeat(np.cumsum(sizes), sizes)
    inside = np.arange(len(buckets)) + length <= ends
    times = np.bincount(buckets[inside], minlength=1)
    repeated = np.zeros(len(buckets), dtype=bool)
    repeated[inside] = times[buckets[inside]] > 1
    begins = np.cumsum(sizes) - sizes
    found = [np.flatnonzero(repeated[b : b + s]) for b, s in zip(begins, sizes, strict=True)]
    # Back from shard by shard to the given order.
    places = [at for shard in range(SHARDS) for at in range(shard, len(texts), SHARDS)]
    result: list[np.ndarray] = [np.zeros(0, dtype=np.int64)] * len(texts)
    for place, starts in zip(places, found, strict=True):
        result[place] = starts
    return result


def _spans(starts: np.ndarray, length: int) -> np.ndarray:
    """Union of ``[start, start + length)`` for sorted starts, as rows of start and end."""
    if not len(starts):
        return np.zeros((0, 2), dtype=np.int64)
    cuts = np.flatnonzero(np.diff(starts) > length)
    return np.stack([starts[np.append(0, cuts + 1)], starts[np.append(cuts, len(starts) - 1)] + length], axis=1)


def _merged(spans: np.ndarray) -> np.ndarray:
    """Union of spans in any order; spans that touch become one."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    cuts = np.flatnonzero(spans[1:, 0] > reach[:-1])
    return np.stack([spans[np.append(0, cuts + 1), 0], reach[np.append(cuts, len(spans) - 1)]], axis=1)


def _digest(piece: bytes) -> bytes:
    return hashlib.blake2b(piece, digest_size=16).digest()


def anchor_filter(anchors: DataFrame) -> Broadcast[np.ndarray]:
    """A bit for each anchor, by its low bits: ``FILTER_BITS`` fix its size whatever the number of anchors."""
    place = F.col("anchor").bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    words = (
        anchors.groupBy(F.shiftright(place, 5).cast("int").alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(anchor & 31 as int))")).alias("bits"))
        .toArrow()
    )
    marked = np.zeros(1 << (FILTER_BITS - 5), dtype=np.uint32)
    marked[words["word"].to_numpy()] = words["bits"].to_numpy().astype(np.uint32)
    return anchors.sparkSession.sparkContext.broadcast(marked)


def marked_segments(content: bytes, length: int, *filters: np.ndarray) -> Iterator[tuple[int, int, bytes]]:
    """Start, anchor and bytes of the segments whose anchors all filters hold."""
    for offset, data in parts(content, length):
        starts, lasts, keys = segments(data, length)
        at = keys.view(np.uint64) & np.uint64((1 << FILTER_BITS) - 1)
        word, bit = (at >> np.uint64(5)).astype(np.int64), (at & np.uint64(31)).astype(np.uint32)
        chosen = np.flatnonzero(np.logical_and.reduce([marked[word] >> bit & 1 for marked in filters]))
        for start, last, key in zip((starts[chosen] + offset).tolist(), (lasts[chosen] + offset).tolist(), keys[chosen].tolist(), strict=True):
            yield start, key, content[start : last + length]


def remove_repeats(docs: DataFrame, text: str = "text", length: int = 200) -> DataFrame:
    """Replace ``text`` by ``kept``: its UTF-8 bytes without the repeated passages.

    Adds ``n_bytes``, ``n_removed`` and ``n_spans`` (maximal removed runs).  Strings
    are judged on the given texts, never across two of them; NULL counts as an empty
    text, and an empty table gives an empty result.  Of repeated rows nothing is left, if they have ``length`` bytes.  ``length``
    must be at least 96.  Columns named like the added ones are replaced.
    """
    if length < ANCHOR:
        raise ValueError(f"length must be at least {ANCHOR}")
    # Texts go by their digest, so that keys may be NULL or repeated.
    texts = docs.select(F.coalesce(text, F.lit("")).cast("binary").alias("bytes")).where(F.length("bytes") >= length)

    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), 1000):
                some = batch["bytes"].iloc[first : first + 1000]
                found, times = np.unique(
                    np.concatenate([anchors_of(data, length) for x in some for _, data in parts(x, length)]), return_counts=True
                )
                yield pd.DataFrame({"anchor": found.view(np.int64), "n": times})

    twice = texts.mapInPandas(anchors, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n")).where(F.col("n") > 1)
    seen_twice = anchor_filter(twice)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), 500):
                rows = []
                for content in batch["bytes"].iloc[first : first + 500]:
                    own = hashlib.md5(content, usedforsecurity=False).digest()
                    rows += [(own, start, key, _digest(piece), len(piece)) for start, key, piece in marked_segments(content, length, seen_twice.value)]
                yield pd.DataFrame(rows, columns=["text_key", "start", "anchor", "segment", "size"])

    pieces = stage(texts.mapInPandas(cut, "text_key binary, start long, anchor long, segment binary, size long"), "repeat-segments")
    # All strings of a copied segment are repeated.  Its bytes matter only to other segments with
    # its anchor; a segment that occurs once may repeat strings within itself.
    digest = F.xxhash64("segment")
    compared = anchor_filter(
        pieces.groupBy("anchor").agg(F.min(digest).alias("least"), F.max(digest).alias("most"), F.count(F.lit(1)).alias("n"))
        .where((F.col("least") != F.col("most")) | (F.col("n") == 1))
    )

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[bytes] = set()
        for batch in batches:
            for first in range(0, len(batch), 500):
                rows = []
                for content in batch["bytes"].iloc[first : first + 500]:
                    for _, key, piece in marked_segments(content, length, seen_twice.value, compared.value):
                        segment = _digest(piece)
                        if segment not in seen:
                            rows.append((key, segment, piece))
                            seen.add(segment)
                if len(seen) > REMEMBERED_SEGMENTS:
                    seen.clear()
                yield pd.DataFrame(rows, columns=["anchor", "segment", "bytes"])

    contents = stage(texts.mapInPandas(read, "anchor long, segment binary, bytes binary"), "repeat-bytes")
    crowded = stage(
        contents.groupBy("anchor").agg(F.sum(F.length("bytes").cast("long")).alias("size")).where(F.col("size") > CHUNK_BYTES).select("anchor"),
        "repeat-crowded",
    )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def judged(rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.drop_duplicates("segment")
            spans = [_spans(starts, length) for starts in repeated_starts(rows["bytes"].tolist(), length)]
            keep = [at for at, x in enumerate(spans) if len(x)]
            return pd.DataFrame({
                "segment": rows["segment"].iloc[keep].tolist(), "spans": [spans[at].astype("<i8").tobytes() for at in keep]
            })

        held: list[pd.DataFrame] = []
        size, last = 0, None
        for batch in batches:
            if not len(batch):
                continue
            anchor = batch["anchor"].to_numpy()
            before = size + np.append(0, np.cumsum(batch["bytes"].map(len).to_numpy()))
            start, taken = 0, 0
            for at in np.flatnonzero(np.append(last != anchor[0], anchor[1:] != anchor[:-1])).tolist():
                if before[at] - taken >= CHUNK_BYTES:
                    yield judged(pd.concat([*held, batch.iloc[start:at]]))
                    held, start, taken = [], at, before[at]
            held.append(batch.iloc[start:])
            size, last = int(before[-1] - taken), anchor[-1]
        if held:
            yield judged(pd.concat(held))

    repeats = (
        contents.join(crowded, "anchor", "left_anti").repartition("anchor").sortWithinPartitions("anchor")
        .mapInPandas(compare, "segment binary, spans binary")
    )
    string = F.substring("bytes", F.col("at") + 1, F.lit(length))
    strings = stage(
        contents.join(crowded, "anchor", "left_semi").groupBy("segment").agg(F.first("bytes").alias("bytes"))
        .select("segment", "bytes", F.explode(F.sequence(F.lit(0), F.length("bytes") - length)).alias("at"))
        .select("segment", "at", F.unhex(F.md5(string)).alias("string")),
        "repeat-strings",
    )
    # Staged, so that the join can split the rows of a very common string.
    repeated = stage(
        strings.groupBy("string").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("string"), "repeat-common"
    )

    def joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spans = [_spans(np.asarray(starts, dtype=np.int64), length).astype("<i8").tobytes() for starts in batch["starts"]]
            yield pd.DataFrame({"segment": batch["segment"], "spans": spans})

    repeats = repeats.unionByName(
        strings.join(repeated, "string", "left_semi")
        .groupBy("segment").agg(F.sort_array(F.collect_list("at")).alias("starts"))
        .mapInPandas(joined, "segment binary, spans binary")
    )
    # Without spans, the whole segment goes.
    copied = pieces.groupBy("segment").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("segment", F.lit(None).cast("binary").alias("spans"))
    by_text = (
        pieces.select("text_key", "start", "size", "segment").join(copied.unionByName(repeats), "segment")
        .groupBy("text_key").agg(F.collect_set(F.struct("start", "size", "spans")).alias("found"))
    )
    by_text = stage(by_text, "repeat-spans")

    @F.pandas_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def remove(contents: pd.Series, found: pd.Series) -> pd.DataFrame:
        rows = []
        for content, own in zip(contents, found, strict=True):
            if own is None:
                rows.append((content, len(content), 0, 0))
                continue
            spans = _merged(np.concatenate([
                np.array([[0, x["size"]]] if x["spans"] is None else np.frombuffer(x["spans"], dtype="<i8").reshape(-1, 2)) + x["start"]
                for x in own
            ]))
            edges = [0, *spans.ravel().tolist(), len(content)]
            kept = b"".join(content[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
            rows.append((kept, len(content), len(content) - len(kept), len(spans)))
        return pd.DataFrame(rows, columns=["kept", "n_bytes", "n_removed", "n_spans"])

    others = [c for c in docs.columns if c not in (text, "kept", "n_bytes", "n_removed", "n_spans")]
    return (
        docs.select(F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in others]).alias("row"), F.coalesce(text, F.lit("")).cast("binary").alias("bytes"))
        .withColumn("text_key", F.unhex(F.md5("bytes")))
        .join(by_text, "text_key", "left")
        .select("row", remove("bytes", "found").alias("result"))
        .select(*[F.col("row").getField(c).alias(c) for c in others], "result.*")
    )
