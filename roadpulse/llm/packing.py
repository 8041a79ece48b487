"""Pack documents into training sequences of fixed length by column generation.

Documents are cut into full sequences and one remainder each.  Which remainders
share a sequence is a cutting-stock problem over the histogram of their lengths: a
linear program picks how often each pattern of lengths is used, and a knapsack over
its prices finds the next pattern worth adding.  Only the histogram, whose size does
not depend on the data, reaches the driver; documents take their places in the
rounded patterns by their rank within their length class.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType
from tokenizers import Tokenizer

from roadpulse.llm.staging import stage

END_OF_DOCUMENT = 1
# Lengths are rounded up to multiples of this when patterns are sought.
LENGTH_STEP = 8
# Rows that share a length class are ranked in buckets of about this many.
RANKED_TOGETHER = 200_000
# Words whose ids a Python worker remembers: some 100 MB at most.
REMEMBERED_WORDS = 500_000

# Characters for which lower-casing and splitting need no look at their neighbours.
_SIMPLE = bytes([*range(0x09, 0x0E), *range(0x20, 0x7F), *range(0xA0, 0x100)])
_STEM_AND_MARKS = re.compile(r"([a-zß-öø-ÿ]+)([!-/:-@\[-`{-~]+)")


class WordIds(dict):
    """Ids (little-endian unsigned 32-bit) of words, for tokenizers that treat words alone.

    Such a tokenizer lower-cases, drops white space and never joins across it, so
    that a text's ids are those of its words in a row.  A word is encoded once.
    """

    def __init__(self, path: str, remembered: int = REMEMBERED_WORDS):
        super().__init__()
        self.remembered = remembered
        self.tokenizer = Tokenizer.from_file(path)
        # Words that stand for one id of their own, such as an end-of-text marker.
        self.markers = [x.content.lower() for x in self.tokenizer.get_added_tokens_decoder().values()]

    def encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if parts := _STEM_AND_MARKS.fullmatch(word):
            return self[parts[1]] + self[parts[2]]
        ids = self.encode(word)
        if len(self) < self.remembered:
            self[word] = ids
        return ids

    def text_ids(self, text: str) -> bytes:
        try:
            simple = not text.encode("latin-1").translate(None, _SIMPLE)
        except UnicodeEncodeError:
            simple = False
        lowered = text.lower()
        if simple and not any(x in lowered for x in self.markers):
            return b"".join(map(self.__getitem__, lowered.split()))
        return self.encode(text)


@functools.cache
def word_ids(path: str, remembered: int) -> WordIds:
    """The words that this Python worker has encoded so far."""
    return WordIds(path, remembered)


def cut_documents(
    docs: DataFrame, tokenizer_path: str, text: str = "text", length: int = 2048, remembered: int = REMEMBERED_WORDS
) -> DataFrame:
    """Replace ``text`` by the token pieces of each document.

    Adds ``start`` (the document's ids before the piece), ``length``,
    ``doc_tokens`` and ``ids`` (binary, little-endian unsigned 32-bit).  A document
    ends with one end marker, so that a NULL or empty text gives one piece of
    length 1.  ``tokenizer_path`` names a tokenizer file that every executor can
    open, of the kind described at ``WordIds``.  A Python worker keeps the ids of up to
    ``remembered`` words, also after the task: fewer take less memory and more time.
    """
    added = ("start", "length", "doc_tokens", "ids")
    kept = [c for c in docs.columns if c != text and c not in added]
    schema = StructType(
        [docs.schema[c] for c in kept]
        + [StructField(name, LongType()) for name in added[:3]]
        + [StructField("ids", BinaryType())]
    )
    end = np.array([END_OF_DOCUMENT], dtype="<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = word_ids(tokenizer_path, remembered)
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.iloc[first : first + 500]
                rows, pieces = [], []
                for row, content in enumerate(part["_text"]):
                    ids = words.text_ids(content) + end
                    total = len(ids) // 4
                    for start in range(0, total, length):
                        piece = ids[4 * start : 4 * (start + length)]
                        rows.append(row)
                        pieces.append((start, len(piece) // 4, total, piece))
                out = part[kept].iloc[rows].reset_index(drop=True)
                for name, values in zip(added, zip(*pieces, strict=True), strict=True):
                    out[name] = values
                yield out

    return docs.select(*kept, F.coalesce(text, F.lit("")).alias("_text")).mapInPandas(cut, schema)


@dataclass
class Pattern:
    """How many pieces of each length class share a sequence, and how many sequences do so."""

    pieces: dict[int, int]
    copies: int


def _best_pattern(prices: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of lengths (1 to ``capacity``) that fits, by dynamic programming."""
    value, taken = np.zeros(capacity + 1), np.zeros(capacity + 1, dtype=np.int64)
    for room in range(1, capacity + 1):
        options = prices[:room] + value[room - 1 :: -1] if room < capacity else prices + value[capacity - 1 :: -1]
        best = int(np.argmax(options))
        if options[best] > value[room - 1]:
            value[room], taken[room] = options[best], best + 1
        else:
            value[room] = value[room - 1]
    column, room = np.zeros(capacity), capacity
    while room > 0:
        if taken[room]:
            column[taken[room] - 1] += 1
            room -= taken[room]
        else:
            room -= 1
    return float(value[capacity]), column


def fractional_patterns(
    demand: np.ndarray, tolerance: float = 2e-3, max_columns: int = 1500
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the linear program: patterns (one column each) and how often each is used.

    ``demand[i]`` pieces have length ``i + 1``; the capacity is ``len(demand)``.
    The simplex method starts from patterns of one length each and ends when the
    number of sequences is within ``tolerance`` of the least possible, or after
    ``max_columns`` patterns: any state of it covers the demand.
    """
    capacity = len(demand)
    sizes = np.flatnonzero(demand) + 1
    rows = sizes - 1
    per_sequence = capacity // sizes
    basis = np.diag(per_sequence.astype(float))
    inverse = np.diag(1.0 / per_sequence)
    # Slightly uneven demands keep the method from going in circles.
    used = inverse @ (demand[rows] + np.random.default_rng(0).uniform(0, 1e-3, len(rows)))
    cost = np.ones(len(rows))
    least = float(sizes @ demand[rows]) / capacity
    for step in range(max_columns):
        if used @ cost <= least * (1 + tolerance):
            break
        prices = cost @ inverse
        all_prices = np.full(capacity, -1.0)
        all_prices[rows] = prices
        if prices.min() < -1e-9:  # more of this length than asked for would be cheaper
            column, price = np.zeros(len(rows)), 0.0
            column[int(np.argmin(prices))] = -1.0
        else:
            value, full = _best_pattern(all_prices, capacity)
            if value <= 1 + tolerance:  # the optimum is at least (used @ cost) / value
                break
            column, price = full[rows], 1.0
        change = inverse @ column
        rising = change > 1e-10
        if not rising.any():
            break
        ratio = np.where(rising, used / np.where(rising, change, 1.0), np.inf)
        out = int(np.argmin(ratio))
        used = used - ratio[out] * change
        used[out] = ratio[out]
        basis[:, out], cost[out] = column, price
        pivot = inverse[out] / change[out]
        inverse = inverse - np.outer(change, pivot)
        inverse[out] = pivot
        used = np.maximum(used, 0)
    real = cost > 0
    patterns = np.zeros((capacity, int(real.sum())))
    patterns[rows] = basis[:, real]
    return patterns, used[real]


def whole_patterns(demand: np.ndarray) -> list[Pattern]:
    """Patterns that hold every piece of the histogram once; see ``fractional_patterns``.

    Uses are rounded down; the few pieces that remain are put, longest first, into
    the fullest sequence that still has room.
    """
    left = demand.astype(np.int64).copy()
    found = []
    if left.any():
        patterns, used = fractional_patterns(demand)
        for column, times in zip(patterns.T.astype(np.int64), used, strict=True):
            needed = np.flatnonzero(column)
            copies = int(min(np.floor(times + 1e-9), (left[needed] // column[needed]).min()))
            if copies > 0:
                left -= copies * column
                found.append(Pattern({int(i) + 1: int(column[i]) for i in needed}, copies))
    capacity = len(demand)
    open_by_room: dict[int, list[dict[int, int]]] = {}
    for size in range(capacity, 0, -1):
        for _ in range(int(left[size - 1])):
            room = next((r for r in range(size, capacity + 1) if open_by_room.get(r)), None)
            pieces = open_by_room[room].pop() if room else {}
            pieces[size] = pieces.get(size, 0) + 1
            open_by_room.setdefault((room or capacity) - size, []).append(pieces)
    return found + [Pattern(pieces, 1) for group in open_by_room.values() for pieces in group]


def pack(pieces: DataFrame, length: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``length``.

    Every piece keeps its columns and lies in exactly one sequence, next to its
    neighbours without a gap; a sequence holds ``length`` tokens at most.  Sequences
    are numbered from 0.  Columns named like the added ones are replaced.  Equal
    rows are packed like any others; an empty table gives an empty result.
    """
    classes = length // LENGTH_STEP
    size = F.ceil(F.col("length") / LENGTH_STEP).cast("int")
    n_buckets = max(1, -(-pieces.count() // RANKED_TOGETHER))
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    own = [c for c in columns if c != "ids"]
    # The row's own values put it in a bucket, so that a repeated task deals rows alike.
    dealt = pieces.select(
        F.struct(*[F.col(f"`{c}`") for c in columns]).alias("_row"), F.col("length").alias("_length"), size.alias("_size"),
        F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in own]), F.lit(n_buckets)).alias("_bucket"),
    )
    counts = stage(dealt.groupBy("_size", "_bucket").agg(F.count(F.lit(1)).alias("n")), "pack-counts")
    demand = np.zeros(classes, dtype=np.int64)
    for row in counts.groupBy("_size").agg(F.sum("n").alias("n")).collect():
        demand[row["_size"] - 1] = row["n"]

    # Patterns are as many as length classes, plus those of the few pieces that rounding leaves.
    places, next_rank, sequence = [], np.zeros(classes + 1, dtype=np.int64), 0
    for pattern in whole_patterns(demand):
        slot = 0
        for piece_size, times in sorted(pattern.pieces.items(), reverse=True):
            taken = times * pattern.copies
            first = int(next_rank[piece_size])
            places.append((piece_size, first, first + taken - 1, pattern.copies, sequence, slot))
            next_rank[piece_size] += taken
            slot += times
        sequence += pattern.copies
    plan = pieces.sparkSession.createDataFrame(
        places, "p_size int, first_rank long, last_rank long, copies long, first_sequence long, first_slot long"
    )

    before = W.partitionBy("_size").orderBy("_bucket").rowsBetween(W.unboundedPreceding, -1)
    starts = counts.select(
        F.col("_size").alias("s_size"), F.col("_bucket").alias("s_bucket"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ranked")
    )
    within = W.partitionBy("_size", "_bucket").orderBy(*[F.col("_row").getField(c) for c in own])
    ranked = (
        dealt.withColumn("_rank", F.row_number().over(within) - 1)
        .join(starts, (F.col("_size") == F.col("s_size")) & (F.col("_bucket") == F.col("s_bucket")))
        .withColumn("_rank", F.col("_rank") + F.col("ranked"))
        .join(F.broadcast(plan), (F.col("_size") == F.col("p_size")) & F.col("_rank").between(F.col("first_rank"), F.col("last_rank")))
        .withColumn("_turn", F.col("_rank") - F.col("first_rank"))
        .withColumn("sequence_id", F.col("first_sequence") + F.col("_turn") % F.col("copies"))
        .withColumn("_slot", F.col("first_slot") + F.floor(F.col("_turn") / F.col("copies")))
    )
    earlier = W.partitionBy("sequence_id").orderBy("_slot").rowsBetween(W.unboundedPreceding, -1)
    return ranked.withColumn("offset", F.coalesce(F.sum("_length").over(earlier), F.lit(0)).cast("long")).select(
        *[F.col("_row").getField(c).alias(c) for c in columns], "sequence_id", "offset"
    )
