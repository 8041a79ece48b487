"""Draw documents that resemble a target distribution.

Texts are bags of hashed n-grams.  The gain of a bucket is the log of how much more
frequent it is in the target than in the documents, and a document's weight is the mean
gain of its n-grams.  Adding seeded Gumbel noise to the weights and keeping the highest
sums draws documents without replacement with the probabilities that the weights give.

A batch of texts repeats most of its n-grams.  They are interned in an open-addressed
table of NumPy arrays, so that each distinct one is hashed to its bucket once.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from roadpulse.llm.staging import stage
from roadpulse.llm.text import terms

# N-grams that are interned together; a longer text gets a table of its own.
TABLE_GRAMS = 500_000


@dataclass
class Interned:
    """The slot of every n-gram, and the bucket and count of every slot."""

    slots: np.ndarray
    buckets: np.ndarray
    counts: np.ndarray


def intern(grams: list[bytes], buckets: int) -> Interned:
    """Find a slot for every distinct n-gram by linear probing, at most half of the slots taken.

    All n-grams without a slot probe at once: free slots take one of those that ask for
    them, and whoever finds the same key and the same bytes there is done.
    """
    capacity = 1 << max(4, (2 * len(grams) - 1).bit_length())
    keys = np.fromiter(map(xxh64_intdigest, grams), dtype=np.uint64, count=len(grams))
    contents = np.empty(len(grams), dtype=object)
    contents[:] = grams
    owners = np.full(capacity, -1, dtype=np.int64)
    slots = (keys & np.uint64(capacity - 1)).astype(np.int64)
    waiting = np.arange(len(grams))
    while len(waiting):
        at = slots[waiting]
        free = owners[at] < 0
        owners[at[free]] = waiting[free]
        found = owners[at]
        same = keys[found] == keys[waiting]
        same[same] = contents[found[same]] == contents[waiting[same]]
        waiting = waiting[~same]
        slots[waiting] = (slots[waiting] + 1) & (capacity - 1)
    taken = np.flatnonzero(owners >= 0)
    bucket_of = np.zeros(capacity, dtype=np.int64)
    bucket_of[taken] = [zlib.crc32(x) % buckets for x in contents[owners[taken]]]
    return Interned(slots, bucket_of, np.bincount(slots, minlength=capacity))


def text_grams(text: str | None, order: int) -> tuple[list[bytes], int]:
    """All runs of 1 to ``order`` words, repeats included, and the number of words."""
    words = terms(text)
    grams = words if order == 1 else [
        b" ".join(words[at : at + n]) for n in range(1, order + 1) for at in range(len(words) - n + 1)
    ]
    return grams, len(words)


def _tables(texts: pd.Series, order: int, buckets: int) -> Iterator[tuple[Interned, list[int], list[int]]]:
    """Interned n-grams of the texts, part by part, with each text's number of n-grams and of words."""
    grams, sizes, lengths = [], [], []
    for text in texts:
        own, n_words = text_grams(text, order)
        if grams and len(grams) + len(own) > TABLE_GRAMS:
            yield intern(grams, buckets), sizes, lengths
            grams, sizes, lengths = [], [], []
        grams.extend(own)
        sizes.append(len(own))
        lengths.append(n_words)
    if sizes:
        yield intern(grams, buckets), sizes, lengths


def bucket_counts(docs: DataFrame, text: str = "text", order: int = 1, buckets: int = 10_000) -> np.ndarray:
    """Number of n-grams in each bucket over all texts; what is collected has one row a bucket."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for table, _, _ in _tables(batch[text], order, buckets):
                taken = table.counts > 0
                np.add.at(total, table.buckets[taken], table.counts[taken])
        yield pd.DataFrame({"bucket": np.flatnonzero(total), "n": total[total > 0]})

    found = (
        docs.select(text).mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    )
    total = np.zeros(buckets, dtype=np.int64)
    total[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return total


def bucket_gains(counts: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of the smoothed shares in the target and in the documents, in thousandths."""
    many, few = float(counts.sum() + len(counts)), float(target.sum() + len(target))
    return np.array(
        [math.floor(1000 * math.log((t + 1) * many / ((s + 1) * few))) for s, t in zip(counts.tolist(), target.tolist(), strict=True)],
        dtype=np.int64,
    )


def target_weight(text: Column, gains: np.ndarray, order: int = 1) -> Column:
    """``n_features``, ``n_words`` and ``weight`` (floored mean gain; 0 without n-grams) of a text, as a struct.

    A NULL text counts as empty.  The gains are sent to every task: one number a bucket.
    """

    @F.pandas_udf("n_features long, n_words long, weight long")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        parts = []
        for table, sizes, lengths in _tables(texts, order, len(gains)):
            reached = np.append(0, np.cumsum(gains[table.buckets][table.slots]))
            ends = np.cumsum(sizes)
            sums = reached[ends] - reached[ends - sizes]
            parts.append((np.array(sizes), np.array(lengths), sums // np.maximum(sizes, 1)))
        columns = [np.concatenate(x) for x in zip(*parts, strict=True)] if parts else [np.zeros(0, dtype=np.int64)] * 3
        return pd.DataFrame(dict(zip(("n_features", "n_words", "weight"), columns, strict=True)))

    return weigh(text)


def gumbel_noise(key: Column, seed: int) -> Column:
    """Noise in thousandths that depends on the seed and the key alone."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("long") + 0.5) / F.lit(4294967296.0)
    return F.floor(-1000 * F.log(-F.log(uniform)))


def draw(
    weighted: DataFrame, key: str = "doc_id", percent: int = 10, min_words: int = 20, seed: int = 2024
) -> DataFrame:
    """Draw ``percent`` of the rows with at least ``min_words`` words, likelier the higher their ``weight``.

    Takes the columns ``weight`` and ``n_words``; adds ``score`` and ``rank``, which
    counts the drawn rows from 1 and is NULL for all others (columns of these names are
    replaced).  Equal scores go by the smaller key, NULL first; rows that repeat a key get
    ranks of their own.  An empty table gives an empty result.

    Scores are whole thousandths in a narrow range, so counting them gives the rank at
    which each score begins, and no task has to order all rows.
    """
    kept = [c for c in weighted.columns if c not in ("score", "rank")]
    rows = stage(
        weighted.select(
            F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.col(key).alias("key"),
            (F.col("weight") + gumbel_noise(F.col(key), seed)).alias("score"), (F.col("n_words") >= min_words).alias("eligible"),
        ),
        "resampling-scores",
    )
    levels = rows.where("eligible").groupBy("score").agg(F.count(F.lit(1)).alias("n"))
    before = W.orderBy(F.desc("score")).rowsBetween(W.unboundedPreceding, -1)
    begins = levels.select(
        F.col("score").alias("level"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ahead"),
        F.expr(f"{int(percent)} * sum(n) over () div 100").alias("size"),
    ).where(F.col("ahead") < F.col("size"))
    reached = rows.join(begins, F.col("eligible") & (F.col("score") == F.col("level")), "left")
    place = F.col("ahead") + F.row_number().over(W.partitionBy("score").orderBy("key"))
    drawn = reached.where(F.col("ahead").isNotNull()).withColumn("rank", F.when(place <= F.col("size"), place))
    others = reached.where(F.col("ahead").isNull()).withColumn("rank", F.lit(None).cast("long"))
    return drawn.unionByName(others).select(*[F.col(f"row.`{c}`") for c in kept], "score", "rank")
