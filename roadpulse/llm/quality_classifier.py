"""Score text quality with a factorisation machine.

Features are hashed words, the structure of the text (shares of capitals, symbols,
repeated lines and the like) and its length.  All pairs of features interact through
low-rank factors; by the sum-of-squares identity a text is scored in time linear in
its features.  The model is fitted on a bounded sample of labelled rows and applied
to every text in full.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

WORD_BUCKETS = 1 << 18
BINS = 16

# Kinds of bytes whose share of a text is a feature each.
_KINDS = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" ", b"\n", b".,;:", b"!?",
    b"#*$%&|<>", b"'\"()[]{}-_/\\=+~^`@", bytes(range(128, 256)),
)
_KIND_OF = np.full(256, len(_KINDS), dtype=np.uint8)
for _kind, _bytes in enumerate(_KINDS):
    _KIND_OF[list(_bytes)] = _kind

# Shares of the kinds and of other bytes; repeated lines and three-word windows; then, on even
# bins, distinct words, word length and text length.
N_STRUCTURE = len(_KINDS) + 1 + 5
N_FEATURES = WORD_BUCKETS + N_STRUCTURE * BINS


@dataclass
class Features:
    """Sparse rows one after another; ``starts`` has the first entry of each."""

    index: np.ndarray
    value: np.ndarray
    starts: np.ndarray


def _bins(shares: np.ndarray) -> np.ndarray:
    """Bins that grow with the share: 0 for none, the last from 0.75 on."""
    with np.errstate(divide="ignore"):
        level = np.floor(2 * np.log2(np.maximum(shares, 0)) + BINS - 1)
    return np.clip(np.where(shares > 0, level, 0), 0, BINS - 1).astype(np.int64)


def text_features(texts: list[str]) -> Features:
    """Features of whole texts; an empty text has structure features only."""
    words, counts, structure = [], np.zeros(len(texts), dtype=np.int64), np.zeros((len(texts), N_STRUCTURE))
    for row, text in enumerate(texts):
        data = text.encode("utf-8", "replace")
        tokens = data.lower().split()
        hashes = np.fromiter(map(zlib.crc32, tokens), dtype=np.int64, count=len(tokens))
        distinct = np.unique(hashes)
        words.append(distinct % WORD_BUCKETS)
        windows = hashes[:-2] * 3 + hashes[1:-1] * 5 + hashes[2:] * 7
        counts[row] = len(distinct)
        lines = [x for x in data.split(b"\n") if x]
        size = max(1, len(data))
        kinds = np.bincount(_KIND_OF[np.frombuffer(data, dtype=np.uint8)], minlength=len(_KINDS) + 1)
        structure[row, : len(_KINDS) + 1] = kinds / size
        structure[row, len(_KINDS) + 1 :] = (
            1 - len(set(lines)) / max(1, len(lines)),
            1 - len(np.unique(windows)) / max(1, len(windows)) if len(windows) else 0.0,
            len(distinct) / max(1, len(tokens)),
            min(1.0, (size / max(1, len(tokens))) / 32),
            min(1.0, np.log2(size) / 20),
        )
    level = _bins(structure)
    level[:, -3:] = np.minimum(structure[:, -3:] * BINS, BINS - 1).astype(np.int64)
    fixed = WORD_BUCKETS + np.arange(N_STRUCTURE) * BINS + level
    width = counts + N_STRUCTURE
    starts = np.concatenate([[0], np.cumsum(width)[:-1]]) if len(texts) else np.zeros(0, dtype=np.int64)
    index = np.empty(int(width.sum()), dtype=np.int64)
    value = np.empty(len(index), dtype=np.float32)
    for row, (start, own) in enumerate(zip(starts, words, strict=True)):
        end = start + len(own)
        index[start:end], value[start:end] = own, 1 / np.sqrt(max(1, len(own)))
        index[end : end + N_STRUCTURE], value[end : end + N_STRUCTURE] = fixed[row], 1 / np.sqrt(N_STRUCTURE)
    return Features(index, value, starts.astype(np.int64))


@dataclass
class FactorisationMachine:
    """Bias, one weight and ``rank`` factors for each feature."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margins(self, x: Features) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of each row, and the sums of its weighted factors."""
        if not len(x.starts):
            return np.zeros(0), np.zeros((0, self.factors.shape[1]))
        weighted = self.factors[x.index] * x.value[:, None]
        sums = np.add.reduceat(weighted, x.starts)
        squares = np.add.reduceat((weighted**2).sum(axis=1), x.starts)
        linear = np.add.reduceat(self.weights[x.index] * x.value, x.starts)
        return self.bias + linear + ((sums**2).sum(axis=1) - squares) / 2, sums

    def probabilities(self, x: Features) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margins(x)[0].astype(float), -30, 30)))


def fit(
    texts: list[str], labels: np.ndarray, rank: int = 8, steps: int = 2000, rate: float = 0.1, decay: float = 1e-5, seed: int = 5
) -> FactorisationMachine:
    """Fit by about ``steps`` adaptive gradient steps on the logistic loss.

    The rarer label weighs more, up to four times, until both weigh the same in sum.
    """
    rng = np.random.default_rng(seed)
    share = np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99)
    model = FactorisationMachine(
        float(np.log(share / (1 - share))),
        np.zeros(N_FEATURES, dtype=np.float32),
        rng.normal(0, 0.05, (N_FEATURES, rank)).astype(np.float32),
    )
    batches = [
        (text_features([texts[i] for i in rows]), labels[rows].astype(np.float32))
        for rows in np.array_split(rng.permutation(len(texts)), max(1, len(texts) // 32))
        if len(rows)
    ]
    seen_w, seen_v = np.full(N_FEATURES, 1e-3, dtype=np.float32), np.full((N_FEATURES, rank), 1e-3, dtype=np.float32)
    rarer = 4.0 if share in (0.01, 0.99) else min(4.0, max(share, 1 - share) / min(share, 1 - share))
    for _ in range(int(np.clip(steps / max(1, len(batches)), 6, 60))):
        for at in rng.permutation(len(batches)):
            x, y = batches[at]
            lengths = np.diff(np.append(x.starts, len(x.index)))
            margin, sums = model.margins(x)
            error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - y) * np.where(y == (share < 0.5), rarer, 1.0)
            model.bias -= rate * 0.1 * float(error.mean())
            each = np.repeat(error / len(y), lengths).astype(np.float32) * x.value
            used, place = np.unique(x.index, return_inverse=True)
            step_w = np.bincount(place, each, len(used)).astype(np.float32) + decay * model.weights[used]
            own = each[:, None] * (np.repeat(sums, lengths, axis=0) - model.factors[x.index] * x.value[:, None])
            step_v = np.zeros((len(used), rank), dtype=np.float32)
            np.add.at(step_v, place, own.astype(np.float32))
            step_v += decay * model.factors[used]
            seen_w[used] += step_w**2
            seen_v[used] += step_v**2
            model.weights[used] -= rate * step_w / np.sqrt(seen_w[used])
            model.factors[used] -= rate * step_v / np.sqrt(seen_v[used])
    return model


def train(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", max_rows: int = 6000, seed: int = 5
) -> FactorisationMachine:
    """Fit on the texts of at most ``max_rows`` labelled rows, picked by a seeded hash of their key.

    Labels that are NULL are left out; a text that is NULL counts as empty.  Without
    labelled rows the model gives every text the same score.
    """
    sample = (
        labels.where(F.col(label).isNotNull() & F.col(key).isNotNull())
        .select(key, F.col(label).alias("_label"))
        .orderBy(F.xxhash64(F.lit(seed), key), key, "_label")
        .limit(max_rows)
    )
    rows = docs.select(key, F.coalesce(text, F.lit("")).alias("_text")).join(F.broadcast(sample), key)
    found = rows.orderBy(key, "_label", "_text").select("_text", "_label").toPandas()
    return fit(found["_text"].tolist(), (found["_label"] > 0).to_numpy(dtype=np.float32), seed=seed)


def score(docs: DataFrame, model: FactorisationMachine, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) to every row; NULL counts as an empty text.

    The model's size is fixed by its number of features, so it is broadcast.  A
    column named ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c != "score"]
    schema = StructType([docs.schema[c] for c in kept] + [StructField("score", DoubleType())])

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), 250):
                part = batch.iloc[first : first + 250]
                texts = ["" if x is None else x for x in part[text]]
                yield part.assign(score=shared.value.probabilities(text_features(texts)))

    return docs.select(*kept).mapInPandas(add, schema)
