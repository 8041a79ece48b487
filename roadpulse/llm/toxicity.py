"""Find toxic documents and the sentences that make them so.

Only whole documents are labelled, yet a single sentence can make one toxic.  So a
document is a bag of sentences: each sentence has its own probability, and the
document is toxic unless all of its sentences are harmless (noisy-or).  Training sends
the error of a document to its sentences in proportion to their share in the verdict,
which teaches the model to point at the offending ones.

A sentence is scored by its distinct words and their beginnings, so that inflected and
compound forms of an insult count as well.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 18
# Lengths of the beginnings of a word that count beside the word itself.
BEGINNINGS = range(3, 9)
# Longer stretches without a full stop, such as tables, are judged in parts of so many words.
LONGEST_SENTENCE = 40
# Scores of so many words are remembered by a worker.
REMEMBERED_WORDS = 200_000

_WORD = re.compile(r"[^\W\d_]+")
_SENTENCE_END = re.compile(r"[.!?]+\s+|\n+")


def sentences(text: str) -> list[tuple[int, int, list[str]]]:
    """Start, end and distinct lower-case words of each sentence that has words."""
    found, start = [], 0
    for end in [*(x.end() for x in _SENTENCE_END.finditer(text)), len(text)]:
        words = _WORD.findall(text, start, end)
        if len(words) <= LONGEST_SENTENCE:
            if words:
                found.append((start, end, [*{x.lower(): None for x in words}]))
        else:
            places = [x.start() for x in _WORD.finditer(text, start, end)][::LONGEST_SENTENCE]
            for at, (a, b) in enumerate(zip([start, *places[1:]], [*places[1:], end], strict=True)):
                part = words[at * LONGEST_SENTENCE : (at + 1) * LONGEST_SENTENCE]
                found.append((a, b, [*{x.lower(): None for x in part}]))
        start = end
    return found


def word_features(word: str) -> list[int]:
    """Buckets of a word and its beginnings."""
    parts = [f"{word} ", *(word[:n] for n in BEGINNINGS if n <= len(word))]
    return [zlib.crc32(x.encode("utf-8", "replace")) % BUCKETS for x in parts]


def _any_of(each: np.ndarray) -> float:
    """Probability that at least one of independent events happens."""
    return float(-np.expm1(np.log1p(-each).sum()))


@dataclass
class SentenceModel:
    """Log-odds of a sentence: the bias and the weights of its words' features."""

    bias: float
    weights: np.ndarray
    _known: dict[str, float] = field(default_factory=dict)

    def word_score(self, word: str) -> float:
        known = self._known.get(word)
        if known is None:
            if len(self._known) >= REMEMBERED_WORDS:
                self._known.clear()
            known = self._known[word] = float(self.weights[word_features(word)].sum())
        return known

    def judge(self, text: str) -> tuple[float, list[tuple[int, int, float]]]:
        """Probability that the text is toxic, and that of each of its sentences.

        A text without words gets what a single neutral sentence would get.
        """
        found = sentences(text)
        margins = np.array([self.bias + sum(map(self.word_score, words)) for _, _, words in found] or [self.bias])
        each = 1 / (1 + np.exp(-np.clip(margins, -30, 30)))
        return _any_of(each), [(a, b, float(p)) for (a, b, _), p in zip(found, each, strict=False)]


def fit(
    texts: list[str], labels: np.ndarray, passes: int = 12, rate: float = 0.3, decay: float = 3e-3, emphasis: float = 3.0, seed: int = 13
) -> SentenceModel:
    """Fit to whole texts and their labels (1 for toxic) by adaptive gradient steps on the noisy-or likelihood.

    Weights are never negative: harmless words cannot excuse an insult beside them.
    Toxic texts count ``emphasis`` times.  Without any, every text scores close to 0.
    """
    rng = np.random.default_rng(seed)
    known: dict[str, list[int]] = {}
    documents = []
    for text in texts:
        own = [[b for w in words for b in known.setdefault(w, word_features(w))] for _, _, words in sentences(text)] or [[]]
        used, place = np.unique(np.array([b for x in own for b in x], dtype=np.int64), return_inverse=True)
        documents.append((used, place, np.repeat(np.arange(len(own)), [len(x) for x in own]), len(own)))
    share = float(np.clip(labels.mean() if len(labels) else 0, 1e-6, 0.5))
    typical = float(np.mean([n for *_, n in documents])) if documents else 1.0
    bias, weights = float(np.log(share / typical)), np.zeros(BUCKETS)
    seen, seen_bias = np.full(BUCKETS, 1e-2), 1.0
    for _ in range(passes if labels.any() else 0):
        for at in rng.permutation(len(documents)):
            used, place, sentence, n = documents[at]
            each = 1 / (1 + np.exp(-np.clip(bias + np.bincount(sentence, weights[used][place], n), -30, 30)))
            whole = max(_any_of(each), 1e-9)
            error = each * (whole - labels[at]) / whole * (emphasis if labels[at] else 1.0)
            step = np.bincount(place, error[sentence], len(used)) + decay
            seen[used] += step**2
            weights[used] = np.maximum(weights[used] - rate * step / np.sqrt(seen[used]), 0)
            seen_bias += error.sum() ** 2
            bias -= rate * 0.1 * error.sum() / np.sqrt(seen_bias)
    return SentenceModel(float(bias), weights.astype(np.float32))


def train(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", max_rows: int = 6000, seed: int = 13
) -> SentenceModel:
    """Fit on the whole texts of at most ``max_rows`` labelled rows, picked by a seeded hash of their key.

    Labels or keys that are NULL are left out; a text that is NULL counts as empty.
    """
    sample = (
        labels.where(F.col(label).isNotNull() & F.col(key).isNotNull())
        .select(F.col(key).alias("_key"), (F.col(label) > 0).cast("double").alias("_label"))
        .orderBy(F.xxhash64(F.lit(seed), "_key"), "_key", "_label")
        .limit(max_rows)
    )
    texts = docs.select(F.col(key).alias("_key"), F.coalesce(text, F.lit("")).alias("_text"))
    found = texts.join(F.broadcast(sample), "_key").orderBy("_key", "_label", "_text").select("_text", "_label").toArrow()
    return fit(found["_text"].to_pylist(), found["_label"].to_numpy(), seed=seed)


def judge(text: Column, model: SentenceModel, toxic_from: float = 0.3) -> Column:
    """``score``, the probability that a text is toxic, and its ``toxic_sentences``, as a struct.

    These have the start, end (in characters) and score of each sentence that scores at
    least ``toxic_from``; where only several sentences together make a text toxic, the
    worst one stands for them.  NULL and texts without words score as one neutral
    sentence.  The model's size is fixed by its number of buckets, so every task gets it.
    """

    @F.pandas_udf("score double, toxic_sentences array<struct<start: long, end: long, score: double>>")
    def judged(texts: pd.Series) -> pd.DataFrame:
        scores, located = [], []
        for content in texts:
            whole, each = model.judge(content or "")
            found = [x for x in each if x[2] >= toxic_from]
            if not found and each and whole >= toxic_from:
                found = [max(each, key=lambda x: x[2])]
            scores.append(whole)
            located.append([{"start": a, "end": b, "score": p} for a, b, p in found])
        return pd.DataFrame({"score": scores, "toxic_sentences": located})

    return judged(text)
