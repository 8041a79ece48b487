"""Identify languages with interpolated Kneser-Ney models of their characters.

Every language has a character model with absolute discounting, whose lower orders
count in how many contexts a character sequence occurs.  N-grams of all orders are
kept in arrays sorted by a hash that packs their characters side by side, so two n-grams
never share one, with one column per language.  A text gets the
language in which it has the lowest cross-entropy per character; texts that fit
even that language far worse than its own texts do are marked as rejected.

Words are modelled on their own, between a start and an end sign, so that a word's
score is worked out once and a text's score is the sum over its words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from roadpulse.llm.staging import stage

ORDER = 5
# Twelve bits for each character: exact up to U+0FFF, folded beyond.
CHAR_BITS = 12
START, END = "\x01", "\x02"
DISCOUNT = 0.75
# Distinct words that a Python worker holds before it passes them on or starts anew.
HELD_WORDS = 600_000


def _letters(word: str) -> str:
    return word if word.isalpha() else "".join(filter(str.isalpha, word))


def _word_grams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code of the ``ORDER`` characters ending at each position after the start signs, and the words' lengths."""
    padded = "".join([START * (ORDER - 1) + word + END for word in words])
    chars = np.frombuffer(padded.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.int64)
    chars &= (1 << CHAR_BITS) - 1
    codes = chars.copy()
    for back in range(1, ORDER):
        codes[back:] |= chars[:-back] << (CHAR_BITS * back)
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1
    real = np.ones(len(chars), dtype=bool)
    begins = np.cumsum(lengths + ORDER - 1) - (lengths + ORDER - 1)
    for lead in range(ORDER - 1):
        real[begins + lead] = False
    return codes[real], lengths


def _count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts of the highest order, from texts and their languages."""
    held: dict[str, Counter] = {}

    def counted() -> Iterator[pd.DataFrame]:
        for lang, words in held.items():
            plain: Counter = Counter()
            for word, times in words.items():
                plain[_letters(word)] += times
            plain.pop("", None)
            if plain:
                codes, lengths = _word_grams(list(plain))
                grams, place = np.unique(codes, return_inverse=True)
                times = np.repeat(np.fromiter(plain.values(), dtype=np.int64, count=len(plain)), lengths)
                yield pd.DataFrame({"lang": lang, "gram": grams, "n": np.bincount(place, times).astype(np.int64)})
        held.clear()

    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"], strict=True):
            held.setdefault(lang, Counter()).update(text.lower().split())
        if sum(map(len, held.values())) > HELD_WORDS:
            yield from counted()
    yield from counted()


@dataclass
class LanguageModels:
    """Sorted keys of each order with, per language, two columns of numbers.

    ``found[k]`` is the discounted probability of an n-gram's last character,
    ``back[k]`` the weight that the n-gram, as a context, leaves to shorter ones.
    """

    languages: list[str]
    keys: list[np.ndarray]
    found: list[np.ndarray]
    back: list[np.ndarray]
    mean: np.ndarray | None = None
    deviation: np.ndarray | None = None

    def log_probabilities(self, codes: np.ndarray) -> np.ndarray:
        """Natural log-probability of each code's last character given those before it."""
        total = np.full((len(codes), len(self.languages)), 1.0 / (1 << CHAR_BITS), dtype=np.float32)
        for order in range(1, ORDER + 1):
            own = self._rows(order, codes & ((1 << (CHAR_BITS * order)) - 1))
            context = (codes >> CHAR_BITS) & ((1 << (CHAR_BITS * (order - 1))) - 1)
            total = self.found[order][own] + self.back[order - 1][self._rows(order - 1, context)] * total
        return np.log(total)

    def _rows(self, order: int, codes: np.ndarray) -> np.ndarray:
        """Rows of the codes; the last row stands for what was never seen."""
        keys = self.keys[order]
        at = np.minimum(np.searchsorted(keys, codes), len(keys) - 1)
        return np.where(keys[at] == codes, at, len(keys)) if len(keys) else np.zeros(len(codes), dtype=np.int64)


def train(docs: DataFrame, lang: str = "lang", text: str = "text") -> LanguageModels:
    """Learn one model per value of ``lang`` from all rows in which it and the text are not NULL.

    The model holds every sequence of up to ``ORDER`` characters inside the words of each
    language.  It grows with the corpus as long as new sequences appear.
    """
    labelled = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where(
        F.col("lang").isNotNull() & F.col("text").isNotNull()
    )
    top = stage(
        labelled.mapInPandas(_count_grams, "lang string, gram long, n long")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n")),
        "language-grams",
    )
    languages = [row["lang"] for row in top.select("lang").distinct().orderBy("lang").collect()]
    # Numbers instead of names keep the tables that reach the driver small.
    numbered = F.array_position(F.array(*map(F.lit, languages)), F.col("lang")).cast("int") - 1
    keys, found, back = [], [], []
    grams = top
    tables: dict[int, tuple[pd.DataFrame, pd.DataFrame]] = {}
    for order in range(ORDER, 0, -1):
        contexts = grams.groupBy("lang", F.shiftright("gram", CHAR_BITS).alias("context")).agg(
            F.sum("n").alias("total"), F.count(F.lit(1)).alias("kinds")
        )
        shares = grams.withColumn("context", F.shiftright("gram", CHAR_BITS)).join(contexts, ["lang", "context"])
        tables[order] = (
            _collected(shares, numbered, "gram", (F.col("n") - DISCOUNT) / F.col("total")),
            _collected(contexts, numbered, "context", DISCOUNT * F.col("kinds") / F.col("total")),
        )
        # In how many contexts does the next shorter n-gram occur?
        mask = (1 << (CHAR_BITS * (order - 1))) - 1
        grams = grams.groupBy("lang", F.col("gram").bitwiseAND(F.lit(mask)).alias("gram")).agg(F.count(F.lit(1)).alias("n"))
    for order in range(ORDER + 1):
        own = tables[order][0] if order else None
        context = tables[order + 1][1] if order < ORDER else None
        all_keys = np.unique(np.concatenate([t["key"].to_numpy() for t in (own, context) if t is not None])).astype(np.int64)
        keys.append(all_keys)
        for table, target, unseen in ((own, found, 0.0), (context, back, 1.0)):
            values = np.full((len(all_keys) + 1, len(languages)), unseen, dtype=np.float32)
            if table is not None:
                values[np.searchsorted(all_keys, table["key"].to_numpy()), table["column"].to_numpy()] = table["value"].to_numpy()
            target.append(values)
    models = LanguageModels(languages, keys, found, back)
    _calibrate(models, top)
    return models


def _collected(rows: DataFrame, column: Column, code: str, value: Column) -> pd.DataFrame:
    """Values by language and n-gram, brought over as Arrow blocks rather than as rows."""
    return rows.select(
        column.alias("column"), F.col(code).alias("key"), value.cast("float").alias("value")
    ).toArrow().to_pandas()


def _calibrate(models: LanguageModels, grams: DataFrame) -> None:
    """Mean and deviation of the log-probability of a character in each language's own texts."""
    shared = grams.sparkSession.sparkContext.broadcast(models)

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            column = batch["lang"].map({x: i for i, x in enumerate(shared.value.languages)}).to_numpy()
            log = shared.value.log_probabilities(batch["gram"].to_numpy())[np.arange(len(batch)), column].astype(float)
            yield batch[["lang", "n"]].assign(first=batch["n"] * log, second=batch["n"] * log**2)

    rows = (
        grams.mapInPandas(measured, "lang string, n long, first double, second double")
        .groupBy("lang").agg(F.sum("n").alias("n"), F.sum("first").alias("first"), F.sum("second").alias("second"))
        .toPandas().set_index("lang").reindex(models.languages)
    )
    models.mean = (rows["first"] / rows["n"]).to_numpy()
    models.deviation = np.sqrt(np.maximum((rows["second"] / rows["n"]).to_numpy() - models.mean**2, 0))


class WordScores:
    """Log-probabilities of words in every language, each worked out once."""

    def __init__(self, models: LanguageModels):
        self.models = models
        self.place: dict[str, int] = {}
        self.values = np.zeros((0, len(models.languages) + 1))

    def of(self, texts: list[list[str]]) -> np.ndarray:
        """Sums over each text's words; the last column counts characters, end signs included."""
        if len(self.place) > HELD_WORDS:
            self.place, self.values = {}, self.values[:0]
        new = [word for word in dict.fromkeys(w for words in texts for w in set(words)) if word not in self.place]
        if new:
            plain = [_letters(word) for word in new]
            rows = np.zeros((len(new), self.values.shape[1]))
            real = np.flatnonzero(np.fromiter(map(bool, plain), dtype=bool, count=len(plain)))
            if len(real):
                codes, lengths = _word_grams([plain[i] for i in real])
                starts = np.cumsum(lengths) - lengths
                rows[real, :-1] = np.add.reduceat(self.models.log_probabilities(codes).astype(float), starts)
                rows[real, -1] = lengths
            self.place.update(zip(new, range(len(self.values), len(self.values) + len(new)), strict=True))
            self.values = np.concatenate([self.values, rows])
        return np.array([
            self.values[np.fromiter(map(self.place.__getitem__, words), dtype=np.int64, count=len(words))].sum(axis=0)
            for words in texts
        ]).reshape(len(texts), self.values.shape[1])


def identify(docs: DataFrame, models: LanguageModels, text: str = "text", tolerance: float = 0.5) -> DataFrame:
    """Add ``lang_pred``, ``score``, ``cross_entropy`` and ``rejected`` to every row.

    ``score`` (0 to 1) is the share of the best language among all, weighed by
    likelihood over at most 100 characters, so that it stays a matter of degree.
    ``rejected`` marks texts whose cross-entropy (nats per character) lies more
    than ``tolerance`` and four standard errors above that of the language's own texts.
    NULL texts and texts without a letter get ``und``, score 0 and are rejected.  Languages that
    fit equally well go by name, the first one winning.  Whole texts count, however long; repeated
    rows get equal results and an empty table none.  Columns named like the added ones are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)
    added = [
        StructField("lang_pred", StringType()), StructField("score", DoubleType()),
        StructField("cross_entropy", DoubleType()), StructField("rejected", BooleanType()),
    ]
    kept = [c for c in docs.columns if c not in {x.name for x in added}]

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = shared.value
        scores = WordScores(own)
        names = np.array([*own.languages, "und"], dtype=object)
        for batch in batches:
            for first in range(0, len(batch), 1000):
                part = batch.iloc[first : first + 1000]
                sums = scores.of([[] if x is None else x.lower().split() for x in part[text]])
                size = np.maximum(sums[:, -1:], 1)
                entropy = -sums[:, :-1] / size
                known = (sums[:, -1] > 0) & (len(own.languages) > 0)
                best = np.where(known, entropy.argmin(axis=1) if own.languages else 0, len(own.languages))
                lowest = entropy.min(axis=1, initial=np.inf)
                relative = np.exp(-(entropy - np.where(known, lowest, 0)[:, None]) * np.minimum(size, 100))
                level, spread = (np.append(x, 0.0)[best] for x in (-own.mean, own.deviation))
                limit = level + tolerance + 4 * spread / np.sqrt(size[:, 0])
                yield part[kept].assign(
                    lang_pred=names[best],
                    score=np.where(known, 1 / np.maximum(relative.sum(axis=1), 1e-9), 0.0),
                    cross_entropy=np.where(known, lowest, np.nan),
                    rejected=~known | (lowest > limit),
                )

    return docs.select(*kept).mapInPandas(add, StructType([docs.schema[c] for c in kept] + added))
