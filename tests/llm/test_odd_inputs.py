"""Odd inputs that several operators share. All rows are made up for the tests."""

import random

import numpy as np
import pytest

from roadpulse.llm import language_id, packing, quality_rules, suffix_dedup, topk_search
from tests.llm.test_operators import words

# Columns named like those that operators use inside or add.
CLASHING = ("found", "text_key", "max_symbol_share", "_outer", "outer", "row", "cutoff", "copies", "s", "_words", "key", "n")


@pytest.fixture(scope="module")
def crowded(spark):
    rng = random.Random(21)
    long = words(rng, 40_000)
    texts = [words(rng, 80), long, "", None, "ß", *[words(rng, 60)] * 3]
    rows = [(i // 2, text, "en" if i % 3 else None, None if i % 2 else "a", *[i] * len(CLASHING)) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, f"doc_id long, text string, lang string, source string, {', '.join(f'{c} int' for c in CLASHING)}")


OPERATORS = {
    "quality rules": quality_rules.apply_quality_rules,
    "language identification": lambda docs: language_id.identify(docs, language_id.train(docs)),
    "passage removal": suffix_dedup.remove_repeats,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_rows_keep_their_other_columns(crowded, name):
    """Every row comes back once, repeated and very long ones too, with columns of any name untouched."""
    found = OPERATORS[name](crowded)
    assert sorted(r[c] for r in found.collect() for c in CLASHING[:1]) == list(range(8))
    assert all(len({r[c] for c in CLASHING}) == 1 for r in found.collect())
    assert OPERATORS[name](crowded.limit(0)).count() == 0


def test_repeated_texts_are_judged_alike(crowded):
    rows = {r["found"]: r for r in quality_rules.apply_quality_rules(crowded).collect()}
    assert rows[1]["n_words"] == 40_000 and rows[3]["n_words"] == 0 and rows[3]["base_failed"]
    assert len({(rows[i]["n_words"], rows[i]["kept"]) for i in (5, 6, 7)}) == 1


def test_repetition_is_measured_against_the_group(spark):
    """A text with half of its lines repeated stands out among texts without repeats, not among its like."""
    rng = random.Random(22)

    def text(share):
        lines = [words(rng, 12) for _ in range(20)]
        return "\n".join(lines[: 20 - int(20 * share)] + [lines[0]] * int(20 * share))

    rows = [(i, text(0), "en", "plain") for i in range(250)] + [(999, text(0.4), "en", "plain")]
    rows += [(1000 + i, text(0.4), "en", "songs") for i in range(250)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    judged = {r["doc_id"]: r for r in quality_rules.apply_quality_rules(df, max_repeat_percent=100).collect()}
    assert "dup_line_share" in judged[999]["failed_rules"]
    assert all(r["kept"] for i, r in judged.items() if i != 999)


def test_unseen_sequences_have_no_probability_of_their_own(spark):
    """However full a model is, a sequence that it never saw doesn't take another one's numbers."""
    rng = random.Random(23)
    text = words(rng, 3000)
    df = spark.createDataFrame([(text, "x"), ("ö" * 9, "y")], "text string, lang string")
    models = language_id.train(df)
    codes = np.random.default_rng(1).integers(1 << 59, 1 << 60, 300_000)
    padded = [f"<<<<{word}>" for word in [*text.split(), "ö" * 9]]
    assert len(models.keys[language_id.ORDER]) == len({w[i : i + 5] for w in padded for i in range(len(w) - 4)})
    assert (models._rows(language_id.ORDER, codes) == len(models.keys[language_id.ORDER])).all()
    known = models.keys[language_id.ORDER]
    assert (models._rows(language_id.ORDER, known) == np.arange(len(known))).all()


def test_equal_scores_and_repeated_candidates_over_many_blocks(spark, monkeypatch):
    for name, size in (("QUERY_BLOCK", 7), ("CANDIDATE_BLOCK", 11), ("SCORED_QUERIES", 3)):
        monkeypatch.setattr(topk_search, name, size)
    vectors = [(i, [i % 3, 1], i) for i in range(60)] + [(4, [1, 1], 0)]
    df = spark.createDataFrame(vectors, "vec_id long, weights array<long>, query_id int")
    found = {}
    for r in topk_search.top_k(df.where("vec_id < 20 AND query_id > 0"), df, 6).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    for i in range(1, 20):
        scores = sorted((-((i % 3) * v[0] + v[1]), j) for j, v, _ in vectors if j != i)[:6]
        assert found[i] == [(j, -s) for s, j in scores]
    assert topk_search.top_k(df.limit(0), df).count() == 0 and topk_search.top_k(df, df.limit(0)).count() == 0


def test_packing_keeps_other_columns(spark):
    pieces = spark.createDataFrame([(i, 0, 100, *[i] * 3) for i in range(9)], "doc_id long, start long, length long, copies int, n int, s int")
    assert sorted((r["copies"], r["n"], r["s"]) for r in packing.pack(pieces, 256).collect()) == [(i, i, i) for i in range(9)]
