"""Toxicity of documents and sentences. Insults and texts are made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadpulse.llm import toxicity

INSULTS = ["zurk", "blattig", "zurkhead"]


def sentence(rng, *extra):
    own = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(rng.randrange(4, 12))] + list(extra)
    rng.shuffle(own)
    return " ".join(own).capitalize() + "."


def document(rng, toxic):
    own = [sentence(rng) for _ in range(rng.randrange(3, 30))]
    at = rng.randrange(len(own)) if toxic else None
    if toxic:
        own[at] = sentence(rng, rng.choice(INSULTS))
    return " ".join(own), at


@pytest.fixture(scope="module")
def model():
    rng = random.Random(1)
    labels = np.array([float(i % 6 == 0) for i in range(900)])
    return toxicity.fit([document(rng, y)[0] for y in labels], labels)


def test_offending_sentences_are_found_from_document_labels(model):
    rng = random.Random(2)
    hits = located = false = 0
    for i in range(300):
        text, at = document(rng, i % 3 == 0)
        whole, each = model.judge(text)
        if at is None:
            false += whole >= 0.3
        else:
            hits += whole >= 0.3
            located += max(range(len(each)), key=lambda x: each[x][2]) == at
    assert hits >= 95 and located >= 95 and false <= 4


def test_a_document_is_toxic_unless_every_sentence_is_harmless(model):
    whole, each = model.judge("Zurk abcde. Hello blattig you.\nNothing here")
    assert whole == pytest.approx(1 - np.prod([1 - p for _, _, p in each]))
    assert [(a, b) for a, b, _ in each] == [(0, 12), (12, 31), (31, 43)]


def test_sentences_cover_every_word_once():
    text = "One two. Three!\n\n" + "| cell " * 100 + "\nv1.5 is İt... ok"
    found = toxicity.sentences(text)
    assert max(len(toxicity._WORD.findall(text[a:b])) for a, b, _ in found) <= toxicity.LONGEST_SENTENCE
    assert [w for a, b, _ in found for w in toxicity._WORD.findall(text[a:b])] == toxicity._WORD.findall(text)


def test_odd_texts_are_scored(spark, model):
    long = "abcde fgh. " * 5000 + "Zurk!"
    rows = [(1, None), (2, ""), (2, ""), (None, "?! 12"), (3, long), (3, long)]
    df = spark.createDataFrame([(*r, 1.0, "x") for r in rows], "doc_id long, text string, score double, found string")
    judged = df.select("doc_id", "found", toxicity.judge(F.col("text"), model).alias("j")).collect()
    assert len(judged) == 6 and len({r["j"]["score"] for r in judged if r["doc_id"] != 3}) == 1
    assert all(r["j"]["score"] > 0.5 for r in judged if r["doc_id"] == 3)
    (span,) = next(r["j"]["toxic_sentences"] for r in judged if r["doc_id"] == 3)
    assert long[span["start"] : span["end"]] == "Zurk!"
    assert df.limit(0).select(toxicity.judge(F.col("text"), model)).count() == 0


def test_training_without_labels_calls_nothing_toxic(spark):
    docs = spark.createDataFrame([(1, "zurk"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (None, 1), (7, 1)], "doc_id long, toxic int")
    assert toxicity.train(docs, labels).judge("zurk")[0] < 0.01
    learned = toxicity.train(docs, spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, toxic int"))
    assert learned.judge("zurk")[0] > learned.judge("other")[0]
