"""Ranked search against a plain scan of all documents. All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np

from roadpulse.llm import lexical_search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def scan(docs, queries, k):
    counts = [(key, Counter(terms(text))) for key, text in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(w for _, c in counts for w in c)
    found = set()
    for query, text in queries:
        scored = []
        for key, own in counts:
            norm = 10 + 90 * sum(own.values()) * n_docs // n_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) * (10**9 * own[w] // (1000 * own[w] + 8 * norm))
                for w in set(terms(text)) if own[w]
            )
            if score > 0:
                scored.append((-score, key))
        found |= {(query, rank, key, -score) for rank, (score, key) in enumerate(sorted(scored)[:k], 1)}
    return found


def search(spark, docs, queries, k=10):
    index = lexical_search.build_index(spark.createDataFrame(docs, "doc_id long, text string, term string, keys int"))
    found = lexical_search.search(index, spark.createDataFrame(queries, "item_id long, text string"), k).collect()
    assert len(found) == len(set(found))
    return {(r["item_id"], r["rank"], r["doc_id"], r["score"]) for r in found}


def test_search_equals_a_scan(spark, monkeypatch):
    rng = random.Random(1)
    vocabulary = [f"w{i}" for i in range(300)] + ["é", "Straße", "x9"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    docs = [(i, " ".join(rng.choices(vocabulary, weights, k=rng.choice([3, 20, 60, 400])))) for i in range(900)]
    docs += [(1000 + i, docs[5][1]) for i in range(40)]  # ties
    docs += [(2000, None), (2001, ""), (2002, "?! -"), (2003, "w7 " * 50_000), (2004, "W7,w8/É")]
    queries = [(i, " ".join(rng.choices(vocabulary, k=25))) for i in range(15)] + [(50, docs[5][1]), (51, None), (52, "unknown"), (53, "W0")]
    for size in (lexical_search.SHARD_BYTES, 20_000):
        monkeypatch.setattr(lexical_search, "SHARD_BYTES", size)
        assert search(spark, [(*d, "x", 1) for d in docs], queries, k=7) == scan(docs, queries, 7)
    monkeypatch.setattr(lexical_search, "QUERY_TERMS", 50)
    assert search(spark, [(*d, "x", 1) for d in docs], queries, k=7) == scan(docs, queries, 7)


def test_candidates_go_before_their_blocks_are_read(monkeypatch):
    rng = np.random.default_rng(2)
    texts = ["common " * int(n) for n in rng.integers(1, 4, 5000)] + ["rare common"] * 20
    lengths, rows = lexical_search.inverted_lists(texts)
    norms, lists, read = 10 + lengths, [], []
    for name, _, blocks, data in rows:
        blocks, weight = np.frombuffer(blocks, dtype=lexical_search._BLOCKS), 9000 if name == "rare" else 10
        bounds = weight * lexical_search.impact(blocks["most"].astype(np.int64), 10 + blocks["shortest"])
        lists.append(lexical_search.Postings(weight, blocks, np.frombuffer(data, dtype=np.uint8), bounds))
    plain = lexical_search.Postings.read
    monkeypatch.setattr(lexical_search.Postings, "read", lambda self, *a: read.append(len(plain(self, *a)[0])) or plain(self, *a))
    places, _ = lexical_search.best_documents(lists, norms, 10)
    assert places.tolist() == list(range(5000, 5010))
    assert sum(read) < 400


def test_numbers_survive_packing():
    numbers = np.array([0, 1, 127, 128, 16_383, 16_384, 2**31, 5])
    data, ends = lexical_search.pack_numbers(numbers)
    assert lexical_search.unpack_numbers(data).tolist() == numbers.tolist() and ends[-1] == len(data)


def test_empty_tables_find_nothing(spark):
    assert search(spark, [(1, "a", None, None)], [(1, None)]) == set()
    docs = spark.createDataFrame([], "doc_id string, text string")
    queries = spark.createDataFrame([("q", "a")], "item_id string, text string")
    assert lexical_search.search(lexical_search.build_index(docs), queries).count() == 0


def test_rows_without_a_key_and_repeated_keys_are_documents_of_their_own(spark):
    docs = [(None, "a b"), (2**60 + 1, "a b"), (2**60 + 1, "a b"), (3, "c"), (4, "d"), (5, "e"), (6, "f")]
    index = lexical_search.build_index(spark.createDataFrame(docs, "doc_id long, text string"))
    found = lexical_search.search(index, spark.createDataFrame([(None, "a"), (None, "b")], "item_id long, text string")).orderBy("rank")
    assert [r["doc_id"] for r in found.collect()] == [None, 2**60 + 1, 2**60 + 1]
