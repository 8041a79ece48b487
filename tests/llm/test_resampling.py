"""Importance resampling against plain counting. All texts are made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from roadpulse.llm import resampling


def test_interned_grams_share_a_slot_only_if_equal(monkeypatch):
    rng = random.Random(1)
    grams = [str(rng.randrange(400)).encode() for _ in range(3000)]
    # Keys that all collide leave the bytes to tell n-grams apart.
    for key in (resampling.xxh64_intdigest, lambda x: 7):
        monkeypatch.setattr(resampling, "xxh64_intdigest", key)
        table = resampling.intern(grams, 100)
        assert len(set(zip(grams, table.slots.tolist(), strict=True))) == len(set(grams)) == len(set(table.slots.tolist()))
        assert all(table.buckets[s] == zlib.crc32(x) % 100 for x, s in zip(grams, table.slots, strict=True))
        assert {x: table.counts[s] for x, s in zip(grams, table.slots, strict=True)} == Counter(grams)
    assert len(resampling.intern([], 10).slots) == 0


def test_draw_equals_a_plain_ranking(spark, monkeypatch):
    monkeypatch.setattr(resampling, "TABLE_GRAMS", 500)
    rng = random.Random(2)
    words = [f"w{i}" for i in range(80)]
    docs = [(i, " ".join(rng.choices(words[: 20 + i % 60], k=rng.choice([5, 30, 90])))) for i in range(400)]
    docs += [(900 + i, docs[1][1]) for i in range(30)] + [(990, None), (991, ""), (992, "Ω-W1 " * 20_000)]
    target = [(1, " ".join(rng.choices(words[60:], k=200)))]

    def grams(text):
        own = re.sub("[A-Z]", lambda m: m[0].lower(), re.sub(r"[\x00-/:-@\[-`{-\x7f]", " ", text or "")).split()
        return own + [f"{a} {b}" for a, b in zip(own, own[1:], strict=False)], len(own)

    def buckets(rows):
        return Counter(zlib.crc32(x.encode()) % 50 for _, t in rows for x in grams(t)[0])

    many, few = buckets(docs), buckets(target)
    big, small = sum(many.values()) + 50, sum(few.values()) + 50
    gain = {b: math.floor(1000 * math.log((few[b] + 1) * big / ((many[b] + 1) * small))) for b in range(50)}
    want = {}
    for key, text in docs:
        own, n_words = grams(text)
        weight = sum(gain[zlib.crc32(x.encode()) % 50] for x in own) // len(own) if own else 0
        noise = (int(hashlib.sha256(f"2024:{key}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        want[key] = [len(own), n_words, weight, weight + math.floor(-1000 * math.log(-math.log(noise)))]

    df = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, row string, rank int")
    found = resampling.bucket_gains(
        resampling.bucket_counts(df, order=2, buckets=50),
        resampling.bucket_counts(spark.createDataFrame(target, "id int, text string"), order=2, buckets=50),
    )
    assert dict(enumerate(found.tolist())) == gain
    weighted = df.select("*", resampling.target_weight(F.col("text"), found, order=2).alias("w")).select("*", "w.*").drop("w")
    rows = {r["doc_id"]: r for r in resampling.draw(weighted, percent=15).collect()}
    assert len(rows) == len(docs) and rows[1]["row"] == "x"
    eligible = sorted((r for r in rows.values() if r["n_words"] >= 20), key=lambda r: (-r["score"], r["doc_id"]))
    drawn = [r["doc_id"] for r in eligible[: 15 * len(eligible) // 100]]
    assert {k: r["rank"] for k, r in rows.items() if r["rank"]} == {k: i for i, k in enumerate(drawn, 1)}
    assert {k: [r["n_features"], r["n_words"], r["weight"], r["score"]] for k, r in rows.items()} == want


def test_equal_scores_go_by_key_and_repeated_rows_get_ranks_of_their_own(spark, monkeypatch):
    monkeypatch.setattr(resampling, "gumbel_noise", lambda key, seed: F.lit(0))
    rows = [(i % 50, 5, 20 + i % 2) for i in range(200)] + [(None, 5, 20)]
    drawn = resampling.draw(spark.createDataFrame(rows, "doc_id int, weight long, n_words long"), percent=10)
    found = sorted((r["rank"], r["doc_id"]) for r in drawn.collect() if r["rank"])
    assert [r for r, _ in found] == list(range(1, 21)) and [k for _, k in found] == [None, *sorted(list(range(5)) * 4)][:20]
    assert drawn.count() == 201


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    gains = resampling.bucket_gains(resampling.bucket_counts(none), resampling.bucket_counts(none))
    assert not np.any(gains)
    weighted = none.select("doc_id", resampling.target_weight(F.col("text"), gains).alias("w")).select("doc_id", "w.*")
    assert resampling.draw(weighted).count() == 0
