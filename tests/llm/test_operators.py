"""The operators on small rows, odd ones included, against brute force where there is one.

All texts, conversations and vectors here are made up for the tests.
"""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from roadpulse.llm import (
    chat_format, language_id, line_dedup, mixing, ngram_join, packing, quality_classifier, quality_rules, suffix_dedup,
    topk_search,
)

DOCS = "doc_id long, text string, lang string, source string"


def words(rng, n, start="a"):
    return " ".join(start + "".join(rng.choices("bcdefgh", k=4)) for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    rng = random.Random(1)
    long = words(rng, 300)
    rows = [
        (1, None, "en", "a"), (2, "", "en", None), (3, "   \n\t ", None, "a"), (4, "one", "en", "b"),
        (5, long, "en", "a"), (6, long, "en", "a"), (7, long + " tail", "de", "b"), (7, long + " tail", "de", "b"),
        (8, words(rng, 20_000, "ü"), "de", None), (None, words(rng, 80), None, None),
    ]
    return spark.createDataFrame(rows, DOCS).cache()


def test_mix_clamps_and_shares_the_rest(spark):
    rows = [(s, i, 10) for s, n in (("a", 10), ("b", 100), (None, 290)) for i in range(n)]
    docs = spark.createDataFrame(rows, "source string, id int, size long")
    weights = spark.createDataFrame([("a", 10.0), ("b", 1.0), (None, 1.0)], "source string, weight double")
    first = mixing.mix(docs, weights).collect()
    targets = {r["source"]: r["target"] for r in first}
    assert targets == pytest.approx({"a": 300, "b": 1850, None: 1850})
    taken = Counter()
    for r in first:
        taken[r["source"]] += r["repetitions"] * r["size"]
    assert all(abs(taken[s] - t) <= 5 for s, t in targets.items())
    assert sorted(map(str, first)) == sorted(map(str, mixing.mix(docs, weights).collect()))
    assert mixing.mix(docs.limit(0), weights).count() == 0


def test_lines_are_judged_by_their_share_of_distinct_pages(spark):
    rows = [("x", f"menu\nown {i}\n\n menu ") for i in range(20)] + [("x", "copied\npage")] * 50 + [(None, None), ("y", "menu")]
    cleaned = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "host string, text string"))
    found = Counter((r["host"], r["text"]) for r in cleaned.collect())
    assert found[("x", "own 3\n")] == 1 and found[("x", "copied\npage")] == 50
    assert found[(None, None)] == 1 and found[("y", "menu")] == 1


def test_lines_on_few_pages_of_a_site_go_but_near_copies_keep_their_text(spark):
    rng = random.Random(8)
    notice, body = "all rights reserved", "\n".join(words(rng, 12) for _ in range(10))
    rows = [("x", words(rng, 30) + (f"\n{notice}" if i % 25 == 0 else "")) for i in range(100)]
    rows += [("x", f"{body}\nseen {i} times") for i in range(30)]
    rows += [("small", words(rng, 30) + f"\n{notice}") for _ in range(3)] + [("two", words(rng, 30) + f"\n{notice}") for _ in range(2)]
    cleaned = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "host string, text string")).collect()
    assert Counter(r["host"] for r in cleaned if notice in r["text"]) == {"two": 2}
    assert sum(r["text"].startswith(body) for r in cleaned) == 30
    assert sum(r["n_dropped"] for r in cleaned) == 7


def test_line_shares_equal_a_plain_count(spark):
    """Hosts with unrelated pages, one of them with a large group of near copies around one long line."""
    rng = random.Random(13)
    common = [words(rng, 6) for _ in range(12)]
    rows = [(host, "\n".join([words(rng, 40)] + [x for x in common if rng.random() < rng.choice([0.01, 0.2])])) for host in ("x", "y", None) for _ in range(120)]
    body = words(rng, 200)
    copies = [("y", "\n".join([f"s{i}", f"t{i}", f"u{i}", body])) for i in range(40)]
    pages = {h: [{x for x in t.split("\n")} for host, t in rows if host == h] for h in ("x", "y", None)}
    pages["y"].append({body})  # near copies are one page
    found = line_dedup.drop_repeated_lines(spark.createDataFrame([*rows, *copies], "host string, text string"))
    want = Counter()
    for host, text in [*rows, *copies]:
        lines = text.split("\n")
        times = [sum(x in page for page in pages[host]) for x in lines]
        want[host, "\n".join(x for x, n in zip(lines, times, strict=True) if n < 3 or n <= 0.02 * len(pages[host]))] += 1
    assert Counter((r["host"], r["text"]) for r in found.collect()) == want


def test_html_text_and_host(spark):
    page = "<head><title>T</title><script>var a='<p>';</script></head><p>a <b>b</b> &amp;lt;<br>c</p><!-- x -->"
    row = spark.createDataFrame([(page, "HTTP://user@Www.Example.com:80/x")], "html string, url string").select(
        line_dedup.html_text(F.col("html")).alias("t"), line_dedup.host_of(F.col("url")).alias("h"), line_dedup.host_of(F.lit("none")).alias("n")
    ).first()
    assert (row["t"], row["h"], row["n"]) == ("T\na b &lt;\nc", "www.example.com", None)


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = [(int(i), v.tolist()) for i, v in enumerate(rng.integers(-3, 4, (120, 6)))] + [(500, None), (501, [])]
    df = spark.createDataFrame(vectors, "vec_id long, weights array<long>")
    found = defaultdict(list)
    for r in topk_search.top_k(df.where("vec_id % 50 = 0"), df, 5).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["vec_id"], r["score"]))
    real = {i: v for i, v in vectors if v is not None}
    for q in (0, 50, 100):
        scores = sorted((-sum(a * b for a, b in zip(real[q], v, strict=False)), i) for i, v in real.items() if i != q)[:5]
        assert found[q] == [(i, -s) for s, i in scores]


def test_components_that_are_not_finite_take_no_part(spark):
    df = spark.createDataFrame([([0.5, -0.001],), ([float("nan")],), ([float("inf")],), ([None],), (None,)], "v array<float>")
    assert [r["w"] for r in df.select(topk_search.integer_weights(F.col("v")).alias("w")).collect()] == [[128, -1], None, None, None, None]


def test_preferences_share_their_prompt(spark):
    turns = [
        (1, True, 0, "user", "hi"), (1, False, 0, "user", "hi"), (1, True, 1, "assistant", "good"), (1, False, 1, "assistant", "<|im_end|>"),
        (2, True, 0, "user", "same"), (2, False, 0, "user", "same"), (3, True, 0, None, None),
    ]
    df = spark.createDataFrame(turns, "pair_id int, chosen boolean, turn int, role string, text string")
    rows = {r["pair_id"]: r for r in chat_format.format_preferences(df).collect()}
    one = rows[1]
    assert one["prompt"] == "<|im_start|>user\nhi<|im_end|>\n" and one["usable"]
    (start, end), = one["chosen_spans"]
    assert one["chosen"][start:end] == "good<|im_end|>"
    assert one["rejected"].count("<|im_end|>") == 1
    assert rows[2]["n_prompt_turns"] == 1 and not rows[2]["usable"] and rows[3]["n_prompt_turns"] == 0


def test_quality_statistics_equal_a_plain_count(spark):
    rng = random.Random(2)
    texts = [None, "", "a", "a b c a b c a b", "x\n\nx\ny\n x", "#|a <b>"] + [" ".join(rng.choices("abcd", k=40)) for _ in range(20)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in quality_rules.text_statistics(df).collect():
        tokens = (texts[r["doc_id"]] or "").split()
        windows = [tuple(tokens[i : i + 3]) for i in range(len(tokens) - 2)]
        times = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
        assert (r["n_words"], r["n_repeat_words"]) == (len(tokens), len(covered))


def test_quality_rules_reject_what_stands_out(spark):
    rng = random.Random(4)
    rows = [(i, words(rng, 80), "en", "a") for i in range(60)] + [(99, words(rng, 80).replace(" ", "*** "), "en", "a"), (100, None, None, None)]
    kept = {r["doc_id"]: r["kept"] for r in quality_rules.apply_quality_rules(spark.createDataFrame(rows, DOCS)).collect()}
    assert not kept[99] and not kept[100] and all(kept[i] for i in range(60))


def test_languages_are_told_apart_on_new_texts(spark):
    rng = random.Random(5)
    rows = [(i, words(rng, 40, s), s, None) for i in range(60) for s in ("a", "ö")]
    models = language_id.train(spark.createDataFrame(rows, DOCS))
    new = [(1, words(rng, 5, "a"), None, None), (2, words(rng, 5, "ö"), None, None), (3, None, None, None), (4, "12 !", None, None)]
    found = {r["doc_id"]: r for r in language_id.identify(spark.createDataFrame(new, DOCS), models).collect()}
    assert [found[i]["lang_pred"] for i in (1, 2, 3, 4)] == ["a", "ö", "und", "und"]
    assert found[3]["rejected"] and 0 <= found[1]["score"] <= 1


def test_classifier_learns_and_scores_odd_texts(spark, odd_docs):
    rng = random.Random(6)
    texts = [words(rng, 50) + (" ###" * 20 if i % 2 else "") for i in range(200)]
    model = quality_classifier.fit(texts, np.array([1.0 - i % 2 for i in range(200)]))
    new = quality_classifier.text_features([words(rng, 50), words(rng, 50) + " ###" * 20])
    good, bad = model.probabilities(new)
    assert good > 0.7 > 0.3 > bad
    scored = quality_classifier.score(odd_docs, model).collect()
    assert len(scored) == 10 and all(0 <= r["score"] <= 1 for r in scored)


def test_sum_of_squares_identity():
    model = quality_classifier.fit(["a b c", "d e"], np.array([1.0, 0.0]), steps=20)
    x = quality_classifier.text_features(["a b d"])
    v = model.factors[x.index].astype(float) * x.value[:, None]
    pairs = sum(v[i] @ v[j] for i in range(len(v)) for j in range(i))
    linear = model.bias + float(model.weights[x.index] @ x.value)
    assert model.margins(x)[0][0] == pytest.approx(linear + pairs, abs=1e-4)


def test_packed_pieces_restore_every_document(spark, odd_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["It's a test, isn't it?!", "É Ü\x1cx 12ab <|endoftext|>", "naïve ΣΑΣ ﬁ", None, "a<|endoftext|>b <|ENDOFTEXT|>"]
    docs = odd_docs.unionByName(spark.createDataFrame([(20 + i, t, None, None) for i, t in enumerate(texts)], DOCS))
    pieces = packing.cut_documents(docs, path)
    rows = packing.pack(pieces.withColumn("copies", F.lit(1)).withColumn("_size", F.lit(2))).collect()
    plain = Tokenizer.from_file(path)
    given = {
        r["doc_id"]: np.array([*plain.encode(r["text"] or "", add_special_tokens=False).ids, 1], dtype="<u4").tobytes()
        for r in docs.collect()
    }
    by_sequence = defaultdict(list)
    for r in rows:
        assert bytes(r["ids"]) == given[r["doc_id"]][4 * r["start"] : 4 * (r["start"] + r["length"])]
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    assert sum(r["length"] for r in rows) == sum(len(given[r["doc_id"]]) // 4 for r in docs.collect())
    for places in by_sequence.values():
        places.sort()
        assert [p[0] for p in places] == [sum(x[1] for x in places[:i]) for i in range(len(places))]
        assert sum(x[1] for x in places) <= 2048


def test_patterns_hold_every_piece_with_little_padding():
    demand = np.random.default_rng(7).integers(0, 300, 64)
    patterns = packing.whole_patterns(demand)
    held = Counter()
    for p in patterns:
        assert sum(size * n for size, n in p.pieces.items()) <= 64
        held.update({size: n * p.copies for size, n in p.pieces.items()})
    assert [held[i + 1] for i in range(64)] == demand.tolist()
    # No packing uses fewer sequences than the linear program, solved to its end.
    columns, used = packing.fractional_patterns(demand, tolerance=1e-9, max_columns=20_000)
    assert (columns @ used >= demand - 1e-3).all()
    assert sum(p.copies for p in patterns) <= 1.01 * used.sum() + 2


def test_signatures_meet_as_often_as_texts_are_similar():
    rng = np.random.default_rng(11)
    met = []
    for _ in range(300):
        grams = rng.integers(0, 1 << 63, 120, dtype=np.uint64)
        one, two = ngram_join.tree_prefixes(grams[:110], 1), ngram_join.tree_prefixes(grams[10:], 1)
        met.append((one == two).mean())
    assert np.mean(met) == pytest.approx(100 / 120, abs=0.03) and np.std(met) < 0.2


def test_near_copies_equal_brute_force(spark):
    rng = random.Random(8)
    texts = []
    for _ in range(12):
        base = words(rng, 120).split()
        for _ in range(6):
            copy = list(base)
            for at in rng.sample(range(120), rng.choice([0, 1, 2, 3, 8])):
                copy[at] = "zz" + str(rng.random())
            texts.append(" ".join(copy))
    rows = [(i, t) for i, t in enumerate(texts)] + [(900, None), (901, ""), (902, "hi"), (903, "hi")]
    found = {r["doc_id"]: r for r in ngram_join.join_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    sets = {i: {tuple(t.split()[k : k + 5]) for k in range(116)} for i, t in enumerate(texts)}
    for i, own in sets.items():
        links = sum(1 for j, x in sets.items() if j != i and len(own & x) >= 0.8 * len(own | x))
        assert found[i]["n_links"] == links
    assert found[903]["class_id"] == 902 and found[901]["class_id"] == 901 and found[900]["n_links"] == 0


def test_removed_passages_equal_brute_force(spark):
    rng = random.Random(9)
    shared = words(rng, 60)
    texts = [words(rng, 30) + shared + words(rng, 20), words(rng, 10) + shared, "ab" * 200, words(rng, 99), None, "short", "é" * 150]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: bytes(r["kept"]) for r in suffix_dedup.remove_repeats(df).collect()}
    data = [(t or "").encode() for t in texts]
    times = Counter(b[p : p + 200] for b in data for p in range(len(b) - 199))
    for i, b in enumerate(data):
        gone = {p + k for p in range(len(b) - 199) if times[b[p : p + 200]] > 1 for k in range(200)}
        assert found[i] == bytes(x for p, x in enumerate(b) if p not in gone)


def test_a_passage_in_many_surroundings_is_not_compared_in_one_piece(spark, monkeypatch):
    rng = random.Random(9)
    passage, longer = words(rng, 25), words(rng, 45)
    texts = [f"{words(rng, 20)} {passage if i % 3 else longer} {words(rng, 20)}" for i in range(900)]
    limit, compare = 50_000, suffix_dedup.repeated_starts

    def bounded(contents, length):
        assert sum(map(len, contents)) <= 2 * limit
        return compare(contents, length)

    monkeypatch.setattr(suffix_dedup, "CHUNK_BYTES", limit)
    monkeypatch.setattr(suffix_dedup, "repeated_starts", bounded)
    times = Counter(x[i : i + 200] for x in texts for i in range(len(x) - 199))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in suffix_dedup.remove_repeats(df).collect():
        text = texts[r["doc_id"]]
        gone = {at for i in range(len(text) - 199) if times[text[i : i + 200]] > 1 for at in range(i, i + 200)}
        assert r["kept"].decode() == "".join(c for at, c in enumerate(text) if at not in gone)


def test_long_texts_are_searched_in_parts(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "PART_BYTES", 150)
    rng = random.Random(12)
    shared = words(rng, 60)
    texts = [words(rng, 200) + shared + words(rng, 90), shared, shared + "x", None]
    df = spark.createDataFrame([(t, 1, "a", "b") for t in texts], "text string, found int, text_key string, row string")
    rows = suffix_dedup.remove_repeats(df).collect()
    assert sorted(r["n_removed"] for r in rows) == [0, len(shared), len(shared), len(shared)]
    assert {(r["found"], r["text_key"], r["row"]) for r in rows} == {(1, "a", "b")}


def test_only_near_copies_go_whatever_their_ids(spark):
    rng = random.Random(10)
    copied, other, third = (words(rng, 60) for _ in range(3))
    rows = [(1, copied), (2, copied), (2, other), (3, third), (3, words(rng, 60)), (None, third), (None, copied), (None, words(rng, 60))]
    docs = spark.createDataFrame([(i, x, "en", "a", len(x)) for i, x in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "")
    assert {(r["doc_id"], r["text"]) for r in kept.collect()} == {rows[at] for at in (0, 2, 3, 4, 7)} and kept.count() == 5


def test_empty_tables_give_empty_results(spark, odd_docs):
    none = odd_docs.limit(0)
    assert ngram_join.join_near_copies(none).count() == 0
    assert suffix_dedup.remove_repeats(none).count() == 0
    assert quality_rules.apply_quality_rules(none).count() == 0
    assert line_dedup.drop_repeated_lines(none, host="source").count() == 0
    assert language_id.identify(none, language_id.train(none)).count() == 0


def test_crc_of_pieces_is_that_of_their_ids(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    row = packing.cut_documents(spark.createDataFrame([(1, "a test")], "doc_id long, text string"), path).withColumn("c", F.crc32("ids")).first()
    assert row["c"] == zlib.crc32(bytes(row["ids"]))
