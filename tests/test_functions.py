"""Column expressions on small rows, including odd ones."""

from pyspark.sql import functions as F

from roadpulse.functions.columns import (
    days_in_month,
    index_period,
    month_anchor,
    month_short,
    point_label,
    road_category_and_number,
    strict_mean,
    strip_all,
    title_case,
    volume_index,
)


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_title_case(spark):
    got = one_col(spark, ["ØVRE BRU (FV27)", "NORD-FRON", "  SPACED  OUT ", "ÆRØ 2B", "", None, "o'BRIEN"], title_case)
    assert got == ["Øvre Bru (Fv27)", "Nord-Fron", "  Spaced  Out ", "Ærø 2b", "", None, "O'Brien"]


def test_road_number_grammar(spark):
    refs = ["EV10 S1D1 m5", "FV27", "RV7", "KV1234 S1", "ev10", "EV10X", "FV", "EV10\nX", None, "EV 10", "FV27 "]
    got = one_col(spark, refs, road_category_and_number)
    assert got == ["E10", "Fv27", "Rv7", None, None, None, None, None, None, None, "Fv27"]


def test_strip_and_label(spark):
    df = spark.createDataFrame([("E10 Nord (Fv27) Fv82 X", "E10"), (None, None)], "name string, road string")
    rows = df.select(
        strip_all("name", ["E10 ", " (Fv27)", "Fv82 "]).alias("n"),
        point_label("road", strip_all("name", ["E10 "])).alias("label"),
    ).collect()
    assert rows[0]["n"] == "Nord X"
    assert rows[1]["n"] is None and rows[1]["label"] == "NA NA"


def test_calendar_helpers(spark):
    df = spark.createDataFrame([(2024, 2), (2023, 2), (2022, 12), (2022, None)], "year int, month int")
    rows = df.select(
        days_in_month("year", "month").alias("d"),
        month_anchor("month").cast("string").alias("a"),
        month_short("month").alias("s"),
        index_period("year").alias("p"),
    ).collect()
    assert [r.d for r in rows] == [29, 28, 31, None]
    assert [r.a for r in rows] == ["2000-02-01", "2000-02-01", "2000-12-01", None]
    assert [r.s for r in rows] == ["feb", "feb", "des", None]
    assert rows[0].p == "2023 - 2024"


def test_volume_index_and_strict_mean(spark):
    # Made-up volumes: one-sided NULLs count on their own side; a zero base gives NULL.
    df = spark.createDataFrame(
        [("a", 1000, 1100, 1.0), ("a", None, 300, 2.0), ("b", 0, 10, None), ("b", None, None, 3.0)],
        "g string, base_volume bigint, calculation_volume bigint, m double",
    )
    got = {r.g: (r.i, r.mean) for r in df.groupBy("g").agg(volume_index().alias("i"), strict_mean("m").alias("mean")).collect()}
    assert abs(got["a"][0] - 40.0) < 1e-9 and got["a"][1] == 1.5
    assert got["b"] == (None, None)


def test_half_to_even(spark):
    got = one_col(spark, [2.5, 3.5, -2.5, 0.25], lambda c: F.bround(c, 0), "double")
    assert got == [2.0, 4.0, -2.0, 0.0]


def _title_case_reference(text):
    out, prev_word = [], False
    for ch in text:
        word = ch.isalpha() or ch.isdigit()
        out.append(ch.lower() if prev_word and word else ch.upper() if word else ch)
        if not word:
            out[-1] = ch
        prev_word = word
    return "".join(out)


def test_title_case_matches_rule_on_random_text(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    alphabet = st.sampled_from(list("abcæøåABCÆØÅéÉ0189 -()'./"))
    samples = []

    @settings(max_examples=300, deadline=None, derandomize=True)
    @given(st.text(alphabet, max_size=24))
    def collect(text):
        samples.append(text)

    collect()
    got = one_col(spark, samples, title_case)
    assert got == [_title_case_reference(t) for t in samples]


def test_ordered_distinct_list_first_seen(spark):
    from roadpulse.operators.relational import ordered_distinct_list

    df = spark.createDataFrame(
        [(1, "Nordland", 3), (1, "Innlandet", 2), (1, "Nordland", 1), (2, None, 5), (2, "Viken", 6)],
        "g int, v string, o int",
    )
    got = {r.g: r._list for r in ordered_distinct_list(df, "g", F.coalesce(F.col("v"), F.lit("NA")), "o").collect()}
    assert got == {1: "Nordland, Innlandet", 2: "NA, Viken"}


def test_road_names_norwegian_order_with_case_ties(spark):
    from roadpulse.plans.catalog import build_road_names

    # Made-up road names: two differ only by case, three start with æ, ø and å.
    roads = spark.createDataFrame(
        [(2, "alfa", b""), (1, "Alfa", b""), (3, "Østvegen", b""), (4, "Zulu", b""), (5, "Åre", b""), (6, "Ærø", b"")],
        "road_id bigint, road_name string, geometry binary",
    )
    got = [(r.name_rank, r.road_id) for r in build_road_names(roads).orderBy("name_rank").collect()]
    assert got == [(1, 1), (2, 2), (3, 4), (4, 6), (5, 3), (6, 5)]
