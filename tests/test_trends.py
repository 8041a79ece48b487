"""Yearly levels, level shifts, lengths as weights, stored quantiles and time lags. All series are made up for the tests."""

import datetime as dt
import itertools
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadpulse.plans import counts, hours, series, trends
from roadpulse.sources.tables import load

FACTS = "trp_id string, year int, month int, mdt double, coverage double"


def test_segments_are_the_cheapest_of_all_cuts():
    rng = np.random.default_rng(3)
    for case in range(60):
        n = int(rng.integers(3, 13))
        values = rng.integers(0, 3, n).astype(float) if case % 2 else rng.normal(0, 1, n)
        ways = []
        for cuts in itertools.chain.from_iterable(itertools.combinations(range(1, n), k) for k in range(n)):
            parts = np.split(values, cuts)
            if min(map(len, parts)) >= 3:
                cost = sum(((p - p.mean()) ** 2).sum() for p in parts) + 0.5 * len(cuts)
                ways.append((round(cost, 9), len(cuts), cuts))
        want = np.searchsorted(min(ways)[2], np.arange(n), side="right") + 1
        assert trends.segment_numbers(values, 3, 0.5).tolist() == want.tolist()


def monthly_rows(point, levels, scale=1.0):
    months = [(2017 + i // 12, i % 12 + 1) for i in range(len(levels))]
    season = [1 + 0.5 * math.sin(m) for m in range(12)]
    return [(point, y, m, scale * level * season[m - 1], 90.0) for (y, m), level in zip(months, levels) if level]


def test_planted_shifts_are_found_and_steady_series_have_none(spark):
    step = [100.0] * 36 + [200.0] * 36
    gaps = [level if i % 7 else None for i, level in enumerate(step)]
    rows = [
        *monthly_rows("step", step), *monthly_rows("scaled", step, 50.0), *monthly_rows("gaps", gaps),
        *monthly_rows("steady", [70.0] * 60), *monthly_rows("short", [10.0] * 11), ("zero", 2020, 1, 0.0, 90.0),
    ]
    found = trends.build_level_shifts(spark.createDataFrame(rows, FACTS)).orderBy("trp_id", "segment").collect()
    by_point = {k: list(g) for k, g in itertools.groupby(found, lambda r: r["trp_id"])}
    assert {k: len(v) for k, v in by_point.items()} == {"step": 2, "scaled": 2, "gaps": 2, "steady": 1}
    for name in ("step", "scaled"):
        first, second = by_point[name]
        assert (first["last_month"], second["first_month"]) == (dt.date(2019, 12, 1), dt.date(2020, 1, 1))
        assert first["shift_pct"] is None and second["shift_pct"] == pytest.approx(100)
        assert (first["n_months"], second["n_months"]) == (36, 36)
    assert by_point["scaled"][0]["mean_mdt"] == pytest.approx(50 * by_point["step"][0]["mean_mdt"])


def test_an_incomplete_year_follows_the_season_of_complete_ones(spark):
    rows = [*monthly_rows("full", [100.0] * 12), *monthly_rows("part", [None] * 5 + [30.0] * 3), *monthly_rows("lone", [5.0] * 4)]
    facts = spark.createDataFrame(rows, FACTS)
    found = {r["trp_id"]: r for r in trends.build_annual_estimates(facts, facts.where("trp_id <> 'lone'").select("trp_id").distinct()).collect()}
    assert found["part"]["aadt"] == pytest.approx(0.3 * found["full"]["aadt"])
    assert (found["part"]["estimated"], found["full"]["estimated"], found["part"]["n_months"]) == (True, False, 3)
    assert found["lone"]["aadt"] is None and found["lone"]["estimated"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_vehicle_km_index_equals_a_fit_point_by_point(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    on_roads = series._on_roads(trends.Tables(spark, folder)).where("road_length_m > 0").select("trp_id", "road_id", "road_length_m", "county_geono").toPandas()
    on_roads["stretch"] = on_roads["road_length_m"] / on_roads.groupby("road_id")["trp_id"].transform("count")
    on_roads["county"] = on_roads["county_geono"].fillna(-1)
    for key in ("road_id", "county"):
        on_roads[f"{key}_length"] = on_roads.groupby(key)["stretch"].transform("sum")
    index = load(spark, folder, "point_index").where("day_type = 'ALL' AND period = 'month' AND month IN (6, 7, 8)").toPandas()
    got = {r["year"]: r for r in trends.vehicle_km_index(spark, folder).collect()}
    seen = set()
    for year in (2019, 2020, 2021, 2022):
        rows = index[index["year"] == year]
        good = rows.groupby("trp_id").filter(
            lambda g: len(g) == 3 and g["base_volume"].notna().all() and g["calculation_volume"].notna().all() and (g["base_volume"] != 0).all()
        )
        points = on_roads.merge(good.groupby("trp_id")[["base_volume", "calculation_volume"]].sum().reset_index(), on="trp_id")
        if points.empty:
            continue
        seen.add(year)
        points["w"] = points["stretch"]
        for _ in range(100):
            for key in ("road_id", "county"):
                points["w"] *= points[f"{key}_length"] / points.groupby(key)["w"].transform("sum")
        row, base, calculation = got[year], points["base_volume"], points["calculation_volume"]
        off = (points.groupby("road_id")["w"].transform("sum") / points["road_id_length"] - 1).abs().max()
        assert row["n_points"] == len(points) and row["lengths_met"] == (off <= 0.01)
        assert row["vehicle_km_change"] == pytest.approx(100 * ((points["w"] * calculation).sum() / (points["w"] * base).sum() - 1))
        assert row["unweighted_change"] == pytest.approx(100 * (calculation.sum() / base.sum() - 1))
    assert set(got) == seen


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stored_quantiles_stay_within_one_percent_of_ranks(spark, data_root, out_root, scale):
    folder = os.path.join(data_root, scale)
    rows = hours.hourly_volume_quantile_store(spark, folder, out_root).collect()
    points = counts.point_hours_of(load(spark, folder, "hourly_counts")).select(
        "trp_id", F.year("hour_start").alias("year"), F.month("hour_start").alias("month"), "volume"
    ).toPandas()
    volumes = {(*k, "year"): np.sort(g.to_numpy()) for k, g in points.groupby(["trp_id", "year"])["volume"]}
    volumes |= {(*k, "summer"): np.sort(g.to_numpy()) for k, g in points[points["month"].between(6, 8)].groupby(["trp_id", "year"])["volume"]}
    assert {(r["trp_id"], r["year"], r["period"]) for r in rows} == set(volumes) and len(rows) == len(volumes)
    for r in rows:
        own = volumes[r["trp_id"], r["year"], r["period"]]
        n = len(own)
        assert r["n_hours"] == n and own[0] <= r["p50"] <= r["p95"] <= r["p99"] <= own[-1]
        for q in (50, 95, 99):
            smaller, not_larger = np.searchsorted(own, r[f"p{q}"], "left"), np.searchsorted(own, r[f"p{q}"], "right")
            assert smaller <= (q / 100 + 0.01) * n + 1 and not_larger >= (q / 100 - 0.01) * n - 1


def test_a_planted_lag_is_found(spark):
    start = dt.datetime(2022, 5, 1)
    wave = np.random.default_rng(5).integers(0, 500, 400)

    def rows(point, shift, n=400):
        return [(point, start + dt.timedelta(hours=i + shift), int(wave[i])) for i in range(n) if i % 11]

    flat = [("flat", start + dt.timedelta(hours=i), 7) for i in range(400)]
    point_hours = spark.createDataFrame([*rows("a", 0), *rows("b", 3), *rows("c", 1), *rows("d", 1, 100), *flat], "trp_id string, hour_start timestamp_ntz, volume long")
    names = ["a", "b", "c", "d", "flat"]
    points = spark.createDataFrame(
        [(name, f"EV6 S{9 + i}D1 m5", i) for i, name in enumerate(names)] + [("a", "EV6 S99D1 m5", 9), ("x", "EV6", 10), ("y", None, 11), ("z", "RV6 S1D1 m1", 12)],
        "trp_id string, road_reference string, source_order int",
    )
    found = {r["trp_id"]: tuple(r)[2:5] for r in hours.build_neighbour_lag(hours.build_next_points(points), point_hours).collect()}
    assert found["a"] == ("b", 3, pytest.approx(1.0)) and found["b"] == ("c", -2, pytest.approx(1.0))
    assert found["c"] == ("d", None, None) and found["d"] == ("flat", None, None) and set(found) == {"a", "b", "c", "d"}
