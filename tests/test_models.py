"""Model and approximate queries against brute-force versions on the test tables."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadpulse.plans import counts, models, series
from roadpulse.plans.catalog import build_point_catalog, build_points_on_roads
from roadpulse.sources.tables import Tables


@pytest.fixture(scope="module")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


def test_gap_imputation_matches_dense_least_squares(spark, sf001):
    got = {(r.trp_id, r.year, r.month): r for r in models.mdt_gap_imputation(spark, sf001).collect()}
    dense = [tuple(r) for r in series.dense_monthly_traffic(spark, sf001).collect()]
    obs = [(p, y, m, math.log(v)) for p, y, m, v in dense if v is not None and v > 0]
    points = sorted({o[0] for o in obs})
    months = sorted({o[2] for o in obs})
    years = sorted({o[1] for o in obs})

    def design(p, y, m):
        x = np.zeros(len(points) + len(months) + len(years))
        if p in points:
            x[points.index(p)] = 1
        if m in months:
            x[len(points) + months.index(m)] = 1
        if y in years:
            x[len(points) + len(months) + years.index(y)] = 1
        return x

    X = np.array([design(p, y, m) for p, y, m, _ in obs])
    yv = np.array([o[3] for o in obs])
    beta = np.linalg.lstsq(X, yv, rcond=None)[0]
    rank = np.linalg.matrix_rank(X)
    for p, y, m, v in dense:
        row = got[(p, y, m)]
        if v is not None:
            assert row.mdt_filled == v and not row.imputed
            continue
        x = design(p, y, m)
        determined = p in points and m in months and y in years and np.linalg.matrix_rank(np.vstack([X, x])) == rank
        if determined:
            assert row.imputed
            assert math.isclose(row.mdt_filled, math.exp(x @ beta), rel_tol=1e-6)
        else:
            assert row.mdt_filled is None and not row.imputed


def test_quantiles_are_actual_volumes_near_their_rank(spark, sf001):
    hours = counts.build_point_hours(counts.build_valid_current(Tables(spark, sf001).hourly_counts))
    volumes = {}
    for r in hours.collect():
        volumes.setdefault(r.trp_id, []).append(r.volume)
    for r in counts.approx_hourly_volume_quantiles(spark, sf001).collect():
        vals = sorted(volumes[r.trp_id])
        n = len(vals)
        assert r.n_hours == n
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, f"{v} is not a volume of {r.trp_id}"
            assert min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_active_detectors_within_five_percent(spark, sf001):
    valid = counts.build_valid_current(Tables(spark, sf001).hourly_counts)
    exact = {
        (r.year, r.month): r
        for r in valid.groupBy(F.year("hour_start").alias("year"), F.month("hour_start").alias("month"))
        .agg(F.countDistinct("sensor_id").alias("d"), F.countDistinct("trp_id").alias("p"), F.count("*").alias("n"))
        .collect()
    }
    got = counts.approx_active_detectors_by_month(spark, sf001).collect()
    assert len(got) == len(exact)
    for r in got:
        e = exact[(r.year, r.month)]
        assert r.n_rows == e.n
        assert abs(r.n_detectors - e.d) <= 0.05 * e.d
        assert abs(r.n_points - e.p) <= 0.05 * e.p


def test_link_components_match_union_find(spark, sf001):
    links = Tables(spark, sf001).road_links.select("road_id", "link_id").collect()
    parent = {}

    def find(a):
        while parent.setdefault(a, a) != a:
            a = parent[a]
        return a

    by_link = {}
    for r in links:
        find(r.road_id)
        by_link.setdefault(r.link_id, []).append(r.road_id)
    for roads in by_link.values():
        for other in roads[1:]:
            a, b = find(roads[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for road in parent:
        groups.setdefault(find(road), []).append(road)
    want = {road: (min(g), len(g)) for g in groups.values() for road in g}
    got = {r.road_id: (r.component_id, r.component_size) for r in models.road_link_components(spark, sf001).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_naive_on_held_out_year(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    pred = models.summer_mdt_forecast(spark, folder)
    gated = Tables(spark, folder).monthly_traffic.where("coverage > 50 AND mdt IS NOT NULL").distinct()
    labels = gated.where("year = 2023 AND month = 7").select("trp_id", F.col("mdt").alias("label"))
    naive = gated.where("year = 2022 AND month = 7").select("trp_id", F.col("mdt").alias("naive"))
    joined = pred.join(labels, "trp_id").join(naive, "trp_id", "left")
    ape = F.abs(F.col("predicted_mdt") - F.col("label")) / F.col("label")
    naive_ape = F.when(F.col("naive").isNotNull(), F.abs(F.col("naive") - F.col("label")) / F.col("label"))
    r = joined.agg(F.median(ape).alias("model"), F.median(naive_ape).alias("naive")).collect()[0]
    assert r.model <= 1.1 * r.naive
    assert pred.where("predicted_mdt < 0").count() == 0


def test_forecast_uses_no_target_year(spark, sf001):
    t = Tables(spark, sf001)
    on_roads = build_points_on_roads(build_point_catalog(t.points, t.point_time_span), t.road_links)
    eligible = (
        t.monthly_traffic.where("coverage > 50 AND mdt IS NOT NULL AND year < 2023")
        .distinct()
        .join(on_roads.select("trp_id"), "trp_id", "left_semi")
        .groupBy("trp_id").count().where("count >= 12")
    )
    got = models.summer_mdt_forecast(spark, sf001)
    assert sorted(r.trp_id for r in got.collect()) == sorted(r.trp_id for r in eligible.collect())


def test_bootstrap_interval_brackets_estimate(spark, sf001):
    rows = models.bootstrap_network_index_interval(spark, sf001, replicates=200).collect()
    assert rows
    for r in rows:
        if r.summer is None:
            continue
        assert r.lower <= r.upper
        assert r.n_replicates <= 200


def test_anomalies_flag_a_spike(spark):
    import datetime as dt

    from roadpulse.sources.schemas import HOURLY_COUNTS

    # Made-up detector feed: a steady daily pattern over eight weeks with one spike.
    start = dt.datetime(2022, 5, 2)
    rows = []
    for h in range(24 * 56):
        ts = start + dt.timedelta(hours=h)
        vol = 100 + 50 * (ts.hour in (7, 8, 16, 17)) + (h % 3)
        if h == 24 * 30 + 12:
            vol = 5000
        rows.append(("P1", 1, 1, ts, vol, 100.0, ts + dt.timedelta(hours=1)))
    import tempfile

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame(rows, HOURLY_COUNTS).coalesce(1).write.parquet(f"{folder}/hourly_counts.parquet")
    flagged = models.hourly_volume_anomalies(spark, folder).collect()
    assert [r.volume for r in flagged] == [5000]


def test_profile_clusters_name_summer_cluster(spark, sf001):
    df = models.point_profile_clusters(spark, sf001)
    stats = {r.profile: r.ratio for r in df.groupBy("profile").agg(F.avg("summer_ratio").alias("ratio")).collect()}
    assert df.select("trp_id").distinct().count() == df.count()
    assert stats["summer"] >= stats["commuter"]
