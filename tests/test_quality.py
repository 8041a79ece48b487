"""Data-quality queries against brute-force versions."""

import datetime as dt
import os

from pyspark.sql import functions as F

from roadpulse.plans import counts, quality
from roadpulse.plans.counts import build_valid_current
from roadpulse.sources.schemas import SCHEMAS
from roadpulse.sources.tables import load


def test_coverage_gaps_brute_force(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rows = load(spark, folder, "monthly_traffic").where("coverage > 50 AND mdt IS NOT NULL").collect()
    per_point = {}
    for r in rows:
        per_point.setdefault(r.trp_id, set()).add(r.year * 12 + r.month - 1)
    want = []
    for trp, idx in per_point.items():
        ordered = sorted(idx)
        for a, b in zip(ordered, ordered[1:]):
            if b - a > 1:
                want.append((trp, dt.date((a + 1) // 12, (a + 1) % 12 + 1, 1), dt.date((b - 1) // 12, (b - 1) % 12 + 1, 1), b - a - 1))
    got = [tuple(r) for r in quality.point_coverage_gaps(spark, folder).collect()]
    assert sorted(got) == sorted(want)


def test_detector_history_brute_force(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    valid = build_valid_current(load(spark, folder, "hourly_counts")).collect()
    det = {}
    for r in valid:
        key = (r.trp_id, r.lane, r.sensor_id)
        lo, hi, n = det.get(key, (r.hour_start, r.hour_start, 0))
        det[key] = (min(lo, r.hour_start), max(hi, r.hour_start), n + 1)
    lanes = {}
    for (trp, lane, sensor), (lo, hi, n) in det.items():
        lanes.setdefault((trp, lane), []).append((lo, sensor, hi, n))
    want = []
    for (trp, lane), items in lanes.items():
        prev_end = None
        for lo, sensor, hi, n in sorted(items):
            overlaps = None if prev_end is None else lo <= prev_end
            gap = None
            if prev_end is not None and lo > prev_end:
                gap = int((lo - prev_end).total_seconds() // 3600) - 1
            want.append((trp, lane, sensor, lo, hi, n, overlaps, gap))
            prev_end = hi if prev_end is None else max(prev_end, hi)
    got = [tuple(r) for r in quality.detector_lane_history(spark, folder).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_detector_history_one_row_per_detector(spark, data_root):
    folder = os.path.join(data_root, "odd")
    df = quality.detector_lane_history(spark, folder)
    assert df.groupBy("trp_id", "lane", "sensor_id").count().where(F.col("count") > 1).count() == 0


def test_lane_volume_balance_brute_force(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    valid = build_valid_current(load(spark, folder, "hourly_counts")).collect()
    lanes = {}
    for r in valid:
        key = (r.trp_id, r.lane, r.hour_start.year, r.hour_start.month)
        lanes[key] = lanes.get(key, 0) + r.volume
    points = {}
    for (trp, lane, y, m), v in lanes.items():
        points[(trp, y, m)] = points.get((trp, y, m), 0) + v
    share = {k: (v / points[(k[0], k[2], k[3])] if points[(k[0], k[2], k[3])] > 0 else None) for k, v in lanes.items()}
    got = {(r.trp_id, r.lane, r.year, r.month): r for r in quality.lane_volume_balance(spark, folder).collect()}
    assert set(got) == set(lanes)
    for (trp, lane, y, m), r in got.items():
        assert r.lane_volume == lanes[(trp, lane, y, m)]
        assert r.point_volume == points[(trp, y, m)]
        want = share[(trp, lane, y, m)]
        assert (r.share is None and want is None) or abs(r.share - want) < 1e-12
        py, pm = (y, m - 1) if m > 1 else (y - 1, 12)
        prev = share.get((trp, lane, py, pm))
        if prev is None or want is None:
            assert r.share_change is None
        else:
            assert abs(r.share_change - (want - prev)) < 1e-12


def test_three_ids_of_one_site_give_three_pairs(spark):
    months = [(2020 + m // 12, m % 12 + 1) for m in range(14)]
    own = {k: [(k, y, m, float(y + m), 10.0) for y, m in months] for k in "abc"}
    own["b"] += [("b", 2023, 1, 5.0, None)]  # a month that only one id publishes
    own["d"] = [("d", y, m, float(y + m) + (m == 3), 10.0) for y, m in months]  # differs in one month
    own["e"] = [("e", y, m, float(y + m), 10.0) for y, m in months][:11]  # too few months
    own["f"] = [("f", y, m, float(y + m), 10.0) for y, m in months]  # on another link
    own["g"] = [("g", y, m, float(y + m), 10.0) for y, m in months]  # without a link
    monthly = spark.createDataFrame([r for rows in own.values() for r in rows] + own["a"][:3], "trp_id string, year int, month int, mdt double, coverage double")
    known = spark.createDataFrame([(k, {"f": 2, "g": None}.get(k, 1)) for k in own], "trp_id string, road_network_link long")
    links = spark.createDataFrame([(1, 5, "R", 1.0, 1)], "link_id long, road_id long, road_name string, road_length_m double, source_order long")
    pairs = quality.build_double_sites(known, monthly, links).collect()
    assert sorted(map(tuple, pairs)) == [(a, b, 1, 14, 5) for a, b in ("ab", "ac", "bc")]


def test_revisions_settle_once_the_wait_is_long_enough(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    daily = counts.daily_counts_from_hourly(spark, folder).agg(F.sum("volume")).first()[0]
    rows = counts.monthly_volume_revisions(spark, folder).collect()
    assert sum(r["final_volume"] for r in rows) == daily and any(r["late_hours"] for r in rows)
    settled = counts.monthly_volume_revisions(spark, folder, wait_days=4000).collect()
    assert all(r["first_volume"] == r["final_volume"] and r["late_hours"] == 0 for r in settled)


def test_revisions_count_late_and_corrected_hours(spark):
    day = dt.datetime
    hourly = spark.createDataFrame(
        [
            ("p", 1, 1, day(2022, 1, 5, 1), 10, None, day(2022, 1, 5, 2)),
            ("p", 1, 1, day(2022, 1, 5, 1), 12, None, day(2022, 3, 1)),  # corrected after publication
            ("p", 1, 1, day(2022, 1, 5, 2), 7, None, day(2022, 2, 8)),  # at the very end of the wait: late
            ("p", 1, 1, day(2022, 1, 5, 3), 5, None, day(2022, 2, 7, 23)),  # just in time
            ("p", 1, 1, day(2022, 1, 5, 4), 9, None, day(2022, 1, 5, 5)),
            ("p", 1, 1, day(2022, 1, 5, 4), -1, None, day(2022, 3, 1)),  # found invalid later
            ("p", 1, 1, day(2022, 2, 5, 4), -1, None, day(2022, 2, 6)),  # never valid
        ],
        SCHEMAS["hourly_counts"],
    )
    (row,) = counts.build_volume_revisions(hourly).collect()
    assert tuple(row)[:6] == ("p", 2022, 1, 24, 24, 1)
