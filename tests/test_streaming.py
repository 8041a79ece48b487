"""Continuous jobs on a small feed the test writes, stopped and restarted."""

import datetime as dt
import re
import tempfile
import time

import pytest
from pyspark.errors import StreamingQueryException

from roadpulse.plans.counts import build_daily_counts
from roadpulse.plans import refresh
from roadpulse.plans.refresh import DailyCountsTable
from roadpulse.sources.schemas import HOURLY_COUNTS
from roadpulse.streaming import feed
from tests.comparison import same_rows

T0 = dt.datetime(2022, 7, 1)


def _feed_rows():
    # Made-up deliveries: two points, repeats, a later correction, invalid volumes and a late row.
    rows = []
    for h in range(48):
        ts = T0 + dt.timedelta(hours=h)
        rows.append(("P1", 11, 1, ts, 100 + h, 100.0, ts + dt.timedelta(hours=1)))
        rows.append(("P2", 21, 1, ts, 50, None, ts + dt.timedelta(hours=2)))
    rows.append(rows[0])  # identical repeat
    rows.append(("P1", 11, 1, T0, 999, 100.0, T0 + dt.timedelta(days=3)))  # correction
    rows.append(("P2", 21, 1, T0 + dt.timedelta(hours=5), None, 100.0, T0 + dt.timedelta(days=1)))  # no volume
    rows.append(("P2", 21, 1, T0 + dt.timedelta(hours=6), 65535, 100.0, T0 + dt.timedelta(days=1)))  # overflow
    rows.append(("P1", 11, 1, T0 + dt.timedelta(hours=7), 5, 100.0, T0 + dt.timedelta(days=20)))  # too late
    return sorted(rows, key=lambda r: r[6])


def _stage(spark, rows, landing, n_files=4):
    size = -(-len(rows) // n_files)
    for i in range(n_files):
        chunk = rows[i * size:(i + 1) * size]
        spark.createDataFrame(chunk, HOURLY_COUNTS).coalesce(1).write.parquet(f"{landing}/delivery={i:03d}")
        time.sleep(0.05)


def _run_twice(spark, landing, start):
    checkpoint = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/cp"
    query = start(feed.read_feed(spark, landing), checkpoint, False)
    deadline = time.time() + 120
    while time.time() < deadline and len(query.recentProgress) < 1 and query.isActive:
        time.sleep(0.1)
    query.stop()
    start(feed.read_feed(spark, landing), checkpoint, True).awaitTermination()


def test_daily_counts_stream_survives_restart(spark):
    rows = _feed_rows()
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/landing"
    _stage(spark, rows, landing)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/daily"
    _run_twice(spark, landing, lambda s, cp, now: feed.start_daily_counts(s, root, cp, available_now=now))
    want = build_daily_counts(spark.createDataFrame(rows, HOURLY_COUNTS))
    got = DailyCountsTable(spark, root).read()
    assert same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()]) is None


@pytest.mark.parametrize("stopped_write", [3, 4, 5])
def test_a_batch_stopped_between_its_writes_loses_nothing(spark, monkeypatch, stopped_write):
    rows = _feed_rows()
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _stage(spark, rows, f"{base}/landing")

    def run():
        stream = feed.read_feed(spark, f"{base}/landing")
        feed.start_daily_counts(stream, f"{base}/daily", f"{base}/cp", available_now=True).awaitTermination()

    write, calls = refresh.append, []

    def fail_once(rows, path):
        calls.append(1)
        if len(calls) == stopped_write:
            raise RuntimeError("stopped between two writes")
        write(rows, path)

    monkeypatch.setattr(refresh, "append", fail_once)
    with pytest.raises(StreamingQueryException):
        run()
    before = feed.read_daily(spark, f"{base}/daily").count()
    run()
    want = build_daily_counts(spark.createDataFrame(rows, HOURLY_COUNTS))
    got = feed.read_daily(spark, f"{base}/daily")
    assert before > 0
    assert same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()]) is None


def test_a_batch_writes_only_the_point_days_it_touches(spark):
    # Made-up deliveries: one hour of two points in each of three months, then another one in the second.
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/daily"
    table = DailyCountsTable(spark, path, with_monthly=True)
    hours = [dt.datetime(2022, month, 5) for month in (1, 2, 3)]
    rows = [(f"P{i}", i, 1, h, 10, 100.0, h) for h in hours for i in (1, 2)]
    table.merge(spark.createDataFrame(rows, HOURLY_COUNTS), 0)
    later = dt.datetime(2022, 2, 6)
    for _ in range(2):  # a repeated batch changes nothing
        table.merge(spark.createDataFrame([("P1", 1, 1, later, 10, 100.0, later)], HOURLY_COUNTS), 1)
        assert table.read().count() == 7
        assert {(r.trp_id, r.month): r.coverage for r in table.read_monthly().collect()}["P1", 2] == pytest.approx(200 / 28)
    stored = refresh.read_stored(spark, f"{path}/daily", refresh.DAILY_ROWS).where("batch = 1")
    assert {(r.trp_id, r.date) for r in stored.collect()} == {("P1", later.date())}


def test_totals_shuffle_deliveries_once(spark, capsys):
    # Made-up delivery. The other shuffles carry point-days, of which there are far fewer.
    hour = dt.datetime(2022, 2, 6)
    refresh.build_point_days(spark.createDataFrame([("P1", 1, 1, hour, 10, 100.0, hour)], HOURLY_COUNTS)).explain()
    shuffles = [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning(" in line]
    assert shuffles and not any("hour_start" in line or "sensor_id" in line for line in shuffles)


def test_totals_read_deliveries_once(spark, capsys):
    hour = dt.datetime(2022, 2, 6)  # a made-up delivery
    refresh.build_point_days(spark.createDataFrame([("P1", 1, 1, hour, 10, 100.0, hour)], HOURLY_COUNTS)).explain()
    assert sum("Scan" in line for line in capsys.readouterr().out.splitlines()) == 1


def test_totals_keep_no_row_for_each_hour_of_a_point(spark, capsys):
    hour = dt.datetime(2022, 2, 6)  # a made-up delivery
    refresh.build_point_days(spark.createDataFrame([("P1", 1, 1, hour, 10, 100.0, hour)], HOURLY_COUNTS)).explain()
    keys = re.findall(r"Aggregate\(keys?=\[(.*?)\]", capsys.readouterr().out)
    assert keys and not any("trp_id" in key and "hour_start" in key for key in keys)


def test_totals_count_every_start_of_an_hour_once(spark):
    # Made-up deliveries: two detectors share an hour, others start within it, one is the day's last hour.
    starts = ["00:00:00", "00:30:00", "00:30:01", "00:30:01.500000", "23:00:00"]
    hours = [dt.datetime.fromisoformat(f"2022-02-06 {start}") for start in starts]
    rows = [("P1", sensor, 1, hour, 10, 100.0, hour) for sensor, hour in [(2, hours[0]), *((1, h) for h in hours)]]
    feed_rows = spark.createDataFrame(rows, HOURLY_COUNTS)
    got = refresh.build_point_days(feed_rows)
    assert [tuple(r) for r in got.collect()] == [("P1", dt.date(2022, 2, 6), 60, 5)]
    assert got.schema.simpleString() == build_daily_counts(feed_rows).schema.simpleString()


def test_deliveries_are_stored_by_the_tasks_that_read_them(spark):
    # Made-up deliveries of one month, read by three tasks: gathering them would move the whole feed once more.
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/daily"
    hours = [dt.datetime(2022, 2, day) for day in range(1, 10)]
    rows = spark.sparkContext.parallelize([("P1", 1, 1, h, 10, 100.0, h) for h in hours], 3)
    DailyCountsTable(spark, path).merge(spark.createDataFrame(rows, HOURLY_COUNTS), 0)
    assert len(spark.read.parquet(f"{path}/deliveries").inputFiles()) == 3
    assert len(spark.read.parquet(f"{path}/daily").inputFiles()) == 1


def test_an_hour_that_moves_to_another_point_leaves_the_first(spark):
    # Made-up deliveries: a correction names another point for the same detector-hour.
    hour = dt.datetime(2022, 2, 6)
    table = DailyCountsTable(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/daily")
    table.merge(spark.createDataFrame([("P1", 1, 1, hour, 10, 100.0, hour)], HOURLY_COUNTS), 0)
    table.merge(spark.createDataFrame([("P2", 1, 1, hour, 11, 100.0, hour + dt.timedelta(1))], HOURLY_COUNTS), 1)
    assert [(r.trp_id, r.volume) for r in table.read().collect()] == [("P2", 11)]


def test_month_that_loses_its_only_hour_disappears(spark):
    # Made-up deliveries: a correction without a volume replaces the only hour of March.
    march, april = dt.datetime(2022, 3, 5), dt.datetime(2022, 4, 5)
    rows = [
        ("P1", 11, 1, march, 10, 100.0, march + dt.timedelta(hours=1)),
        ("P1", 11, 1, april, 20, 100.0, april + dt.timedelta(hours=1)),
        ("P1", 11, 1, march, None, 100.0, april + dt.timedelta(days=1)),
    ]
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _stage(spark, rows, f"{base}/landing", n_files=3)
    stream = feed.read_feed(spark, f"{base}/landing")
    feed.start_daily_counts(stream, f"{base}/daily", f"{base}/cp", with_monthly=True, available_now=True).awaitTermination()
    assert [(r.year, r.month) for r in feed.read_monthly(spark, f"{base}/daily").collect()] == [(2022, 4)]


def test_lateness_and_quarantine(spark):
    rows = _feed_rows()
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/landing"
    _stage(spark, rows, landing)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/late"
    _run_twice(spark, landing, lambda s, cp, now: feed.start_daily_with_lateness(s, root, cp, 7, available_now=now))
    late = feed.read_late_rows(spark, root).collect()
    assert [(r.trp_id, r.volume, r.delay_hours) for r in late] == [("P1", 5, 19 * 24)]
    accepted = [r for r in rows if r[6] < dt.datetime.combine(r[3].date(), dt.time()) + dt.timedelta(days=8)]
    want = build_daily_counts(spark.createDataFrame(accepted, HOURLY_COUNTS))
    got = feed.read_daily(spark, root)
    assert same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()]) is None

    # The last delivery comes on 21 July, long after the windows of both days have closed.
    closed = feed.read_closed_days(spark, root)
    assert same_rows([tuple(r) for r in closed.collect()], [tuple(r) for r in want.collect()]) is None

    table = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/quarantine"
    _run_twice(spark, landing, lambda s, cp, now: feed.start_quarantine(s, table, cp, available_now=now))
    reasons = sorted(r.reason for r in feed.read_quarantine(spark, table).collect())
    assert reasons == ["no_volume", "overflow"]
