"""Laws the analyses must obey whatever the row order, repeats or scale of the inputs."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from roadpulse.plans import counts, index, refresh
from roadpulse.plans.refresh import DailyCountsTable
from roadpulse.sources.schemas import SCHEMAS
from roadpulse.sources.tables import load
from tests.comparison import same_rows


@pytest.fixture(scope="module")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


def _copy_with(spark, src, changes):
    """Copy the input tables to a scratch folder, replacing some with changed DataFrames."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in SCHEMAS:
        df = changes[name](load(spark, src, name)) if name in changes else load(spark, src, name)
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_index_unchanged_when_volumes_scale(spark, sf001):
    scaled = _copy_with(spark, sf001, {
        "point_index": lambda df: df.withColumn("base_volume", F.col("base_volume") * 3)
        .withColumn("calculation_volume", F.col("calculation_volume") * 3)
    })
    before = index.road_index_table(spark, sf001)
    after = index.road_index_table(spark, scaled)
    assert same_rows(_rows(after), _rows(before), rel=1e-9) is None


def test_network_sums_equal_road_sums(spark, sf001):
    df = index.index_with_subtotals(spark, sf001).collect()
    for grain_month in (True, False):
        roads = [r for r in df if r.road_id is not None and (r.month is not None) == grain_month]
        network = [r for r in df if r.road_id is None and (r.month is not None) == grain_month]
        for n in network:
            same = [r for r in roads if r.year == n.year and r.month == n.month]
            assert n.base_volume == sum(r.base_volume for r in same)
            assert n.calculation_volume == sum(r.calculation_volume for r in same)
            assert n.n_rows == sum(r.n_rows for r in same)


def test_feed_order_and_repeats_do_not_matter(spark, sf001):
    # Deliver every row twice and in reverse arrival order.
    shuffled = _copy_with(spark, sf001, {
        "hourly_counts": lambda df: df.unionByName(df).orderBy(F.col("received_at").desc()).repartition(5)
    })
    want = _rows(counts.daily_counts_from_hourly(spark, sf001))
    got = _rows(counts.daily_counts_from_hourly(spark, shuffled))
    assert same_rows(got, want) is None


def test_daily_volume_law(spark, sf001):
    valid = counts.build_valid_current(load(spark, sf001, "hourly_counts"))
    daily = counts.daily_counts_from_hourly(spark, sf001)
    assert daily.agg(F.sum("volume")).collect()[0][0] == valid.agg(F.sum("volume")).collect()[0][0]
    bounds = daily.agg(F.min("n_hours"), F.max("n_hours")).collect()[0]
    assert 1 <= bounds[0] and bounds[1] <= 24


def test_year_refresh_order_and_repeats(spark, sf001, out_root):
    default = _rows(refresh.monthly_traffic_year_refresh(spark, sf001, out_root=out_root))
    years = sorted({r[1] for r in default})
    order = list(reversed(years)) + years[:2]
    again = _rows(refresh.monthly_traffic_year_refresh(spark, sf001, load_order=order, out_root=out_root))
    assert same_rows(again, default) is None


def test_upsert_batch_applied_twice_is_noop(spark, sf001):
    hourly = load(spark, sf001, "hourly_counts")
    cut = F.to_timestamp_ntz(F.lit("2023-01-01 00:00:00"))
    table = DailyCountsTable(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/daily")
    table.merge(hourly.where(F.col("received_at") < cut), 0)
    later = hourly.where(F.col("received_at") >= cut)
    table.merge(later, 1)
    once = _rows(table.read())
    for number in (1, 2):  # run again after a stop, and delivered again
        table.merge(later, number)
        assert same_rows(_rows(table.read()), once) is None
    assert same_rows(once, _rows(counts.daily_counts_from_hourly(spark, sf001))) is None


def test_upsert_whose_corrections_arrive_first(spark, sf001):
    hourly = load(spark, sf001, "hourly_counts")
    table = DailyCountsTable(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/daily")
    cut = F.to_timestamp_ntz(F.lit("2022-06-01 00:00:00"))
    table.merge(hourly.where(F.col("received_at") >= cut), 0)
    table.merge(hourly.where(F.col("received_at") < cut), 1)
    assert same_rows(_rows(table.read()), _rows(counts.daily_counts_from_hourly(spark, sf001))) is None
