"""Data-quality views of the published series and the detector feed.

Both work per point on data already reduced to bounded groups: months per
point for the series, and one row per detector for the feed, so neither sees
the raw volume of the busiest point in a single group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.config import DEFAULTS
from roadpulse.plans.catalog import build_link_owner, build_point_catalog
from roadpulse.plans.counts import build_valid_current
from roadpulse.plans.series import gated_facts
from roadpulse.sources.tables import Tables


def _month_start(index: F.Column) -> F.Column:
    """First day of the month numbered ``year * 12 + month - 1``."""
    return F.make_date(F.floor(index / 12).cast("int"), (index % 12 + 1).cast("int"), F.lit(1))


def point_coverage_gaps(
    spark: SparkSession, data_dir: str, min_coverage: float = DEFAULTS.min_coverage
) -> DataFrame:
    """Runs of consecutive months without a usable MDT inside each point's published span.

    A month is usable when it passes the quality gate (coverage above the
    minimum) and has an MDT.  Between a point's first and last usable month,
    every run of missing or unusable months gives one row: its first and last
    month and its length.  These are the breaks a gap-explicit series shows as
    NULL rows.
    """
    usable = gated_facts(Tables(spark, data_dir).monthly_traffic, None, min_coverage).where(
        F.col("mdt").isNotNull() & F.col("month").between(1, 12)
    )
    months = usable.select("trp_id", (F.col("year") * 12 + F.col("month") - 1).alias("idx")).distinct()
    prev = F.lag("idx").over(Window.partitionBy("trp_id").orderBy("idx"))
    steps = months.withColumn("prev", prev).where(F.col("idx") - F.col("prev") > 1)
    return steps.select(
        "trp_id",
        _month_start(F.col("prev") + 1).alias("gap_start"),
        _month_start(F.col("idx") - 1).alias("gap_end"),
        (F.col("idx") - F.col("prev") - 1).cast("int").alias("n_months"),
    )


def detector_lane_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each detector's active window per point and lane, and how it follows the lane's previous one.

    From the valid current hourly rows: first and last hour and the number of
    hours each detector delivered.  Within a (point, lane), detectors are
    ordered by first hour; ``overlaps_previous`` tells whether a detector
    started before the previous one stopped, and ``gap_hours`` how many whole
    hours the lane was silent in between (NULL for the lane's first detector).
    """
    valid = build_valid_current(Tables(spark, data_dir).hourly_counts, carry=("trp_id", "lane", "volume"))
    windows = valid.groupBy("trp_id", "lane", "sensor_id").agg(
        F.min("hour_start").alias("first_hour"),
        F.max("hour_start").alias("last_hour"),
        F.count(F.lit(1)).alias("n_hours"),
    )
    lane = Window.partitionBy("trp_id", "lane").orderBy("first_hour", "sensor_id")
    earlier = lane.rowsBetween(Window.unboundedPreceding, -1)
    prev_end = F.max("last_hour").over(earlier)
    return windows.select(
        "trp_id", "lane", "sensor_id", "first_hour", "last_hour", "n_hours",
        F.when(prev_end.isNotNull(), F.col("first_hour") <= prev_end).alias("overlaps_previous"),
        F.when(
            prev_end.isNotNull() & (F.col("first_hour") > prev_end),
            F.timestamp_diff("HOUR", prev_end, F.col("first_hour")) - 1,
        ).cast("bigint").alias("gap_hours"),
    )


def lane_volume_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each lane's monthly share of its point's valid volume, and the change from the previous month.

    A lane whose share drops sharply while the point's total holds is the
    usual sign of a detector that under-counts, often right after a
    replacement.  Built from the valid current hourly rows summed per point,
    lane and month (bounded groups), then per-point and per-lane windows.
    ``share_change`` compares with the lane's share in the previous calendar
    month and is NULL when that month has no volume for the lane.
    """
    valid = build_valid_current(Tables(spark, data_dir).hourly_counts, carry=("trp_id", "lane", "volume"))
    lanes = valid.groupBy(
        "trp_id", "lane", F.year("hour_start").alias("year"), F.month("hour_start").alias("month")
    ).agg(F.sum("volume").alias("lane_volume"))
    point_month = Window.partitionBy("trp_id", "year", "month")
    with_share = lanes.withColumn("point_volume", F.sum("lane_volume").over(point_month)).withColumn(
        "share", F.when(F.col("point_volume") > 0, F.col("lane_volume") / F.col("point_volume"))
    )
    month_no = F.col("year") * 12 + F.col("month")
    lane_order = Window.partitionBy("trp_id", "lane").orderBy(month_no)
    prev_share = F.when(F.lag(month_no).over(lane_order) == month_no - 1, F.lag("share").over(lane_order))
    return with_share.select(
        "trp_id", "lane", "year", "month", "lane_volume", "point_volume", "share",
        (F.col("share") - prev_share).alias("share_change"),
    )


def build_double_sites(catalog: DataFrame, monthly: DataFrame, road_links: DataFrame, min_months: int = 12) -> DataFrame:
    """Pairs of points on one link whose published traffic is equal in every month that both have.

    Only points that publish the same value for the same month meet in a join; the few
    pairs with enough equal months are then checked against all months they share.
    """
    on_link = catalog.where(F.col("road_network_link").isNotNull()).select("trp_id", "road_network_link")
    series = (
        monthly.where(F.col("mdt").isNotNull()).join(on_link, "trp_id")
        .select("trp_id", "road_network_link", (F.col("year") * 12 + F.col("month")).alias("month"), "mdt").distinct()
    )
    equal = series.select(F.col("trp_id").alias("twin_trp_id"), "road_network_link", "month", "mdt")
    pairs = (
        series.join(equal, ["road_network_link", "month", "mdt"]).where(F.col("trp_id") < F.col("twin_trp_id"))
        .groupBy("trp_id", "twin_trp_id", "road_network_link").agg(F.count(F.lit(1)).alias("n_months"))
        .where(F.col("n_months") >= min_months)
    )
    months = series.groupBy("trp_id").agg(F.collect_set("month").alias("own"))
    twin = months.select(F.col("trp_id").alias("twin_trp_id"), F.col("own").alias("twins"))
    owner = build_link_owner(road_links).select(F.col("link_id").alias("road_network_link"), "road_id")
    return (
        pairs.join(months, "trp_id").join(twin, "twin_trp_id")
        .where(F.size(F.array_intersect("own", "twins")) == F.col("n_months"))
        .join(owner, "road_network_link", "left")
        .select("trp_id", "twin_trp_id", "road_network_link", "n_months", "road_id")
    )


def double_registered_sites(spark: SparkSession, data_dir: str, min_months: int = 12) -> DataFrame:
    """Sites registered under two ids, which the road and network indexes count twice."""
    t = Tables(spark, data_dir)
    return build_double_sites(build_point_catalog(t.points, None), t.monthly_traffic, t.road_links, min_months)
