"""Jobs over the raw hourly detector feed.

The feed arrives in delivery order with repeats and corrections.  The current
row of a detector-hour is its delivery with the latest ``received_at``
(identical repeats count once); a current row is valid when its volume is
present, non-negative and below the overflow value.  Everything downstream
starts from the valid current rows and first sums them to *point hours*
(all lanes and detectors of a point in one hour).  A point-hour table is
bounded by time (at most 8,784 rows per point and year), so even the busiest
point, which holds a large share of the raw feed, becomes an ordinary-sized
group before any per-point window or quantile runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.config import DEFAULTS, SUMMER_MONTHS, VOLUME_OVERFLOW
from roadpulse.functions.columns import days_in_month, volume_index_from_sums
from roadpulse.plans.catalog import build_point_catalog, build_points_on_roads
from roadpulse.plans.index import build_road_index_report
from roadpulse.sources.outputs import OutputStore
from roadpulse.sources.tables import Tables

HOURLY_COLUMNS = ["trp_id", "sensor_id", "lane", "hour_start", "volume", "coverage", "received_at"]
DAILY_COLUMNS = ["trp_id", "date", "volume", "n_hours"]
MONTHLY_COLUMNS = ["trp_id", "year", "month", "mdt", "coverage"]
POINT_INDEX_COLUMNS = [
    "trp_id", "year", "month", "day_type", "period", "index_total", "index_total_p",
    "base_volume", "calculation_volume",
]


def is_valid_volume(volume: Column | str = "volume") -> Column:
    v = F.col(volume) if isinstance(volume, str) else volume
    return v.isNotNull() & (v >= 0) & (v < VOLUME_OVERFLOW)


def invalid_reason(volume: Column | str = "volume") -> Column:
    """``no_volume``, ``negative`` or ``overflow`` for an invalid volume, NULL when valid."""
    v = F.col(volume) if isinstance(volume, str) else volume
    return (
        F.when(v.isNull(), F.lit("no_volume"))
        .when(v < 0, F.lit("negative"))
        .when(v >= VOLUME_OVERFLOW, F.lit("overflow"))
    )


def build_current_hourly(hourly: DataFrame, carry: tuple[str, ...] = ("trp_id", "lane", "volume", "coverage")) -> DataFrame:
    """The latest delivery of each (sensor_id, hour_start), whatever its validity.

    ``max`` over a struct led by ``received_at`` picks the latest delivery;
    rows tied on (sensor_id, hour_start, received_at) are copies, so the pick
    is deterministic and does not depend on row order.  ``carry`` names the
    columns kept from that delivery; jobs that need fewer columns shuffle less.
    """
    latest = hourly.groupBy("sensor_id", "hour_start").agg(
        F.max(F.struct("received_at", *carry)).alias("_r")
    )
    cols = {c: F.col(f"_r.{c}").alias(c) for c in (*carry, "received_at")}
    cols["sensor_id"] = F.col("sensor_id")
    cols["hour_start"] = F.col("hour_start")
    return latest.select(*[cols[c] for c in HOURLY_COLUMNS if c in cols])


def build_valid_current(hourly: DataFrame, carry: tuple[str, ...] = ("trp_id", "lane", "volume", "coverage")) -> DataFrame:
    """The valid current hourly rows (all feed columns unless ``carry`` narrows them)."""
    return build_current_hourly(hourly, carry).where(is_valid_volume())


def build_point_hours(valid: DataFrame) -> DataFrame:
    """Point hour volumes: valid current rows summed over lanes and detectors."""
    return valid.groupBy("trp_id", "hour_start").agg(F.sum("volume").alias("volume"))


def build_daily_from_point_hours(point_hours: DataFrame) -> DataFrame:
    """Daily volume and delivered hours per point; partly covered hours count unscaled."""
    return point_hours.groupBy("trp_id", F.to_date("hour_start").alias("date")).agg(
        F.sum("volume").alias("volume"), F.count("volume").alias("n_hours")
    )


def point_hours_of(hourly: DataFrame) -> DataFrame:
    """Point hour volumes straight from the raw feed."""
    return build_point_hours(build_valid_current(hourly, carry=("trp_id", "volume")))


def build_daily_counts(hourly: DataFrame) -> DataFrame:
    return build_daily_from_point_hours(point_hours_of(hourly))


def build_monthly_from_daily(daily: DataFrame) -> DataFrame:
    """MDT (volume per observed day) and coverage (observed share of the month's days).

    Days with a NULL volume are not observed; a month without any has no MDT.
    """
    monthly = daily.groupBy(
        "trp_id", F.year("date").alias("year"), F.month("date").alias("month")
    ).agg(F.avg("volume").alias("mdt"), F.count("volume").alias("_days"))
    return monthly.select(
        "trp_id", "year", "month", "mdt",
        (F.lit(100.0) * F.col("_days") / days_in_month("year", "month")).alias("coverage"),
    )


def build_point_index_from_daily(daily: DataFrame) -> DataFrame:
    """Year-on-year index per point and month from daily volumes, shaped like the published index."""
    monthly = daily.groupBy(
        "trp_id", F.year("date").alias("year"), F.month("date").alias("month")
    ).agg(F.sum("volume").alias("calculation_volume"))
    w = Window.partitionBy("trp_id", "month").orderBy("year")
    base = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("calculation_volume").over(w))
    with_base = monthly.withColumn("base_volume", base)
    b, c = F.col("base_volume"), F.col("calculation_volume")
    index_total = F.when(b != 0, F.lit(100.0) * c.cast("double") / b.cast("double"))
    return with_base.select(
        "trp_id", "year", "month",
        F.lit("ALL").alias("day_type"), F.lit("month").alias("period"),
        index_total.alias("index_total"),
        (index_total - F.lit(100.0)).alias("index_total_p"),
        b.cast("bigint").alias("base_volume"), c.cast("bigint").alias("calculation_volume"),
    )


def _hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).hourly_counts


def _point_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return point_hours_of(_hourly(spark, data_dir))


# ------------------------------------------------------------------------ queries

def hourly_counts_ingest(
    spark: SparkSession, data_dir: str, out_root: str | None = None
) -> DataFrame:
    """Store the valid current hourly rows (partitioned by date) and quarantine invalid ones.

    The current rows are range-partitioned by (hour_start, sensor_id) for the
    deduplication; this also satisfies the aggregation's clustering, so the
    feed is shuffled once and each date folder receives few files.  Valid and
    quarantined rows are written by the same job, as the ``status=valid`` and
    ``status=quarantine`` parts of one dataset, so the feed is read and
    deduplicated once.
    """
    hourly = _hourly(spark, data_dir)
    # An explicit count keeps the write parallel: adaptive execution would
    # merge the ranges of a small feed into one task writing every date folder.
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    current = build_current_hourly(hourly.repartitionByRange(n_parts, "hour_start", "sensor_id"))
    store = OutputStore(spark, out_root)
    reason = invalid_reason()
    rows = current.withColumn("reason", reason).withColumn(
        "status", F.when(reason.isNull(), F.lit("valid")).otherwise(F.lit("quarantine"))
    ).withColumn("date", F.to_date("hour_start"))
    store.save_split(
        "hourly_current", rows, "status",
        {"valid": "hourly_valid", "quarantine": "hourly_quarantine"}, partition_by=["date"],
    )
    return store.load("hourly_valid").select(*HOURLY_COLUMNS)


def daily_counts_from_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily volume per point from the valid current hourly rows."""
    return build_daily_counts(_hourly(spark, data_dir)).select(*DAILY_COLUMNS)


def monthly_traffic_from_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly MDT and coverage per point from the daily volumes."""
    return build_monthly_from_daily(build_daily_counts(_hourly(spark, data_dir)))


def point_index_from_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-on-year point indexes from the daily volumes."""
    return build_point_index_from_daily(build_daily_counts(_hourly(spark, data_dir)))


def road_index_from_counts(
    spark: SparkSession, data_dir: str, years: Sequence[int] = DEFAULTS.index_years
) -> DataFrame:
    """The road index table computed from the hourly feed instead of published indexes.

    Only hours of the wanted years and of the year before the first (its base) are
    read; other months and points leave before the hours are summed.
    """
    t = Tables(spark, data_dir)
    on_roads = build_points_on_roads(build_point_catalog(t.points, None), t.road_links)
    first, end = (F.lit(f"{y}-01-01 00:00:00").cast("timestamp_ntz") for y in (min(years) - 1, max(years) + 1))
    hours = t.hourly_counts.where(
        (F.col("hour_start") >= first) & (F.col("hour_start") < end)
        & F.month("hour_start").isin(list(SUMMER_MONTHS))
    )
    valid = build_valid_current(hours, carry=("trp_id", "volume")).join(on_roads.select("trp_id"), "trp_id", "left_semi")
    daily = build_daily_from_point_hours(build_point_hours(valid))
    counted = build_point_index_from_daily(daily).where(F.col("year").isin(list(years)))
    summer = counted.join(on_roads.select("trp_id", "road_id"), "trp_id", "inner")
    return build_road_index_report(summer, t.roads)


def mdt_vs_counts_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published MDT against MDT computed from the feed, per point-month present in either."""
    t = Tables(spark, data_dir)
    published = t.monthly_traffic.distinct().select(
        "trp_id", "year", "month",
        F.col("mdt").alias("published_mdt"), F.col("coverage").alias("published_coverage"),
    )
    counted = build_monthly_from_daily(build_daily_counts(t.hourly_counts)).select(
        "trp_id", "year", "month",
        F.col("mdt").alias("counted_mdt"), F.col("coverage").alias("counted_coverage"),
    )
    both = published.join(counted, ["trp_id", "year", "month"], "full_outer")
    p, c = F.col("published_mdt"), F.col("counted_mdt")
    return both.withColumn("diff_pct", F.when(p != 0, F.lit(100.0) * (c - p) / p))


def index_vs_counts_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published monthly point indexes against indexes computed from the feed."""
    t = Tables(spark, data_dir)
    published = t.point_index.where(
        (F.col("day_type") == "ALL") & (F.col("period") == "month")
    ).select("trp_id", "year", "month", F.col("index_total_p").alias("published_p"))
    counted = build_point_index_from_daily(build_daily_counts(t.hourly_counts)).select(
        "trp_id", "year", "month", F.col("index_total_p").alias("counted_p")
    )
    return published.join(counted, ["trp_id", "year", "month"], "inner").withColumn(
        "diff", F.col("counted_p") - F.col("published_p")
    )


def point_data_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the month's hours with a valid registration, per point and month."""
    ph = _point_hours(spark, data_dir)
    per_month = ph.groupBy(
        "trp_id", F.year("hour_start").alias("year"), F.month("hour_start").alias("month")
    ).agg(F.count(F.lit(1)).alias("observed_hours"))
    hours = (days_in_month("year", "month") * 24).cast("int")
    return per_month.select(
        "trp_id", "year", "month", "observed_hours", hours.alias("hours_in_month"),
        (F.lit(100.0) * F.col("observed_hours") / hours).alias("coverage_pct"),
    )


def peak_hour_per_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each point's busiest hour per year, all lanes summed; ties kept."""
    ph = _point_hours(spark, data_dir).withColumn("year", F.year("hour_start"))
    w = Window.partitionBy("trp_id", "year").orderBy(F.col("volume").desc())
    return (
        ph.withColumn("_rk", F.rank().over(w))
        .where(F.col("_rk") == 1)
        .select("trp_id", "year", "hour_start", "volume")
    )


def hourly_profile_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical point volume by weekday (1 Monday to 7 Sunday) and hour of day."""
    ph = _point_hours(spark, data_dir)
    return ph.groupBy(
        "trp_id",
        (F.weekday("hour_start") + 1).alias("weekday"),
        F.hour("hour_start").alias("hour"),
    ).agg(F.count(F.lit(1)).alias("n_hours"), F.avg("volume").alias("avg_volume"))


def design_hour_volume(spark: SparkSession, data_dir: str, rank: int = 30) -> DataFrame:
    """Per point and year, the 30th highest point hour volume (capacity planning basis)."""
    ph = _point_hours(spark, data_dir).withColumn("year", F.year("hour_start"))
    part = Window.partitionBy("trp_id", "year")
    ordered = part.orderBy(F.col("volume").desc())
    return (
        ph.withColumn("_rn", F.row_number().over(ordered))
        .withColumn("n_hours", F.count(F.lit(1)).over(part))
        .where((F.col("_rn") == rank) & (F.col("n_hours") >= rank))
        .select("trp_id", "year", "n_hours", F.col("volume").alias("volume_30th"))
    )


def approx_hourly_volume_quantiles(
    spark: SparkSession, data_dir: str, accuracy: int = 10000
) -> DataFrame:
    """Approximate median, 95th and 99th percentile of point hour volume per point.

    ``percentile_approx`` merges per-partition sketches, so a point with a very
    large share of the feed is summarised without collecting its values.
    """
    ph = _point_hours(spark, data_dir)
    q = F.percentile_approx("volume", [0.5, 0.95, 0.99], accuracy)
    return ph.groupBy("trp_id").agg(F.count(F.lit(1)).alias("n_hours"), q.alias("_q")).select(
        "trp_id", "n_hours",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p95"),
        F.col("_q")[2].cast("bigint").alias("p99"),
    )


def approx_active_detectors_by_month(
    spark: SparkSession, data_dir: str, lg_config_k: int = 14
) -> DataFrame:
    """Approximate distinct detectors and points with valid data per month, and exact row counts.

    Uses HyperLogLog sketches (``hll_sketch_agg``): each task builds a compact
    binary sketch per month and only sketches are shuffled and merged.  With
    ``lg_config_k = 14`` the relative standard error is about 0.8%.
    """
    valid = build_valid_current(_hourly(spark, data_dir), carry=("trp_id", "volume"))
    return valid.groupBy(
        F.year("hour_start").alias("year"), F.month("hour_start").alias("month")
    ).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("sensor_id", lg_config_k)).alias("n_detectors"),
        F.hll_sketch_estimate(F.hll_sketch_agg("trp_id", lg_config_k)).alias("n_points"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def build_volume_revisions(hourly: DataFrame, wait_days: int = 7) -> DataFrame:
    """Monthly volumes as first published and as they stand now, from one pass over the feed.

    A month is first published ``wait_days`` after its end, with what has arrived by then.
    Both states of a detector-hour are kept side by side: its latest delivery of all, and
    its latest one in time for the first publication.
    """
    published = F.date_add(F.add_months(F.trunc("hour_start", "month"), 1), wait_days).cast("timestamp_ntz")
    delivery = F.struct("received_at", "trp_id", "volume")
    hours = hourly.groupBy("sensor_id", "hour_start").agg(
        F.max(delivery).alias("final"), F.max(F.when(F.col("received_at") < published, delivery)).alias("first")
    )
    first_counts, final_counts = is_valid_volume(F.col("first.volume")), is_valid_volume(F.col("final.volume"))
    none = F.lit(0).cast("bigint")
    states = F.array_compact(F.array(
        F.when(final_counts, F.struct(
            F.col("final.trp_id").alias("trp_id"), none.alias("first"), F.col("final.volume").alias("final"),
            (~first_counts).cast("bigint").alias("late"),
        )),
        F.when(first_counts, F.struct(
            F.col("first.trp_id").alias("trp_id"), F.col("first.volume").alias("first"), none.alias("final"), none.alias("late"),
        )),
    ))
    sums = (
        hours.select(F.year("hour_start").alias("year"), F.month("hour_start").alias("month"), F.explode(states).alias("s"))
        .groupBy("s.trp_id", "year", "month")
        .agg(F.sum("s.first").alias("first_volume"), F.sum("s.final").alias("final_volume"), F.sum("s.late").alias("late_hours"))
    )
    return sums.withColumn("change_pct", volume_index_from_sums("first_volume", "final_volume"))


def monthly_volume_revisions(spark: SparkSession, data_dir: str, wait_days: int = 7) -> DataFrame:
    """How far late deliveries and corrections move each month's volume after its first publication."""
    return build_volume_revisions(_hourly(spark, data_dir), wait_days)
