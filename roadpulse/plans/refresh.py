"""Incremental maintenance of stored tables.

Stored tables are plain Parquet that batches only ever append to.  A batch adds its
deliveries, and then the new totals of every point-day that they touch, marked with the
batch's number; readers keep the row with the highest number for each point-day.  So a
batch writes what it changes and nothing else, and running it again, also after a stop
in the middle of it, only adds equal rows.  Tables are cut into folders by month, and a
batch reads the months that it reaches.

``monthly_traffic_year_refresh`` loads published monthly traffic one delivered year at
a time into a table partitioned by year, replacing only that year.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadpulse.plans.counts import (
    DAILY_COLUMNS,
    MONTHLY_COLUMNS,
    build_monthly_from_daily,
    is_valid_volume,
)
from roadpulse.sources.outputs import OutputStore
from roadpulse.sources.tables import Tables

# What daily totals need of a delivery.
DELIVERY_COLUMNS = ["trp_id", "sensor_id", "hour_start", "received_at", "volume"]
DELIVERIES = "trp_id string, sensor_id bigint, hour_start timestamp_ntz, received_at timestamp_ntz, volume bigint, period date"
DAILY_ROWS = "trp_id string, date date, volume bigint, n_hours bigint, batch bigint, period date"
MONTHLY_ROWS = "trp_id string, year int, month int, mdt double, coverage double, batch bigint, period date"


def append(rows: DataFrame, path: str) -> None:
    """Add rows to a stored table, in folders by ``period``.

    Each task adds a file to every folder that it has rows for.  Deliveries are written as
    they were read; rows that come from a shuffle are :func:`gathered` first.
    """
    rows.write.partitionBy("period").mode("append").parquet(path)


def gathered(rows: DataFrame) -> DataFrame:
    """The same rows, with each ``period`` in as few tasks as its size allows."""
    return rows.hint("rebalance", "period")


def read_stored(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """All rows of a stored table; none if nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def is_among(column: str, dates: Iterable[dt.date]) -> Column:
    """Whether a date is one of ``dates``.

    The list is parsed as a whole: ``isin`` calls Spark for every single date, which takes seconds for a year of days.
    """
    return F.expr(f"{column} IN ({', '.join(f"DATE'{date}'" for date in dates)})")


def latest_rows(rows: DataFrame, key: list[str]) -> DataFrame:
    """The row of the highest batch for each key."""
    others = [c for c in rows.columns if c not in (*key, "batch")]
    return rows.groupBy(*key).agg(F.max(F.struct("batch", *others)).alias("_r")).select(*key, "_r.*")


def build_point_days(deliveries: DataFrame) -> DataFrame:
    """Daily totals of every point-day with a valid hour in ``deliveries``.

    A detector-hour counts for the point of its latest delivery.

    Rows are shuffled once, by date: a day holds at most the network's detectors times its
    hours, and each step from delivery to total stays within it.  Detectors lead the
    grouping, as the sort for it is quick where the first column tells most rows apart.

    A day's hours are counted as the bits of one number, so that no row is kept for each hour
    of a point.  Hours that start at another minute or second are counted apart from the full ones.
    """
    return (
        deliveries.select("sensor_id", "hour_start", "received_at", "trp_id", "volume", F.to_date("hour_start").alias("date"))
        .repartition("date")
        .groupBy("sensor_id", "hour_start", "date").agg(F.max(F.struct("received_at", "trp_id", "volume")).alias("last"))
        .select("date", "hour_start", "last.trp_id", "last.volume").where(is_valid_volume() & F.col("trp_id").isNotNull())
        .groupBy("date", "trp_id", F.minute("hour_start").alias("minute"), F.expr("extract(SECOND FROM hour_start)").alias("second"))
        .agg(F.sum("volume").alias("volume"), F.bit_or(F.expr("shiftleft(1, hour(hour_start))")).alias("hours"))
        .groupBy("date", "trp_id").agg(F.sum("volume").alias("volume"), F.sum(F.bit_count("hours")).alias("n_hours"))
        .select("trp_id", "date", "volume", "n_hours")
    )


class DailyCountsTable:
    """A daily-volume table under ``path``, kept current by merging hourly deliveries.

    ``with_monthly`` keeps monthly MDT rows beside it.
    """

    def __init__(self, spark: SparkSession, path: str, with_monthly: bool = False):
        self.spark = spark
        self.path = path.rstrip("/")
        self.with_monthly = with_monthly

    def merge(self, deliveries: DataFrame, batch: int) -> None:
        """Merge a batch of hourly deliveries; rows without an hour are left out.

        ``batch`` must be higher than the numbers of all earlier batches, or the same
        as before when a stopped batch runs again.
        """
        number = F.lit(batch).cast("bigint").alias("batch")
        incoming = deliveries.select(*DELIVERY_COLUMNS, F.trunc("hour_start", "month").alias("period")).where(F.col("period").isNotNull())
        append(incoming, f"{self.path}/deliveries")
        # At most one row for each day of the calendar.
        days = [r["day"] for r in incoming.select(F.to_date("hour_start").alias("day")).distinct().collect()]
        if not days:
            return
        periods = sorted({day.replace(day=1) for day in days})
        reached = (
            read_stored(self.spark, f"{self.path}/deliveries", DELIVERIES).withColumn("date", F.to_date("hour_start"))
            .where(is_among("period", periods) & is_among("date", days))
        )
        # Point-days that had a total and lost their last valid hour get a row without one, so that readers learn of it.
        had_total = read_stored(self.spark, f"{self.path}/daily", DAILY_ROWS).where(
            is_among("period", periods) & is_among("date", days) & (F.col("n_hours") > 0)
        )
        emptied = had_total.select("trp_id", "date", F.lit(None).cast("bigint").alias("volume"), F.lit(0).cast("bigint").alias("n_hours"))
        totals = (
            build_point_days(reached).unionByName(emptied)
            .groupBy("trp_id", "date").agg(F.max("volume").alias("volume"), F.max("n_hours").alias("n_hours"))
        )
        append(gathered(totals.select("*", number, F.trunc("date", "month").alias("period"))), f"{self.path}/daily")
        if self.with_monthly:
            months = build_monthly_from_daily(self._days().where(is_among("period", periods)))
            append(gathered(months.select("*", number, F.make_date("year", "month", F.lit(1)).alias("period"))), f"{self.path}/monthly")

    def _days(self) -> DataFrame:
        return latest_rows(read_stored(self.spark, f"{self.path}/daily", DAILY_ROWS), ["period", "trp_id", "date"])

    def read(self, since: dt.date | None = None) -> DataFrame:
        """The stored daily table: one row per point-day with a valid hour, optionally from one month on."""
        days = self._days() if since is None else self._days().where(F.col("period") >= F.lit(since.replace(day=1)))
        return days.where(F.col("n_hours") > 0).select(*DAILY_COLUMNS)

    def read_monthly(self) -> DataFrame:
        """Monthly MDT and coverage of the stored days."""
        months = latest_rows(read_stored(self.spark, f"{self.path}/monthly", MONTHLY_ROWS), ["trp_id", "year", "month"])
        return months.where(F.col("mdt").isNotNull()).select(*MONTHLY_COLUMNS)


def daily_counts_upsert(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = "2023-07-01 00:00:00",
    n_batches: int = 4,
    out_root: str | None = None,
) -> DataFrame:
    """Build the daily table from deliveries before ``cutoff``, then merge the rest in batches.

    Later deliveries are cut into ``n_batches`` batches of consecutive
    ``received_at`` ranges; the range boundaries are approximate quantiles of
    ``received_at``, computed once, so every row lands in exactly one batch.
    """
    hourly = Tables(spark, data_dir).hourly_counts
    store = OutputStore(spark, out_root)
    table = DailyCountsTable(spark, f"{store.root}/daily_counts/run={store.run_id}")
    cut = F.to_timestamp_ntz(F.lit(cutoff))
    table.merge(hourly.where(F.col("received_at") < cut), 0)
    later = hourly.where(F.col("received_at") >= cut)
    probs = [i / n_batches for i in range(1, n_batches)]
    bounds = later.agg(F.percentile_approx("received_at", probs, 1000).alias("b")).collect()[0]["b"] or []
    edges = [None, *sorted(set(bounds)), None]
    for number, (lo, hi) in enumerate(zip(edges[:-1], edges[1:], strict=True), start=1):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("received_at") >= F.lit(lo))
        if hi is not None:
            cond = cond & (F.col("received_at") < F.lit(hi))
        table.merge(later.where(cond), number)
    return table.read()


def monthly_traffic_year_refresh(
    spark: SparkSession,
    data_dir: str,
    load_order: Iterable[int] | None = None,
    out_root: str | None = None,
) -> DataFrame:
    """Store published monthly traffic by year, one delivery per year, in a new table.

    ``load_order`` lists the years in delivery order (repeats allowed); by default
    every year present in the table is loaded once.  A delivery replaces the
    partition of its year and leaves the others untouched.
    """
    monthly = Tables(spark, data_dir).monthly_traffic
    if load_order is None:
        years = monthly.select("year").distinct().orderBy("year").collect()
        load_order = [r["year"] for r in years if r["year"] is not None]
    store = OutputStore(spark, out_root)
    path = f"{store.root}/monthly_traffic_by_year/run={store.run_id}"
    for year in load_order:
        delivery = monthly.where(F.col("year") == year).distinct()
        writer = delivery.hint("rebalance").write.partitionBy("year").option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").parquet(path)
    return read_stored(spark, path, monthly.schema).select(*MONTHLY_COLUMNS)
