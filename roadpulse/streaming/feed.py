"""Continuous jobs over the hourly detector feed.

The feed is a folder of delivery files read with ``readStream`` and a declared
schema.  Each job writes through ``foreachBatch`` into tables whose update is
idempotent: replaying a micro-batch (after a stop in the middle of it) gives
the same tables, and Spark's checkpoint (offsets and commits in the shared
folder) makes a restart resume after the last committed batch.  Together this
counts every delivery exactly once however often the job is stopped.

* :func:`start_daily_counts` keeps the daily table current (latest delivery
  per detector-hour wins), optionally with monthly MDT rows.
* :func:`start_daily_with_lateness` accepts deliveries up to ``lateness_days``
  after their day ends, writes the rest to a late-rows table, and publishes a
  day's totals once its lateness window has closed.
* :func:`start_quarantine` appends invalid deliveries with their reason,
  without duplicates across restarts.
* :func:`start_point_last_seen` keeps a per-point monitoring row using
  Spark's streaming aggregation state.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadpulse.plans.counts import invalid_reason, is_valid_volume
from roadpulse.plans.refresh import DailyCountsTable, append, gathered, latest_rows, read_stored
from roadpulse.sources.schemas import HOURLY_COUNTS

QUARANTINE_KEY = ["sensor_id", "hour_start", "received_at"]
LATE_ROWS = (
    "trp_id string, sensor_id bigint, hour_start timestamp_ntz, received_at timestamp_ntz, "
    "volume bigint, delay_hours bigint, period date"
)
QUARANTINE_ROWS = (
    "trp_id string, sensor_id bigint, hour_start timestamp_ntz, received_at timestamp_ntz, "
    "volume bigint, reason string, period date"
)
PROGRESS_ROWS = "latest timestamp_ntz, batch bigint"
LAST_SEEN_ROWS = "trp_id string, n_rows bigint, last_hour_start timestamp_ntz, last_received_at timestamp_ntz, batch bigint"


def read_feed(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """The hourly feed as a stream of delivery files, oldest first.

    Every batch has fixed costs and reads the stored months that it reaches.  So where
    deliveries have several files, ``files_per_batch`` should take a whole delivery at once.
    """
    return (
        spark.readStream.schema(HOURLY_COUNTS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )


def _start(stream: DataFrame, fn, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="0 seconds")
    return writer.start()


# ----------------------------------------------------------------- daily totals

def start_daily_counts(
    stream: DataFrame, table_root: str, checkpoint: str, with_monthly: bool = False, available_now: bool = False
) -> StreamingQuery:
    """Merge each micro-batch into the daily table at ``table_root``.

    With ``with_monthly`` a batch also renews the MDT and coverage rows of the months it touches.
    """
    table = DailyCountsTable(stream.sparkSession, table_root, with_monthly)
    return _start(stream, table.merge, checkpoint, available_now)


def read_daily(spark: SparkSession, table_root: str) -> DataFrame:
    return DailyCountsTable(spark, table_root).read()


def read_monthly(spark: SparkSession, table_root: str) -> DataFrame:
    return DailyCountsTable(spark, table_root).read_monthly()


# ------------------------------------------------------------------- lateness

def deadline(lateness_days: int) -> F.Column:
    """Midnight at the end of ``hour_start``'s date plus the allowed lateness."""
    return F.date_add(F.to_date("hour_start"), 1 + lateness_days).cast("timestamp_ntz")


def _wall_clock(time: dt.datetime | None) -> F.Column:
    return F.lit(None if time is None else str(time)).cast("timestamp_ntz")


def is_accepted(lateness_days: int) -> F.Column:
    return F.col("received_at") < deadline(lateness_days)


def late_rows(batch: DataFrame, lateness_days: int) -> DataFrame:
    """Deliveries too late to count, with whole hours of delay after their day ended."""
    day_end = F.date_add(F.to_date("hour_start"), 1).cast("timestamp_ntz")
    return (
        batch.where(~is_accepted(lateness_days))
        .distinct()
        .select(
            "trp_id", "sensor_id", "hour_start", "received_at", "volume",
            F.timestamp_diff("HOUR", day_end, F.col("received_at")).cast("bigint").alias("delay_hours"),
        )
    )


def start_daily_with_lateness(
    stream: DataFrame, table_root: str, checkpoint: str, lateness_days: int = 7, available_now: bool = False
) -> StreamingQuery:
    """Daily totals that accept deliveries up to ``lateness_days`` after their day ends.

    Per batch, accepted rows are merged into the daily table, late rows are kept
    aside, and days whose window has closed by the latest delivery seen so far are
    published.  A replayed batch adds equal rows only, so restarts neither lose nor repeat.
    """
    table = DailyCountsTable(stream.sparkSession, table_root)

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = table.spark
        table.merge(batch.where(is_accepted(lateness_days)), batch_id)
        append(gathered(late_rows(batch, lateness_days).withColumn("period", F.trunc("hour_start", "month"))), f"{table_root}/late")
        # One row a batch: the latest delivery seen until then.
        earlier = read_stored(spark, f"{table_root}/progress", PROGRESS_ROWS).where(F.col("batch") < batch_id).agg(F.max("latest")).first()[0]
        seen = batch.agg(F.max("received_at")).first()[0]
        latest = max((x for x in (earlier, seen) if x is not None), default=None)
        closing = F.date_add(F.col("date"), 1 + lateness_days).cast("timestamp_ntz")
        window_closed, since = closing <= _wall_clock(latest), None
        if earlier is not None:
            window_closed = window_closed & (closing > _wall_clock(earlier))
            since = earlier.date() - dt.timedelta(lateness_days + 1)
        append(gathered(table.read(since).where(window_closed).withColumn("period", F.trunc("date", "month"))), f"{table_root}/closed")
        spark.createDataFrame([(latest, batch_id)], PROGRESS_ROWS).write.mode("append").parquet(f"{table_root}/progress")

    return _start(stream, process, checkpoint, available_now)


def read_late_rows(spark: SparkSession, table_root: str) -> DataFrame:
    """Deliveries that came too late to count, each once."""
    return read_stored(spark, f"{table_root}/late", LATE_ROWS).drop("period").distinct()


def read_closed_days(spark: SparkSession, table_root: str) -> DataFrame:
    """Totals of the days whose lateness window has closed, as they were published."""
    schema = "trp_id string, date date, volume bigint, n_hours bigint, period date"
    return read_stored(spark, f"{table_root}/closed", schema).drop("period").distinct()


# ------------------------------------------------------------------ quarantine

def start_quarantine(
    stream: DataFrame, table_root: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Keep each invalid delivery once, with its reason, whether or not it is later superseded.

    A batch leaves out what the table already holds, be it from an earlier delivery or
    from its own stopped run.  It looks only into the months that it carries.
    """
    path = f"{table_root}/invalid"

    def add(batch: DataFrame, batch_id: int) -> None:
        invalid = (
            batch.where(~is_valid_volume())
            .select("trp_id", "sensor_id", "hour_start", "received_at", "volume")
            .dropDuplicates(QUARANTINE_KEY)
            .withColumn("reason", invalid_reason())
            .withColumn("period", F.trunc("hour_start", "month"))
        )
        periods = [row["period"] for row in invalid.select("period").distinct().collect()]
        stored = read_stored(stream.sparkSession, path, QUARANTINE_ROWS).where(F.col("period").isin(periods))
        append(gathered(invalid.join(stored.select(*QUARANTINE_KEY), QUARANTINE_KEY, "left_anti")), path)

    return _start(stream, add, checkpoint, available_now)


def read_quarantine(spark: SparkSession, table_root: str) -> DataFrame:
    """Invalid deliveries with the reason of each."""
    return read_stored(spark, f"{table_root}/invalid", QUARANTINE_ROWS).drop("period")


# ------------------------------------------------------------------ last seen

def start_point_last_seen(
    stream: DataFrame, table_root: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Per point: deliveries so far, latest valid hour, latest arrival; upserted per batch.

    The running aggregates live in Spark's state store; each batch adds the new state of
    the points that it updates.
    """
    state = stream.groupBy("trp_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.max(F.when(is_valid_volume(), F.col("hour_start"))).alias("last_hour_start"),
        F.max("received_at").alias("last_received_at"),
    )

    def upsert(updates: DataFrame, batch_id: int) -> None:
        updates.withColumn("batch", F.lit(batch_id).cast("bigint")).hint("rebalance").write.mode("append").parquet(f"{table_root}/last_seen")

    writer = state.writeStream.outputMode("update").foreachBatch(upsert).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="0 seconds")
    return writer.start()


def read_point_last_seen(spark: SparkSession, table_root: str) -> DataFrame:
    """The latest state of every point."""
    return latest_rows(read_stored(spark, f"{table_root}/last_seen", LAST_SEEN_ROWS), ["trp_id"]).drop("batch")
