"""Analyses of point hours: stored quantile summaries and time lags between neighbouring points.

Point hours are bounded by time, so a point's series is an ordinary group however large
its share of the raw feed is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.config import SUMMER_MONTHS
from roadpulse.functions.columns import road_category_and_number
from roadpulse.operators.relational import first_row_per_key
from roadpulse.plans.counts import point_hours_of
from roadpulse.sources.outputs import OutputStore, ensure_checkpoint_dir
from roadpulse.sources.tables import Tables

# Road reference with a place on the road: section, part and metre.
PLACE_PATTERN = r"^[ERF]V[0-9]+ S([0-9]+)D([0-9]+) m([0-9]+)\z"
# Size of a stored summary: ranks are off by under 0.5% in 99 of 100 answers, and a single month is exact.
SKETCH_SIZE = 1000


def build_volume_sketches(point_hours: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """One mergeable quantile summary of hourly volumes per point and month."""
    return point_hours.groupBy("trp_id", F.year("hour_start").alias("year"), F.month("hour_start").alias("month")).agg(
        F.count(F.lit(1)).alias("n_hours"), F.kll_sketch_agg_bigint("volume", size).alias("volumes")
    )


def build_volume_quantiles(sketches: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """Median, 95th and 99th percentile per point for whole years and summers, from monthly summaries alone."""
    summer = F.when(F.col("month").isin(list(SUMMER_MONTHS)), F.lit("summer"))
    periods = sketches.withColumn("period", F.explode(F.array_compact(F.array(F.lit("year"), summer))))
    merged = periods.groupBy("trp_id", "year", "period").agg(
        F.sum("n_hours").alias("n_hours"), F.kll_merge_agg_bigint("volumes", size).alias("volumes")
    )
    found = {f"p{q}": F.kll_sketch_get_quantile_bigint("volumes", F.lit(q / 100)) for q in (50, 95, 99)}
    return merged.select("trp_id", "year", "period", "n_hours", *[value.alias(name) for name, value in found.items()])


def build_next_points(points: DataFrame) -> DataFrame:
    """Each point's next one along its numbered road, by section, part and metre."""
    place = [F.regexp_extract("road_reference", PLACE_PATTERN, i).cast("long") for i in (1, 2, 3)]
    along = Window.partitionBy("road_category_and_number").orderBy("place", "trp_id")
    return (
        first_row_per_key(points, ["trp_id"], ["source_order"]).where(F.col("road_reference").rlike(PLACE_PATTERN))
        .select("trp_id", road_category_and_number("road_reference").alias("road_category_and_number"), F.array(*place).alias("place"))
        .withColumn("next_trp_id", F.lead("trp_id").over(along)).where(F.col("next_trp_id").isNotNull()).drop("place")
    )


def build_neighbour_lag(pairs: DataFrame, point_hours: DataFrame, most: int = 6, least_hours: int = 168) -> DataFrame:
    """The shift in hours at which the next point's traffic follows a point's own most closely.

    Both series of a pair are sorted by time once, and every shift reads the next point's
    volume from there.  Correlations come from exact integer sums.  Shifts with fewer than
    ``least_hours`` common hours or without variation don't count; of equally good ones the
    smallest wins, the earlier one first.
    """
    none = F.lit(None).cast("long")
    hours = point_hours.select(
        "trp_id", "volume", F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("hour_start")).alias("t")
    )
    own = hours.join(pairs.select("trp_id"), "trp_id").select("trp_id", "t", F.col("volume").alias("a"), none.alias("next"))
    following = hours.withColumnRenamed("trp_id", "next_trp_id").join(pairs.select("trp_id", "next_trp_id"), "next_trp_id")
    both = own.unionByName(following.select("trp_id", "t", none.alias("a"), F.col("volume").alias("next")))
    in_time = Window.partitionBy("trp_id").orderBy("t")
    shifted = F.array(*[
        F.struct(F.lit(h).alias("lag_hours"), F.sum("next").over(in_time.rangeBetween(h * 3600, h * 3600)).alias("b"))
        for h in range(-most, most + 1)
    ])
    a, b = F.col("a"), F.col("b")
    sums = (
        both.withColumn("shifted", shifted).where(a.isNotNull()).select("trp_id", "a", F.inline("shifted")).where(b.isNotNull())
        .groupBy("trp_id", "lag_hours")
        .agg(
            F.count(F.lit(1)).alias("n_hours"), F.sum(a).alias("a"), F.sum(b).alias("b"),
            F.sum(a * b).alias("ab"), F.sum(a * a).alias("aa"), F.sum(b * b).alias("bb"),
        )
        .where(F.col("n_hours") >= least_hours)
    )

    def common(product: str, x: str, y: str) -> Column:
        n, total, first, second = (F.col(c).cast("decimal(19,0)") for c in ("n_hours", product, x, y))
        return (n * total - first * second).cast("double")

    varying = sums.select(
        "trp_id", "lag_hours", "n_hours", common("ab", "a", "b").alias("ab"), common("aa", "a", "a").alias("aa"), common("bb", "b", "b").alias("bb")
    ).where((F.col("aa") > 0) & (F.col("bb") > 0))
    correlation = F.col("ab") / (F.sqrt("aa") * F.sqrt("bb"))
    # Rounding makes equal correlations equal whatever their last digits are.
    rank = F.struct(-F.round(correlation, 12), F.abs("lag_hours"), "lag_hours")
    best = varying.groupBy("trp_id").agg(F.min_by(F.struct("lag_hours", correlation.alias("correlation"), "n_hours"), rank).alias("best"))
    return pairs.join(best, "trp_id", "left").select("road_category_and_number", "trp_id", "next_trp_id", "best.*")


# ------------------------------------------------------------------------ queries

def hourly_volume_quantile_store(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Store a small summary of hourly volumes per point and month, and answer years and summers from it."""
    store = OutputStore(spark, out_root)
    store.save("hourly_volume_sketches", build_volume_sketches(point_hours_of(Tables(spark, data_dir).hourly_counts)))
    return build_volume_quantiles(store.load("hourly_volume_sketches"))


def neighbour_point_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many hours later traffic reaches the next counting point; a lag between close points betrays a wrong clock."""
    t = Tables(spark, data_dir)
    ensure_checkpoint_dir(spark)
    # Cut here, as both the choice of points and their series need the hours.
    hours = point_hours_of(t.hourly_counts).checkpoint()
    counted = t.points.join(hours.select("trp_id").distinct(), "trp_id", "left_semi")
    return build_neighbour_lag(build_next_points(counted), hours)
