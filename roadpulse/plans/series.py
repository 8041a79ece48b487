"""Quality-gated monthly MDT series with explicit gaps.

A point-month passes the quality gate when its coverage is strictly above the
minimum (NULL fails).  The gap grid crosses the ids with the years and the
months *observed among the gated facts* (not a calendar), and every missing
point-month becomes a NULL row.  The grid's calendar is a bounded summary (at
most the requested years times the months seen), read back once and generated
per id with ``explode``, so the series needs no cross join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.config import DEFAULTS, MONTH_NAMES_NO, SUMMER_MONTHS
from roadpulse.functions.columns import days_in_month, month_anchor, month_short
from roadpulse.operators.relational import attach_scalars, explicit_grid
from roadpulse.plans.catalog import (
    build_curated_catalog,
    build_point_catalog,
    build_points_on_roads,
)
from roadpulse.plans.index import build_season_index, build_summer_point_index
from roadpulse.sources.tables import Tables
from roadpulse.sources.tables import scan_monthly_traffic as read_monthly


def gated_facts(
    monthly: DataFrame,
    years: Sequence[int] | None = None,
    min_coverage: float = DEFAULTS.min_coverage,
    ids: DataFrame | None = None,
) -> DataFrame:
    """Distinct monthly rows with coverage strictly above ``min_coverage``."""
    cond = F.col("coverage") > F.lit(float(min_coverage))
    if years is not None:
        cond = cond & F.col("year").isin(list(years))
    gated = monthly.where(cond)
    if ids is not None:
        gated = gated.join(ids.select("trp_id"), "trp_id", "left_semi")
    return gated.distinct()


def build_dense_monthly(
    monthly: DataFrame,
    ids: DataFrame,
    years: Sequence[int] = DEFAULTS.series_years,
    min_coverage: float = DEFAULTS.min_coverage,
) -> DataFrame:
    """One row per id x observed year x observed month; MDT or NULL."""
    gated = gated_facts(monthly, years, min_coverage, ids)
    cal = gated.agg(
        F.array_sort(F.collect_set("year")).alias("y"), F.array_sort(F.collect_set("month")).alias("m")
    ).collect()[0]
    grid = explicit_grid(
        ids.select("trp_id").distinct(),
        [("year", list(cal["y"] or []), "int"), ("month", list(cal["m"] or []), "int")],
    )
    return grid.join(
        gated.select("trp_id", "year", "month", "mdt"), ["trp_id", "year", "month"], "left"
    ).select("trp_id", "year", "month", "mdt")


def build_road_traffic_series(monthly: DataFrame, on_roads: DataFrame, **kw) -> DataFrame:
    dense = build_dense_monthly(monthly, on_roads, **kw)
    return dense.join(on_roads.select("trp_id", "road_name", "label"), "trp_id", "inner").select(
        "road_name", "trp_id", "label", "year", "month", month_anchor("month").alias("month_object"), "mdt"
    )


def build_curated_series(
    monthly: DataFrame, curated_catalog: DataFrame, years: Sequence[int] = DEFAULTS.curated_years, **kw
) -> DataFrame:
    dense = build_dense_monthly(monthly, curated_catalog, years=years, **kw)
    return dense.join(curated_catalog, "trp_id", "inner").select(
        "trp_id", "label", "nearby_name", "year", "month", month_anchor("month").alias("month_object"), "mdt"
    )


def build_summer_mdt_extract(
    series: DataFrame, years: Sequence[int] = DEFAULTS.compare_years, months: Sequence[int] = (6, 7, 8)
) -> DataFrame:
    """Summer months of the road series with report headers."""
    return series.where(F.col("year").isin(list(years)) & F.col("month").isin(list(months))).select(
        F.col("road_name").alias("Turistveg"),
        F.col("label").alias("Veg_og_punkt"),
        F.col("year").alias("Ar"),
        month_short("month").alias("Maned"),
        F.col("mdt").alias("MDT"),
    )


def _on_roads(t: Tables) -> DataFrame:
    return build_points_on_roads(build_point_catalog(t.points, None), t.road_links)


def _curated(t: Tables) -> DataFrame:
    return build_curated_catalog(build_point_catalog(t.points, None), t.curated_points)


# ------------------------------------------------------------------------ queries

def scan_monthly_traffic(
    spark: SparkSession, data_dir: str, years: Sequence[int] = DEFAULTS.series_years
) -> DataFrame:
    """Published monthly traffic of the tourist-road points for the given years."""
    t = Tables(spark, data_dir)
    return read_monthly(spark, data_dir, list(years), _on_roads(t))


def dense_monthly_traffic(
    spark: SparkSession,
    data_dir: str,
    years: Sequence[int] = DEFAULTS.series_years,
    min_coverage: float = DEFAULTS.min_coverage,
) -> DataFrame:
    """Quality-gated monthly MDT of the tourist-road points with explicit NULL gaps."""
    t = Tables(spark, data_dir)
    return build_dense_monthly(t.monthly_traffic, _on_roads(t), years, min_coverage)


def road_traffic_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled monthly series per tourist-road point, months also anchored in 2000."""
    t = Tables(spark, data_dir)
    return build_road_traffic_series(t.monthly_traffic, _on_roads(t))


def summer_mdt_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summer MDT rows of the road points for two summers, with report headers."""
    return build_summer_mdt_extract(road_traffic_series(spark, data_dir))


def curated_traffic_series(
    spark: SparkSession, data_dir: str, years: Sequence[int] = DEFAULTS.curated_years
) -> DataFrame:
    """Gap-explicit monthly series of the hand-picked points, with their nearby place."""
    t = Tables(spark, data_dir)
    return build_curated_series(t.monthly_traffic, _curated(t), years)


def monthly_traffic_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """MDT per tourist-road point and year, one column per month from January to August."""
    t = Tables(spark, data_dir)
    on_roads = _on_roads(t)
    dense = build_dense_monthly(t.monthly_traffic, on_roads).where(F.col("year").isNotNull())
    wide = dense.groupBy("trp_id", "year").agg(
        *[F.max(F.when(F.col("month") == m, F.col("mdt"))).alias(MONTH_NAMES_NO[m - 1]) for m in range(1, 9)]
    )
    return wide.join(
        on_roads.select("trp_id", "road_name", "name", "road_category_and_number"), "trp_id", "inner"
    ).select("road_name", "trp_id", "name", "road_category_and_number", "year", *MONTH_NAMES_NO[:8])


def build_profile(series: DataFrame, keep: Sequence[str], road: str | None = None) -> DataFrame:
    """Chart data: anchored month, year as text, MDT with gaps, and the series' month range.

    The range is taken over the whole series before any road restriction.
    """
    bounds = series.agg(
        F.min("month_object").alias("min_month"), F.max("month_object").alias("max_month")
    )
    rows = series
    if road is not None:
        rows = rows.where(F.col("road_name") == road)
    rows = rows.select(*keep, "month_object", F.col("year").cast("string").alias("year"), "mdt")
    return attach_scalars(rows, bounds)


def seasonal_profile(spark: SparkSession, data_dir: str, road: str | None = None) -> DataFrame:
    """Data behind the per-road bar charts."""
    return build_profile(road_traffic_series(spark, data_dir), ["road_name", "trp_id", "label"], road)


def curated_seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data behind the chart of hand-picked points."""
    return build_profile(curated_traffic_series(spark, data_dir), ["trp_id", "label", "nearby_name"])


def point_year_over_year_mdt(
    spark: SparkSession, data_dir: str, min_coverage: float = DEFAULTS.min_coverage
) -> DataFrame:
    """Change of gated MDT against the same month a year earlier, per point."""
    gated = gated_facts(Tables(spark, data_dir).monthly_traffic, None, min_coverage)
    w = Window.partitionBy("trp_id", "month").orderBy("year")
    prev_year = F.lag("year").over(w)
    prev = F.when(prev_year == F.col("year") - 1, F.lag("mdt").over(w))
    out = gated.select("trp_id", "year", "month", "mdt", prev.alias("prev_mdt"))
    change = F.when(
        F.col("prev_mdt") != 0, F.lit(100.0) * (F.col("mdt") / F.col("prev_mdt") - F.lit(1.0))
    )
    return out.withColumn("change_pct", change)


def build_annual_average(gated: DataFrame) -> DataFrame:
    """AADT of the point-years that have all twelve monthly values, weighted by month length."""
    year_days = F.datediff(
        F.make_date(F.col("year") + 1, F.lit(1), F.lit(1)), F.make_date("year", F.lit(1), F.lit(1))
    )
    return (
        gated.groupBy("trp_id", "year")
        .agg(
            F.countDistinct("month").alias("_n"),
            F.sum(F.col("mdt") * days_in_month("year", "month")).alias("_vehicles"),
        )
        .where(F.col("_n") == 12)
        .select("trp_id", "year", (F.col("_vehicles") / year_days).alias("aadt"))
    )


def usable_months(monthly: DataFrame, min_coverage: float = DEFAULTS.min_coverage) -> DataFrame:
    """Gated facts of all years that have an MDT and name a calendar month."""
    return gated_facts(monthly, None, min_coverage).where(F.col("mdt").isNotNull() & F.col("month").between(1, 12))


def annual_average_daily_traffic(
    spark: SparkSession, data_dir: str, min_coverage: float = DEFAULTS.min_coverage
) -> DataFrame:
    """AADT per point and year from twelve gated monthly MDT values, weighted by month length."""
    return build_annual_average(usable_months(Tables(spark, data_dir).monthly_traffic, min_coverage))


def top_busiest_points_network(
    spark: SparkSession,
    data_dir: str,
    year: int = DEFAULTS.pick_year,
    month: int = DEFAULTS.pick_month,
    k: int = 10,
    min_coverage: float = DEFAULTS.min_coverage,
) -> DataFrame:
    """The k busiest catalogued points of the network by gated MDT in one month, ties kept.

    A global ranking: Spark keeps only each partition's top k (with ties)
    before the single-partition step, so the final sort sees few rows.
    """
    t = Tables(spark, data_dir)
    catalog = build_point_catalog(t.points, None).select("trp_id", "name", "county_name")
    cands = gated_facts(t.monthly_traffic, [year], min_coverage).where(
        (F.col("month") == month) & F.col("mdt").isNotNull()
    )
    ranked = cands.join(catalog, "trp_id", "inner").withColumn(
        "rank", F.rank().over(Window.orderBy(F.col("mdt").desc())).cast("int")
    )
    return ranked.where(F.col("rank") <= k).select("trp_id", "name", "county_name", "mdt", "rank")


def build_monthly_quarantine(monthly: DataFrame, points: DataFrame) -> DataFrame:
    """One row per point-month and failed rule with the number of failing rows."""
    key = ["trp_id", "year", "month"]
    known = points.select("trp_id").distinct().withColumn("_known", F.lit(True))
    rows = monthly.join(known, "trp_id", "left")
    cov, mdt = F.col("coverage"), F.col("mdt")
    rules = [
        ("repeat", F.count(F.lit(1)).over(Window.partitionBy(*key)) > 1),
        ("unknown_point", F.col("_known").isNull()),
        ("low_coverage", cov.isNull() | (cov <= 50)),
        ("no_mdt", mdt.isNull()),
        ("out_of_range", ~F.col("month").between(1, 12) | (mdt < 0) | ~cov.between(0, 100)),
    ]
    flagged = rows.select(*key, F.array(*[F.when(c, F.lit(r)) for r, c in rules]).alias("_r"))
    return (
        flagged.select(*key, F.explode(F.array_compact("_r")).alias("reason"))
        .groupBy(*key, "reason")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def build_road_summer_mdt(series: DataFrame, on_roads: DataFrame, roads: DataFrame, season: DataFrame) -> DataFrame:
    """Mean summer MDT over a road's points per year, beside the road's summer change.

    A point counts in a year only with all of the summer's months.
    """
    summer = series.where(F.col("year").isNotNull()).join(on_roads.select("trp_id", "road_id"), "trp_id")
    in_summer = F.when(F.col("month").isin(list(SUMMER_MONTHS)), F.col("mdt"))
    points = summer.groupBy("road_id", "year", "trp_id").agg(
        F.when(F.count(in_summer) == len(SUMMER_MONTHS), F.avg(in_summer)).alias("mdt")
    )
    levels = points.groupBy("road_id", "year").agg(F.count("mdt").alias("n_points"), F.avg("mdt").alias("mean_mdt"))
    return (
        levels.join(roads.select("road_id", "road_name"), "road_id", "left").join(season, ["road_id", "year"], "left")
        .select("road_id", "road_name", "year", "n_points", "mean_mdt", F.col("summer").alias("summer_index"))
    )


def road_summer_mdt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tourist road's traffic level per summer, beside its change."""
    t = Tables(spark, data_dir)
    on_roads = _on_roads(t)
    season = build_season_index(build_summer_point_index(t.point_index, on_roads))
    return build_road_summer_mdt(build_road_traffic_series(t.monthly_traffic, on_roads), on_roads, t.roads, season)
