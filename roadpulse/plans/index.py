"""Volume-weighted year-on-year change indexes.

The core measure is a ratio of sums: ``100 * (sum calculation / sum base - 1)``
with the two sums skipping NULLs independently.  Month and season columns are
computed in one conditional aggregation per grain, so every table below is one
pruned scan, one partial aggregation and one small shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.config import DEFAULTS, MONTH_NAMES_NO, SECTION_CAPTION_PREFIX, SUMMER_MONTHS
from roadpulse.functions.columns import (
    index_period,
    null_skipping_sum,
    volume_index,
    volume_index_from_sums,
)
from roadpulse.plans.catalog import (
    build_curated_catalog,
    build_point_catalog,
    build_points_on_roads,
    build_road_names,
)
from roadpulse.sources.tables import Tables
from roadpulse.sources.tables import scan_point_index as read_point_index

SUMMER_POINT_INDEX_COLUMNS = [
    "trp_id", "year", "month", "index_total", "index_total_p", "base_volume",
    "calculation_volume", "road_id",
]


def monthly_point_index(
    point_index: DataFrame,
    years: Sequence[int] | None,
    months: Sequence[int] = SUMMER_MONTHS,
    day_types: Sequence[str] = ("ALL",),
    period: str = "month",
) -> DataFrame:
    """Point index rows of the given years, months, day types and period (pushed to the scan)."""
    cond = (
        F.col("month").isin(list(months))
        & F.col("day_type").isin(list(day_types))
        & (F.col("period") == period)
    )
    if years is not None:
        cond = cond & F.col("year").isin(list(years))
    return point_index.where(cond)


def build_summer_point_index(
    point_index: DataFrame, on_roads: DataFrame, years: Sequence[int] = DEFAULTS.index_years
) -> DataFrame:
    """Summer monthly indexes of the points on roads, tagged with each point's road."""
    rows = monthly_point_index(point_index, years)
    return rows.join(on_roads.select("trp_id", "road_id"), "trp_id", "inner").select(
        *SUMMER_POINT_INDEX_COLUMNS
    )


def month_index_columns(months: Sequence[int] = SUMMER_MONTHS) -> list:
    """Conditional aggregates: the volume index of each month's rows, named in Norwegian.

    A month without rows, or whose base sum is 0, gives NULL.
    """
    cols = []
    for m in months:
        in_month = F.col("month") == m
        base = F.coalesce(F.sum(F.when(in_month, F.col("base_volume"))), F.lit(0))
        calc = F.coalesce(F.sum(F.when(in_month, F.col("calculation_volume"))), F.lit(0))
        cols.append(volume_index_from_sums(base, calc).alias(MONTH_NAMES_NO[m - 1]))
    return cols


def build_index_table(summer_index: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key and year: ``index_period``, one index column per summer month, and ``summer``."""
    agg = summer_index.groupBy(*keys, "year").agg(
        *month_index_columns(), volume_index().alias("summer")
    )
    return agg.select(*keys, index_period("year").alias("index_period"), "juni", "juli", "august", "summer")


def build_season_index(summer_index: DataFrame) -> DataFrame:
    """Whole-summer volume index per road and year."""
    return summer_index.groupBy("road_id", "year").agg(volume_index().alias("summer"))


def build_road_index_report(summer_index: DataFrame, roads: DataFrame) -> DataFrame:
    """The flagship table: monthly and whole-summer change per named road."""
    table = build_index_table(summer_index, ["road_id"])
    return table.join(roads.select("road_id", "road_name"), "road_id", "inner").select(
        "road_name", "index_period", "juni", "juli", "august", "summer"
    )


def _summer_index(t: Tables, years: Sequence[int] = DEFAULTS.index_years) -> DataFrame:
    catalog = build_point_catalog(t.points, None)
    on_roads = build_points_on_roads(catalog, t.road_links)
    return build_summer_point_index(t.point_index, on_roads, years)


# ------------------------------------------------------------------------ queries

def scan_point_index(
    spark: SparkSession, data_dir: str, years: Sequence[int] = DEFAULTS.index_years
) -> DataFrame:
    """Published point indexes of the tourist-road points for the given years."""
    t = Tables(spark, data_dir)
    on_roads = build_points_on_roads(build_point_catalog(t.points, None), t.road_links)
    return read_point_index(spark, data_dir, list(years), on_roads)


def summer_point_index(
    spark: SparkSession, data_dir: str, years: Sequence[int] = DEFAULTS.index_years
) -> DataFrame:
    """Summer monthly point indexes of the tourist-road points, tagged with the road."""
    return _summer_index(Tables(spark, data_dir), years)


def road_index_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume index per road and year with one column per summer month."""
    summer = _summer_index(Tables(spark, data_dir))
    agg = summer.groupBy("road_id", "year").agg(*month_index_columns())
    return agg.select("road_id", index_period("year").alias("index_period"), "juni", "juli", "august")


def road_index_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-summer volume index per road and year, from summed volumes."""
    season = build_season_index(_summer_index(Tables(spark, data_dir)))
    return season.select("road_id", index_period("year").alias("index_period"), "summer")


def road_index_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly and summer change per named road, unrounded (no outputs written)."""
    t = Tables(spark, data_dir)
    return build_road_index_report(_summer_index(t), t.roads)


def network_index_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly and summer change over all tourist-road points together."""
    return build_index_table(_summer_index(Tables(spark, data_dir)), [])


def index_with_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """All four grains in one pass: road-month, road-season, network-month, network-season."""
    summer = _summer_index(Tables(spark, data_dir))
    b = null_skipping_sum("base_volume")
    c = null_skipping_sum("calculation_volume")
    grouped = summer.groupingSets(
        [["road_id", "year", "month"], ["road_id", "year"], ["year", "month"], ["year"]],
        "road_id", "year", "month",
    )
    return grouped.agg(
        b.alias("base_volume"),
        c.alias("calculation_volume"),
        F.count(F.lit(1)).alias("n_rows"),
    ).select(
        "road_id", "year", "month", "base_volume", "calculation_volume", "n_rows",
        volume_index_from_sums("base_volume", "calculation_volume").alias("index_p"),
    )


def build_index_contributions(summer_index: DataFrame, on_roads: DataFrame) -> DataFrame:
    """Percentage points that each point adds to its road's summer change, with its one-sided months."""
    one_sided = F.col("base_volume").isNull() != F.col("calculation_volume").isNull()
    points = summer_index.groupBy("road_id", "year", "trp_id").agg(
        null_skipping_sum("base_volume").alias("base_volume"),
        null_skipping_sum("calculation_volume").alias("calculation_volume"),
        F.count_if(one_sided).alias("one_sided_months"),
    )
    base = F.sum("base_volume").over(Window.partitionBy("road_id", "year"))
    added = (F.col("calculation_volume") - F.col("base_volume")).cast("double")
    return (
        points.withColumn("contribution", F.when(base != 0, F.lit(100.0) * added / base))
        .join(on_roads.select("trp_id", "label"), "trp_id")
        .select("road_id", "year", "trp_id", "label", "base_volume", "calculation_volume", "contribution", "one_sided_months")
    )


def mark_distorting_rows(summer_index: DataFrame, twins: DataFrame) -> DataFrame:
    """Adds ``reason``: ``double`` for a site's second id, ``incomparable`` without two volumes, else NULL."""
    second = twins.select(F.col("twin_trp_id").alias("_twin")).distinct()
    base, calculation = F.col("base_volume"), F.col("calculation_volume")
    reason = F.when(F.col("_twin").isNotNull(), "double").when(
        base.isNull() | (base == 0) | calculation.isNull(), "incomparable"
    )
    return summer_index.join(second, F.col("trp_id") == F.col("_twin"), "left").withColumn("reason", reason).drop("_twin")


def build_corrected_index(marked: DataFrame, roads: DataFrame) -> DataFrame:
    """Summer change per road and year from all rows, and from those without a ``reason`` to leave them out."""
    kept = F.col("reason").isNull()
    table = marked.groupBy("road_id", "year").agg(
        volume_index().alias("published_change"),
        volume_index_from_sums(
            F.sum(F.when(kept, F.col("base_volume"))), F.sum(F.when(kept, F.col("calculation_volume")))
        ).alias("corrected_change"),
        F.count_if(F.col("reason") == "double").alias("double_rows"),
        F.count_if(F.col("reason") == "incomparable").alias("incomparable_rows"),
    )
    return table.join(roads.select("road_id", "road_name"), "road_id", "left").select(
        "road_id", "year", "road_name", "published_change", "corrected_change", "double_rows", "incomparable_rows"
    )


def road_index_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every counting point adds to its road's summer change."""
    t = Tables(spark, data_dir)
    on_roads = build_points_on_roads(build_point_catalog(t.points, None), t.road_links)
    return build_index_contributions(build_summer_point_index(t.point_index, on_roads), on_roads)


def build_curated_point_index(
    point_index: DataFrame, curated_catalog: DataFrame, years: Sequence[int] = DEFAULTS.curated_years
) -> DataFrame:
    rows = monthly_point_index(point_index, years)
    return rows.join(curated_catalog.select("trp_id"), "trp_id", "left_semi").select(
        "trp_id", "year", "month", F.col("index_total_p").alias("index"),
        "base_volume", "calculation_volume",
    )


def curated_point_index(
    spark: SparkSession, data_dir: str, years: Sequence[int] = DEFAULTS.curated_years
) -> DataFrame:
    """Summer monthly indexes of the hand-picked points, without a road tag."""
    t = Tables(spark, data_dir)
    catalog = build_curated_catalog(build_point_catalog(t.points, None), t.curated_points)
    return build_curated_point_index(t.point_index, catalog, years)


def chained_index(
    spark: SparkSession,
    data_dir: str,
    years: Sequence[int] = DEFAULTS.compare_years,
    month: int = 7,
    day_type: str = "ALL",
    period: str = "month",
) -> DataFrame:
    """Change since a reference year by chaining yearly indexes, for points indexed every year."""
    rows = monthly_point_index(Tables(spark, data_dir).point_index, years, [month], [day_type], period)
    p = F.col("index_total_p")
    per_point = rows.where(p.isNotNull()).groupBy("trp_id").agg(
        F.countDistinct("year").alias("_n"),
        F.product(F.lit(1.0) + p / F.lit(100.0)).alias("_chain"),
    )
    return per_point.where(F.col("_n") == len(set(years))).select(
        "trp_id", F.bround(F.lit(100.0) * (F.col("_chain") - F.lit(1.0)), 1).alias("index")
    )


def county_index_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume-weighted summer index per county and year over all catalogued points."""
    t = Tables(spark, data_dir)
    catalog = build_point_catalog(t.points, None).select("trp_id", "county_name")
    rows = monthly_point_index(t.point_index, None).join(catalog, "trp_id", "inner")
    return rows.groupBy("county_name", "year").agg(
        F.countDistinct("trp_id").alias("n_points"), volume_index().alias("summer")
    ).select("county_name", index_period("year").alias("index_period"), "n_points", "summer")


def day_type_road_index(
    spark: SparkSession, data_dir: str, years: Sequence[int] = DEFAULTS.index_years
) -> DataFrame:
    """Summer index per road and year, separately for weekdays and weekends."""
    t = Tables(spark, data_dir)
    on_roads = build_points_on_roads(build_point_catalog(t.points, None), t.road_links)
    rows = monthly_point_index(t.point_index, years, day_types=("WEEKDAY", "WEEKEND")).join(
        on_roads.select("trp_id", "road_id"), "trp_id", "inner"
    )
    return rows.groupBy("road_id", "year", "day_type").agg(volume_index().alias("summer")).select(
        "road_id", index_period("year").alias("index_period"), "day_type", "summer"
    )


def year_to_date_network_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network year-to-date index per year and month from published year-to-date volumes."""
    t = Tables(spark, data_dir)
    catalog = build_point_catalog(t.points, None).select("trp_id")
    rows = t.point_index.where(
        (F.col("day_type") == "ALL") & (F.col("period") == "year_to_date")
    ).join(catalog, "trp_id", "left_semi")
    return rows.groupBy("year", "month").agg(
        F.countDistinct("trp_id").alias("n_points"),
        null_skipping_sum("base_volume").alias("base_volume"),
        null_skipping_sum("calculation_volume").alias("calculation_volume"),
    ).withColumn("index_p", volume_index_from_sums("base_volume", "calculation_volume"))


def build_point_index_quarantine(point_index: DataFrame, points: DataFrame) -> DataFrame:
    """One row per index key and failed rule, with the number of failing rows."""
    key = ["trp_id", "year", "month", "day_type", "period"]
    known = points.select("trp_id").distinct().withColumn("_known", F.lit(True))
    b, c, p = F.col("base_volume"), F.col("calculation_volume"), F.col("index_total_p")
    expected = F.lit(100.0) * (c.cast("double") / b.cast("double") - F.lit(1.0))
    rows = point_index.join(known, "trp_id", "left")
    rules = [
        ("repeat", F.count(F.lit(1)).over(Window.partitionBy(*key)) > 1),
        ("unknown_point", F.col("_known").isNull()),
        ("zero_base", b == 0),
        ("missing_volume", b.isNull() | c.isNull()),
        ("inconsistent", b.isNotNull() & c.isNotNull() & (b > 0) & (F.abs(p - F.when(b > 0, expected)) > 0.01)),
        (
            "unknown_category",
            ~F.col("day_type").isin("ALL", "WEEKDAY", "WEEKEND") | ~F.col("period").isin("month", "year_to_date"),
        ),
    ]
    flagged = rows.select(
        *key, F.array(*[F.when(cond, F.lit(r)) for r, cond in rules]).alias("_reasons")
    )
    return (
        flagged.select(*key, F.explode(F.array_compact("_reasons")).alias("reason"))
        .groupBy(*key, "reason")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def build_road_report_sections(
    index_table: DataFrame, road_names_df: DataFrame, road: str | None = None
) -> DataFrame:
    """The road index table split into numbered, captioned report sections."""
    sections = index_table.join(
        road_names_df.select("road_name", F.col("name_rank").alias("section")), "road_name", "inner"
    ).select(
        "section",
        "road_name",
        F.concat(F.lit(SECTION_CAPTION_PREFIX), F.col("road_name"), F.lit(".")).alias("caption"),
        "index_period", "juni", "juli", "august", "summer",
    )
    if road is not None:
        sections = sections.where(F.col("road_name") == road)
    return sections


def road_report_sections(spark: SparkSession, data_dir: str, road: str | None = None) -> DataFrame:
    """Numbered report sections of the road index table, one per road in name order."""
    t = Tables(spark, data_dir)
    table = build_road_index_report(_summer_index(t), t.roads)
    return build_road_report_sections(table, build_road_names(t.roads), road)
