"""Long-term traffic: yearly levels, lasting shifts, and change weighted by road length."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.config import DEFAULTS, SUMMER_MONTHS
from roadpulse.functions.columns import volume_index_from_sums
from roadpulse.plans.catalog import build_point_catalog, build_points_on_roads
from roadpulse.plans.index import build_summer_point_index
from roadpulse.plans.series import build_annual_average, usable_months
from roadpulse.sources.tables import Tables


def build_annual_estimates(facts: DataFrame, on_roads: DataFrame) -> DataFrame:
    """AADT of every point and year with a usable month; incomplete years follow a seasonal pattern.

    A month's factor is its mean share of the yearly average in complete point-years, learned
    apart for points on tourist roads and for all others.  An incomplete year is the sum of
    its months divided by the sum of their factors.  Where a group has no complete year, the
    estimate is NULL.
    """
    tourist = on_roads.select("trp_id", F.lit(True).alias("tourist"))
    months = (
        facts.join(build_annual_average(facts), ["trp_id", "year"], "left").join(tourist, "trp_id", "left")
        .withColumn("tourist", F.coalesce("tourist", F.lit(False)))
    )
    factors = (
        months.where(F.col("aadt") > 0).groupBy("tourist", "month").agg(F.avg(F.col("mdt") / F.col("aadt")).alias("factor"))
    )
    estimate = F.sum("mdt") / F.nullif(F.sum("factor"), F.lit(0.0))
    return (
        months.join(factors, ["tourist", "month"], "left").groupBy("trp_id", "year")
        .agg(F.count(F.lit(1)).alias("n_months"), F.first("aadt").alias("complete"), estimate.alias("estimate"))
        .select(
            "trp_id", "year", "n_months", F.coalesce("complete", "estimate").alias("aadt"),
            F.col("complete").isNull().alias("estimated"),
        )
    )


def segment_numbers(values: np.ndarray, least: int, penalty: float) -> np.ndarray:
    """Number (from 1) of each value's segment in the cheapest cut of a series.

    Segments hold at least ``least`` values.  A cut of the series costs its squared
    differences from the segments' means and ``penalty`` per cut; of equally cheap ones, the
    one with fewer cuts wins, then the one with the earlier cuts.
    """
    n = len(values)
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (values, values**2))
    # Cheapest way to segment what follows each position; no cut is paid for at the end.
    cost, cuts, following = np.full(n + 1, -penalty), np.full(n + 1, -1), np.full(n + 1, n)
    for start in range(n - least, -1, -1):
        ends = np.append(np.arange(start + least, n - least + 1), n)
        spread = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)
        total = spread + penalty + cost[ends]
        equal = np.flatnonzero(total <= total.min() + 1e-9)
        best = equal[np.argmin(cuts[ends[equal]])]
        cost[start], cuts[start], following[start] = total[best], cuts[ends[best]] + 1, ends[best]
    numbers, start, number = np.zeros(n, dtype=np.int32), 0, 1
    while start < n:
        numbers[start : following[start]] = number
        start, number = following[start], number + 1
    return numbers


def build_level_shifts(facts: DataFrame, least: int = 12, penalty: float = 0.3) -> DataFrame:
    """Stretches of months on one traffic level per point, and the change from each to the next.

    Levels are compared on a log scale after each calendar month's own mean is taken off, so
    neither the season nor the size of a point matters.  A point's months are few, so its
    whole series is cut at once; points with fewer than ``least`` months give no row.
    """

    @F.pandas_udf("array<int>")
    def segments(series: pd.Series) -> pd.Series:
        return series.map(lambda values: segment_numbers(np.asarray(values, dtype=float), least, penalty))

    log = F.ln("mdt")
    positive = facts.where(F.col("mdt") > 0)
    level = positive.withColumn("x", log - F.avg(log).over(Window.partitionBy("trp_id", "month")))
    series = (
        level.groupBy("trp_id").agg(F.sort_array(F.collect_list(F.struct("year", "month", "mdt", "x"))).alias("facts"))
        .where(F.size("facts") >= least)
        .withColumn("segments", segments("facts.x"))
    )
    month = F.make_date("fact.year", "fact.month", F.lit(1))
    means = (
        series.select("trp_id", F.inline(F.arrays_zip(F.col("facts").alias("fact"), F.col("segments").alias("segment"))))
        .toDF("trp_id", "fact", "segment").groupBy("trp_id", "segment")
        .agg(
            F.min(month).alias("first_month"), F.max(month).alias("last_month"), F.count(F.lit(1)).alias("n_months"),
            F.avg("fact.mdt").alias("mean_mdt"), F.avg("fact.x").alias("level"),
        )
    )
    before = F.lag("level").over(Window.partitionBy("trp_id").orderBy("segment"))
    return means.withColumn("shift_pct", 100 * F.expm1(F.col("level") - before)).drop("level")


def _balanced(rounds: int, tolerance: float):
    """Function that fits one year's cells of points to the lengths of roads and counties in turn."""

    def fit(cells: pd.DataFrame) -> pd.DataFrame:
        road, county = (pd.factorize(cells[c], use_na_sentinel=False)[0] for c in ("road_id", "county_geono"))
        weight = cells["stretch"].to_numpy(dtype=float)
        road_length, county_length = (cells[c].to_numpy(dtype=float) for c in ("road_length", "county_length"))
        for _ in range(rounds):
            weight = weight * road_length / np.bincount(road, weight)[road]
            weight = weight * county_length / np.bincount(county, weight)[county]
        met = np.abs(np.bincount(road, weight)[road] - road_length) <= tolerance * road_length
        return cells[["year", "n", "base", "calculation"]].assign(
            weighted_base=cells["long_base"] * weight / cells["stretch"],
            weighted_calculation=cells["long_calculation"] * weight / cells["stretch"],
            met=met,
        )

    return fit


def build_vehicle_km_index(
    on_roads: DataFrame, summer_index: DataFrame, rounds: int = 100, tolerance: float = 0.01
) -> DataFrame:
    """Summer change in vehicle-kilometres per year, beside the change without weights.

    A point stands for its share of its road's length.  Points lack data in some years, so each
    year's weights are fitted to the full lengths of roads and counties in turn.  All points
    of one road and county share their factor: the fit needs one row per such pair, not per point.
    ``lengths_met`` tells whether every road's weights end within ``tolerance`` of its length.
    """
    points = on_roads.where(F.col("road_length_m") > 0).select(
        "trp_id", "road_id", "county_geono",
        (F.col("road_length_m") / F.count(F.lit(1)).over(Window.partitionBy("road_id"))).alias("stretch"),
    )

    def length(column: str) -> Column:
        return F.sum("stretch").over(Window.partitionBy(column))

    points = points.withColumns({"road_length": length("road_id"), "county_length": length("county_geono")})
    base, calculation = F.col("base_volume"), F.col("calculation_volume")
    usable = base.isNotNull() & calculation.isNotNull() & (base != 0)
    summers = (
        summer_index.groupBy("trp_id", "year")
        .agg(
            F.countDistinct("month").alias("months"), F.bool_and(usable).alias("usable"),
            F.sum(base).alias("base"), F.sum(calculation).alias("calculation"),
        )
        .where(F.col("usable") & (F.col("months") == len(SUMMER_MONTHS)))
    )
    cells = summers.join(points, "trp_id").groupBy("year", "road_id", "county_geono", "road_length", "county_length").agg(
        F.count(F.lit(1)).alias("n"), F.sum("stretch").alias("stretch"),
        F.sum("base").alias("base"), F.sum("calculation").alias("calculation"),
        F.sum(F.col("stretch") * F.col("base")).alias("long_base"),
        F.sum(F.col("stretch") * F.col("calculation")).alias("long_calculation"),
    )
    fitted = cells.groupBy("year").applyInPandas(
        _balanced(rounds, tolerance),
        "year int, n long, base long, calculation long, weighted_base double, weighted_calculation double, met boolean",
    )
    return fitted.groupBy("year").agg(
        F.sum("n").alias("n_points"),
        volume_index_from_sums(F.sum("weighted_base"), F.sum("weighted_calculation")).alias("vehicle_km_change"),
        volume_index_from_sums(F.sum("base"), F.sum("calculation")).alias("unweighted_change"),
        F.bool_and("met").alias("lengths_met"),
    )


# ------------------------------------------------------------------------ queries

def _on_roads(tables: Tables) -> DataFrame:
    return build_points_on_roads(build_point_catalog(tables.points, None), tables.road_links)


def annual_traffic_estimates(
    spark: SparkSession, data_dir: str, min_coverage: float = DEFAULTS.min_coverage
) -> DataFrame:
    """Annual average daily traffic for each point and year with any usable month."""
    t = Tables(spark, data_dir)
    return build_annual_estimates(usable_months(t.monthly_traffic, min_coverage), _on_roads(t))


def traffic_level_shifts(spark: SparkSession, data_dir: str, min_coverage: float = DEFAULTS.min_coverage) -> DataFrame:
    """Lasting shifts in each point's traffic level, such as after a road opening or a new detector."""
    return build_level_shifts(usable_months(Tables(spark, data_dir).monthly_traffic, min_coverage))


def vehicle_km_index(spark: SparkSession, data_dir: str, years: Sequence[int] = DEFAULTS.index_years) -> DataFrame:
    """Summer change over all tourist roads in which long roads count more than roads with many points."""
    t = Tables(spark, data_dir)
    on_roads = _on_roads(t)
    return build_vehicle_km_index(on_roads, build_summer_point_index(t.point_index, on_roads, years))
