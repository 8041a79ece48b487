"""Busiest points per road and the summer tables of selected points.

Selections rank within a road name (ties kept, NULL never wins) using a
window per road, which Spark limits per partition before the shuffle.  Two
populations share one implementation: each road's busiest summer point, and
the hand-picked points on other holiday roads.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.config import AREA_TYPE_CURATED, AREA_TYPE_ROAD, DEFAULTS, SUMMER_MONTHS
from roadpulse.functions.columns import month_short, strict_mean, volume_index
from roadpulse.operators.relational import top_per_group
from roadpulse.plans.catalog import build_curated_catalog, build_point_catalog, build_points_on_roads
from roadpulse.plans.index import build_curated_point_index, build_summer_point_index
from roadpulse.plans.series import build_curated_series, build_road_traffic_series
from roadpulse.sources.outputs import OutputStore
from roadpulse.sources.tables import Tables


class Inputs:
    """The derived tables the selections work on, each built on first use.

    Building a gap-explicit series reads its calendar from the data, so
    tables an analysis does not need are never built.
    """

    def __init__(self, t: Tables):
        self.t = t

    @classmethod
    def from_tables(cls, t: Tables) -> "Inputs":
        return cls(t)

    @classmethod
    def from_run(cls, t: Tables, store: OutputStore) -> "Inputs":
        """Inputs that read back what this run has already saved and build only the rest."""
        inputs = cls(t)
        for attribute, name in (
            ("series", "monthly_series"), ("summer_index", "point_index_summer"),
            ("curated", "curated_catalog"), ("curated_series", "curated_series"),
        ):
            if name in store.paths:
                setattr(inputs, attribute, store.load(name))
        return inputs

    @cached_property
    def catalog(self) -> DataFrame:
        return build_point_catalog(self.t.points, None)

    @cached_property
    def on_roads(self) -> DataFrame:
        return build_points_on_roads(self.catalog, self.t.road_links)

    @cached_property
    def series(self) -> DataFrame:
        return build_road_traffic_series(self.t.monthly_traffic, self.on_roads)

    @cached_property
    def summer_index(self) -> DataFrame:
        return build_summer_point_index(self.t.point_index, self.on_roads)

    @cached_property
    def curated(self) -> DataFrame:
        return build_curated_catalog(self.catalog, self.t.curated_points)

    @cached_property
    def curated_series(self) -> DataFrame:
        return build_curated_series(self.t.monthly_traffic, self.curated)

    @cached_property
    def curated_index(self) -> DataFrame:
        return build_curated_point_index(self.t.point_index, self.curated)


KEY3 = ["trp_id", "year", "month"]


def build_busiest_in_month(inp: Inputs, year: int, month: int) -> DataFrame:
    """Per road name, the indexed points with the month's highest MDT, ties kept."""
    series = inp.series.where((F.col("year") == year) & (F.col("month") == month))
    indexed = inp.summer_index.where(
        (F.col("year") == year) & (F.col("month") == month) & F.col("index_total_p").isNotNull()
    ).select(*KEY3, "index_total_p")
    cands = series.join(indexed, KEY3, "inner")
    return top_per_group(cands, ["road_name"], "mdt").select(
        "road_name", "trp_id", "label", "mdt", "index_total_p"
    )


def build_busiest_in_season(inp: Inputs, year: int, months: Sequence[int] = SUMMER_MONTHS) -> DataFrame:
    """Per road name, the points indexed in every summer month with the highest strict mean MDT."""
    series = inp.series.where((F.col("year") == year) & F.col("month").isin(list(months)))
    indexed = inp.summer_index.where(
        (F.col("year") == year) & F.col("month").isin(list(months)) & F.col("index_total_p").isNotNull()
    ).select(*KEY3)
    per_point = (
        series.join(indexed, KEY3, "inner")
        .groupBy("road_name", "trp_id")
        .agg(strict_mean("mdt").alias("mean_mdt"), F.count(F.lit(1)).alias("n_months"))
        .where(F.col("n_months") == len(months))
    )
    return top_per_group(per_point, ["road_name"], "mean_mdt").select(
        "road_name", "trp_id", "mean_mdt", "n_months"
    )


def _year_columns(measures: dict[str, str], years: Sequence[int]) -> list[Column]:
    """Aggregates ``<prefix>_<year>`` for one month's rows; ``measures`` maps prefixes to columns."""
    return [
        F.max(F.when(F.col("year") == y, F.col(column))).alias(f"{prefix}_{y}")
        for y in years for prefix, column in measures.items()
    ]


def build_busiest_point_july(
    inp: Inputs, years: Sequence[int] = DEFAULTS.compare_years, month: int = DEFAULTS.pick_month
) -> DataFrame:
    """The busiest indexed point of the last year per road, with all years side by side.

    Series and index are read once: the year columns of all points come from one
    aggregation, and the last year's columns then decide.
    """
    in_month = (F.col("month") == month) & F.col("year").isin(list(years))
    points = (
        inp.series.where(in_month)
        .join(inp.summer_index.where(in_month).select(*KEY3, "index_total_p"), KEY3, "left")
        .groupBy("road_name", "trp_id", "label")
        .agg(*_year_columns({"mdt": "mdt", "index": "index_total_p"}, years))
    )
    indexed = points.where(F.col(f"index_{years[-1]}").isNotNull())
    return top_per_group(indexed, ["road_name"], f"mdt_{years[-1]}").select(*points.columns)


def build_curated_point_july(
    inp: Inputs, years: Sequence[int] = DEFAULTS.compare_years, month: int = DEFAULTS.pick_month
) -> DataFrame:
    out = inp.curated
    in_month = (F.col("month") == month) & F.col("year").isin(list(years))
    for rows, measure in ((inp.curated_series, {"mdt": "mdt"}), (inp.curated_index, {"index": "index"})):
        out = out.join(rows.where(in_month).groupBy("trp_id").agg(*_year_columns(measure, years)), "trp_id", "left")
    cols = ["trp_id", "label", "nearby_name"] + [c for y in years for c in (f"mdt_{y}", f"index_{y}")]
    return out.select(*cols)


POINT = ["population", "area", "trp_id", "label"]


def _selected_points(inp: Inputs, year: int, months: Sequence[int]) -> DataFrame:
    """Both populations, one row per point with its summer rows (``months``: month, mdt, index, volumes).

    A point has at most a few months, so they fit in one row; picking the busiest
    points and both report tables then need no second pass over the inputs.
    """
    in_summer = (F.col("year") == year) & F.col("month").isin(list(months))

    def per_point(series: DataFrame, index: DataFrame, index_col: str, population: str, area: str) -> DataFrame:
        volumes = index.where(in_summer).select(*KEY3, F.col(index_col).alias("_p"), "base_volume", "calculation_volume")
        has_index = F.col("_p").isNotNull()
        indexed_mdt = F.when(has_index, F.col("mdt"))
        return (
            series.where(in_summer).join(volumes, KEY3, "left")
            .groupBy(F.lit(population).alias("population"), F.col(area).alias("area"), "trp_id", "label")
            .agg(
                F.collect_list(F.struct("month", "mdt", "_p", "base_volume", "calculation_volume")).alias("months"),
                F.count_if(has_index).alias("_indexed"),
                F.when(F.count(indexed_mdt) == F.count_if(has_index), F.avg(indexed_mdt)).alias("_mean"),
            )
        )

    roads = per_point(inp.series, inp.summer_index, "index_total_p", "road", "road_name")
    winners = top_per_group(roads.where(F.col("_indexed") == len(months)), ["area"], "_mean")
    curated = per_point(inp.curated_series, inp.curated_index, "index", "curated", "nearby_name")
    return winners.select(*POINT, "months").unionByName(curated.select(*POINT, "months"))


def _month_rows(points: DataFrame) -> DataFrame:
    return points.select(*POINT, F.inline("months"))


def build_season_month_detail(inp: Inputs, year: int = DEFAULTS.pick_year) -> DataFrame:
    rows = _month_rows(_selected_points(inp, year, SUMMER_MONTHS))
    return rows.select(
        *POINT,
        month_short("month").alias("months"), "mdt", F.bround("_p", 1).alias("index"),
    )


def _season_columns() -> list[Column]:
    return [
        F.lit("jun-aug").alias("months"),
        F.bround(strict_mean("mdt"), 0).alias("mdt"),
        F.bround(volume_index(), 1).alias("index"),
    ]


def build_season_summary(inp: Inputs, year: int = DEFAULTS.pick_year) -> DataFrame:
    rows = _month_rows(_selected_points(inp, year, SUMMER_MONTHS))
    return rows.groupBy(*POINT).agg(*_season_columns())


def build_summer_selection(inp: Inputs, year: int = DEFAULTS.pick_year) -> DataFrame:
    rows = _month_rows(_selected_points(inp, year, SUMMER_MONTHS))
    detail = F.struct(month_short("month").alias("months"), F.col("mdt"), F.bround("_p", 1).alias("index"))
    both = (
        rows.groupBy(*POINT).agg(F.collect_list(detail).alias("_detail"), *_season_columns())
        .select(*POINT, F.inline(F.concat("_detail", F.array(F.struct("months", "mdt", "index")))))
    )
    area_type = F.when(F.col("population") == "road", F.lit(AREA_TYPE_ROAD)).otherwise(
        F.lit(AREA_TYPE_CURATED)
    )
    return both.select(
        area_type.alias("area_type"), "area", "trp_id", "label", "months", "mdt", "index"
    )


# ------------------------------------------------------------------------ queries

def busiest_point_in_month(
    spark: SparkSession, data_dir: str, year: int = DEFAULTS.pick_year, month: int = DEFAULTS.pick_month
) -> DataFrame:
    """Per tourist road, the indexed point with the highest MDT in one month; ties kept."""
    return build_busiest_in_month(Inputs.from_tables(Tables(spark, data_dir)), year, month)


def busiest_point_in_season(spark: SparkSession, data_dir: str, year: int = DEFAULTS.pick_year) -> DataFrame:
    """Per tourist road, the point with the highest strict mean summer MDT; ties kept."""
    return build_busiest_in_season(Inputs.from_tables(Tables(spark, data_dir)), year)


def busiest_point_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each road's busiest July point with July MDT and index of two years side by side."""
    return build_busiest_point_july(Inputs.from_tables(Tables(spark, data_dir)))


def curated_point_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hand-picked point with July MDT and index of two years side by side."""
    return build_curated_point_july(Inputs.from_tables(Tables(spark, data_dir)))


def append_manual_pick(
    spark: SparkSession,
    data_dir: str,
    pick_trp_id: str | None = None,
    year: int = 2020,
    month: int = DEFAULTS.pick_month,
    auto_year: int = DEFAULTS.pick_year,
) -> DataFrame:
    """The automatic busiest points of a month plus a hand-named point's row for another month.

    Without ``pick_trp_id`` the smallest id among the points on roads is used.
    """
    inp = Inputs.from_tables(Tables(spark, data_dir))
    auto = build_busiest_in_month(inp, auto_year, month).select(
        "road_name", "trp_id", "label",
        F.lit(auto_year).cast("int").alias("year"), F.lit(month).cast("int").alias("month"),
        "mdt", "index_total_p",
    )
    if pick_trp_id is None:
        pick = inp.on_roads.agg(F.min("trp_id").alias("trp_id"))
    else:
        pick = spark.createDataFrame([(pick_trp_id,)], "trp_id string")
    manual = (
        inp.series.where((F.col("year") == year) & (F.col("month") == month))
        .join(pick, "trp_id", "left_semi")
        .select(
            "road_name", "trp_id", "label", "year", "month", "mdt",
            F.lit(None).cast("double").alias("index_total_p"),
        )
    )
    return auto.unionByName(manual)


def season_month_detail(spark: SparkSession, data_dir: str, year: int = DEFAULTS.pick_year) -> DataFrame:
    """Summer month rows with MDT and rounded index for road winners and curated points."""
    return build_season_month_detail(Inputs.from_tables(Tables(spark, data_dir)), year)


def season_summary(spark: SparkSession, data_dir: str, year: int = DEFAULTS.pick_year) -> DataFrame:
    """One whole-summer row per selected point: rounded strict mean MDT and rounded index."""
    return build_season_summary(Inputs.from_tables(Tables(spark, data_dir)), year)


def summer_selection(spark: SparkSession, data_dir: str, year: int = DEFAULTS.pick_year) -> DataFrame:
    """Month and season rows of both populations, tagged with their area type."""
    return build_summer_selection(Inputs.from_tables(Tables(spark, data_dir)), year)
