"""Point catalogue and the assignment of points to tourist roads.

The registry delivers some points more than once; the first delivery (smallest
``source_order``) is the valid row.  A point belongs to the road of the first
``road_links`` row (by ``source_order``) listing its link sequence, so a point
on a shared link gets exactly one road.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.config import CURATED_NAME_STRIP, ROAD_NAME_STRIP
from roadpulse.functions.columns import (
    ROAD_REFERENCE_PATTERN,
    point_label,
    road_category_and_number,
    strip_all,
    title_case,
)
from roadpulse.operators.relational import first_row_per_key
from roadpulse.sources.tables import Tables

CATALOG_COLUMNS = [
    "trp_id", "name", "road_category_and_number", "county_geono", "county_name",
    "municipality_name", "lat", "lon", "road_network_position", "road_network_link",
    "road_link_position", "first_data_with_quality_metrics",
]
ON_ROAD_COLUMNS = [
    "trp_id", "name", "road_category_and_number", "county_name", "road_network_link",
    "road_id", "road_name", "road_length_m", "label",
]
TOURIST_ROAD_POINT_COLUMNS = CATALOG_COLUMNS + [
    "road_id", "road_name", "road_length_m", "label", "n_trps", "roads", "counties",
]


# ---------------------------------------------------------------- building blocks

def build_point_catalog(points: DataFrame, spans: DataFrame | None) -> DataFrame:
    """One row per point from its first delivery, with clean name and road number.

    Keeps ``source_order`` of the kept row for first-seen orderings downstream.
    Without ``spans`` the first-data column is NULL and no join is planned,
    for analyses that do not use it.
    """
    first = first_row_per_key(points, ["trp_id"], ["source_order"])
    if spans is None:
        first = first.withColumn("first_data_with_quality_metrics", F.lit(None).cast("timestamp_ntz"))
    else:
        first = first.join(spans.select("trp_id", "first_data_with_quality_metrics"), "trp_id", "left")
    return first.select(
        "trp_id",
        title_case("name").alias("name"),
        road_category_and_number("road_reference").alias("road_category_and_number"),
        "county_geono", "county_name", "municipality_name", "lat", "lon",
        "road_network_position", "road_network_link", "road_link_position",
        "first_data_with_quality_metrics", "source_order",
    )


def build_link_owner(road_links: DataFrame) -> DataFrame:
    """The road of each link sequence: its first ``road_links`` row by ``source_order``."""
    return first_row_per_key(road_links, ["link_id"], ["source_order"]).select(
        "link_id", "road_id", "road_name", "road_length_m"
    )


def build_points_on_roads(catalog: DataFrame, road_links: DataFrame) -> DataFrame:
    """Catalogue points on a tourist-road link, each with one road, clean name and label.

    NULL links never match.  Keeps ``source_order`` and the catalogue columns.
    """
    owner = build_link_owner(road_links)
    on_road = catalog.join(owner, catalog["road_network_link"] == owner["link_id"], "inner").drop("link_id")
    return on_road.withColumn("name", strip_all("name", ROAD_NAME_STRIP)).withColumn(
        "label", point_label("road_category_and_number", "name")
    )


def build_tourist_road_points(on_roads: DataFrame) -> DataFrame:
    """Points on roads with each road's point count and ordered road-number and county lists.

    The count and both lists come from one read of the points: each
    contributes a (road, kind, value) row per kind, reduced to its first
    ``source_order`` per distinct value, so a road's lists hold only its
    distinct values.
    """
    def kind(name: str, value):
        return F.struct(F.lit(name).alias("_kind"), F.coalesce(value, F.lit("NA")).alias("_v"))

    kinds = F.array(
        kind("point", F.col("trp_id")), kind("road", F.col("road_category_and_number")), kind("county", F.col("county_name"))
    )
    values = on_roads.select("road_id", "source_order", F.inline(kinds))
    firsts = values.groupBy("road_id", "_kind", "_v").agg(F.min("source_order").alias("_o"))

    def ordered(name: str):
        items = F.collect_list(F.when(F.col("_kind") == name, F.struct("_o", "_v")))
        return F.array_join(F.transform(F.array_sort(items), lambda s: s["_v"]), ", ")

    stats = firsts.groupBy("road_id").agg(
        F.count(F.when(F.col("_kind") == "point", 1)).alias("n_trps"),
        ordered("road").alias("roads"),
        ordered("county").alias("counties"),
    )
    return on_roads.join(stats, "road_id", "left")


def build_curated_catalog(catalog: DataFrame, curated: DataFrame) -> DataFrame:
    """Hand-picked points known to the catalogue, labelled; unknown ids drop out."""
    joined = curated.join(catalog, "trp_id", "inner")
    name = strip_all("name", CURATED_NAME_STRIP)
    return joined.select(
        "trp_id",
        point_label("road_category_and_number", name).alias("label"),
        "nearby_name",
    )


def build_road_names(roads: DataFrame, collation: str = "nb_CI") -> DataFrame:
    """Roads with their position in Norwegian alphabetical order and the road count.

    ``roads`` is a fixed, small dimension (one row per road), so the ordering
    windows over the whole table are cheap.
    """
    order = Window.orderBy(F.collate("road_name", collation), "road_id")
    everything = Window.partitionBy(F.lit(1))
    return roads.select(
        "road_id",
        "road_name",
        F.row_number().over(order).cast("int").alias("name_rank"),
        F.count(F.lit(1)).over(everything).alias("n_roads"),
    )


# ------------------------------------------------------------------------ queries

def point_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean catalogue row per counting point."""
    t = Tables(spark, data_dir)
    return build_point_catalog(t.points, t.point_time_span).select(*CATALOG_COLUMNS)


def scan_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The point registry as delivered, with its declared schema."""
    return Tables(spark, data_dir).points


def scan_point_time_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each point's data availability, with its declared schema."""
    return Tables(spark, data_dir).point_time_span


def scan_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tourist roads, one row per road, with the road length in metres from its link rows."""
    t = Tables(spark, data_dir)
    lengths = t.road_links.groupBy("road_id").agg(F.max("road_length_m").alias("road_length_m"))
    return t.roads.select("road_id", "road_name").join(lengths, "road_id", "left")


def road_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tourist roads by id and name, ranked in Norwegian alphabetical order, with the road count."""
    return build_road_names(Tables(spark, data_dir).roads)


def points_on_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each catalogued point on a tourist road, with its one road and display label."""
    t = Tables(spark, data_dir)
    catalog = build_point_catalog(t.points, None)
    return build_points_on_roads(catalog, t.road_links).select(*ON_ROAD_COLUMNS)


def tourist_road_points_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    catalog = build_point_catalog(t.points, t.point_time_span)
    return build_tourist_road_points(build_points_on_roads(catalog, t.road_links)).select(
        *TOURIST_ROAD_POINT_COLUMNS
    )


def build_road_overview(tourist_points: DataFrame) -> DataFrame:
    """One row per road that has a point: counties, road numbers, length in km, point count."""
    return tourist_points.groupBy("road_id").agg(
        F.first("road_name").alias("Turistveg"),
        F.first("counties").alias("Fylker"),
        F.first("roads").alias("Veger"),
        (F.first("road_length_m") / F.lit(1000.0)).alias("lengde"),
        F.first("n_trps").alias("n_trps"),
    ).drop("road_id")


def road_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report overview of the tourist roads that have counting points."""
    return build_road_overview(tourist_road_points_frame(spark, data_dir))


def curated_point_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue rows of the hand-picked points on other holiday roads."""
    t = Tables(spark, data_dir)
    catalog = build_point_catalog(t.points, None)
    return build_curated_catalog(catalog, t.curated_points)


def duplicate_point_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points delivered more than once: row count, kept row, and whether later rows disagree."""
    points = Tables(spark, data_dir).points
    kept = (
        Window.partitionBy("trp_id")
        .orderBy("source_order")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    marked = points.select(
        "trp_id",
        "source_order",
        (~F.col("name").eqNullSafe(F.first("name").over(kept))).alias("_name_diff"),
        (~F.col("road_network_link").eqNullSafe(F.first("road_network_link").over(kept))).alias(
            "_link_diff"
        ),
    )
    return (
        marked.groupBy("trp_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min("source_order").alias("kept_source_order"),
            F.max("_name_diff").alias("name_differs"),
            F.max("_link_diff").alias("link_differs"),
        )
        .where(F.col("n_rows") > 1)
    )


def roads_without_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roads with no catalogued point on any of their links, with their link counts."""
    t = Tables(spark, data_dir)
    on_roads = build_points_on_roads(build_point_catalog(t.points, None), t.road_links)
    links = t.road_links.groupBy("road_id").agg(F.countDistinct("link_id").alias("n_links"))
    return (
        t.roads.select("road_id", "road_name")
        .join(on_roads.select("road_id"), "road_id", "left_anti")
        .join(links, "road_id", "left")
        .select("road_id", "road_name", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"))
    )


def shared_link_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link sequences listed for several roads, the road that wins, and the points on them."""
    t = Tables(spark, data_dir)
    catalog = build_point_catalog(t.points, None)
    shared = t.road_links.groupBy("link_id").agg(
        F.countDistinct("road_id").alias("n_roads"),
        F.min_by("road_id", "source_order").alias("chosen_road_id"),
    ).where(F.col("n_roads") >= 2)
    on_link = (
        catalog.where(F.col("road_network_link").isNotNull())
        .groupBy(F.col("road_network_link").alias("link_id"))
        .agg(F.count(F.lit(1)).alias("n_points"))
    )
    return shared.join(on_link, "link_id", "left").select(
        "link_id", "n_roads", "chosen_road_id", F.coalesce("n_points", F.lit(0)).cast("bigint").alias("n_points")
    )


def build_points_quarantine(points: DataFrame) -> DataFrame:
    """One row per registry row and failed rule, with the rule as ``reason``."""
    w = Window.partitionBy("trp_id")
    rules = [
        ("repeat", F.col("source_order") > F.min("source_order").over(w)),
        ("no_link", F.col("road_network_link").isNull()),
        (
            "bad_road_reference",
            F.col("road_reference").isNull() | ~F.col("road_reference").rlike(ROAD_REFERENCE_PATTERN),
        ),
        ("no_position", F.col("lat").isNull() | F.col("lon").isNull()),
        ("no_name", F.col("name").isNull() | F.col("name").rlike(r"(?U)^\s*$")),
    ]
    flagged = points.select(
        "source_order",
        "trp_id",
        F.array(*[F.when(cond, F.lit(reason)) for reason, cond in rules]).alias("_reasons"),
    )
    return flagged.select(
        "source_order", "trp_id", F.explode(F.array_compact("_reasons")).alias("reason")
    )
