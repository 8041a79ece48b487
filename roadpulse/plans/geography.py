"""Tourist roads on the map: where points lie, and how roads compare with what surrounds them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.config import DEFAULTS
from roadpulse.functions.columns import null_skipping_sum, volume_index, volume_index_from_sums
from roadpulse.functions.geometry import line_vertices, point_wkb
from roadpulse.operators.nearest import nearest_place
from roadpulse.plans.catalog import build_link_owner, build_point_catalog, build_points_on_roads
from roadpulse.plans.index import build_season_index, build_summer_point_index, monthly_point_index
from roadpulse.sources.tables import Tables


def build_nearest_road(catalog: DataFrame, road_links: DataFrame, roads: DataFrame) -> DataFrame:
    """Each located point's nearest road beside the road of its link, with both distances."""
    owner = build_link_owner(road_links).select("link_id", F.col("road_id").alias("linked_road_id"))
    points = (
        catalog.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
        .join(owner, F.col("road_network_link") == F.col("link_id"), "left")
        .select("trp_id", "lon", "lat", "linked_road_id")
    )
    vertices = roads.select("road_id", F.explode(line_vertices("geometry")).alias("v")).select("road_id", "v.lon", "v.lat").distinct()
    nearest = nearest_place(points, vertices.withColumnRenamed("road_id", "nearest_road_id"), "trp_id", "nearest_road_id")
    linked = nearest_place(
        points.where(F.col("linked_road_id").isNotNull()),
        vertices.select(F.col("road_id").alias("linked_road_id"), F.col("road_id").alias("found"), "lon", "lat"),
        "trp_id", "found", by=["linked_road_id"],
    ).select("trp_id", F.col("distance_km").alias("linked_distance_km"))
    return (
        points.select("trp_id", "linked_road_id").join(nearest, "trp_id", "left").join(linked, "trp_id", "left")
        .select("trp_id", "nearest_road_id", "distance_km", "linked_road_id", "linked_distance_km")
    )


def build_map_features(roads: DataFrame, on_roads: DataFrame, summer_index: DataFrame) -> DataFrame:
    """Every road as a line and every located point on one, with the summer change of one year's index rows."""
    road_change = summer_index.groupBy("road_id").agg(volume_index().alias("change"))
    point_change = summer_index.groupBy("trp_id").agg(volume_index().alias("change"))
    lines = roads.join(road_change, "road_id", "left").select(
        F.lit("road").alias("feature_type"), F.col("road_id").cast("string").alias("feature_id"), "road_name",
        F.lit(None).cast("string").alias("label"), "geometry", "change",
    )
    located = on_roads.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    points = located.join(point_change, "trp_id", "left").select(
        F.lit("point").alias("feature_type"), F.col("trp_id").alias("feature_id"), "road_name", "label",
        point_wkb("lon", "lat").alias("geometry"), "change",
    )
    return lines.unionByName(points)


def build_index_vs_surroundings(
    catalog: DataFrame, road_links: DataFrame, roads: DataFrame, point_index: DataFrame, years: Sequence[int] = DEFAULTS.index_years
) -> DataFrame:
    """Each road's summer change beside that of points on no tourist road in the same counties.

    Index rows are summed per county first, and a road then adds up its counties, so a
    point counts once for a road however many of the road's points share its county.
    """
    on_roads = build_points_on_roads(catalog, road_links)
    others = catalog.join(on_roads.select("trp_id"), "trp_id", "left_anti").where(F.col("county_geono").isNotNull())
    rows = monthly_point_index(point_index, years).join(others.select("trp_id", "county_geono"), "trp_id")
    counties = (
        rows.groupBy("county_geono", "year", "trp_id").agg(
            null_skipping_sum("base_volume").alias("base"), null_skipping_sum("calculation_volume").alias("calculation")
        )
        .groupBy("county_geono", "year").agg(
            F.sum("base").alias("base"), F.sum("calculation").alias("calculation"), F.count(F.lit(1)).alias("n")
        )
    )
    surroundings = (
        on_roads.select("road_id", "county_geono").distinct().join(counties, "county_geono").groupBy("road_id", "year")
        .agg(
            F.sum("n").alias("n_points"),
            volume_index_from_sums(F.sum("base"), F.sum("calculation")).alias("surrounding_change"),
        )
    )
    own = build_season_index(build_summer_point_index(point_index, on_roads, years)).withColumnRenamed("summer", "road_change")
    return (
        own.join(roads.select("road_id", "road_name"), "road_id", "left").join(surroundings, ["road_id", "year"], "left")
        .select(
            "road_id", "year", "road_name", "road_change", F.coalesce("n_points", F.lit(0)).cast("bigint").alias("n_points"),
            "surrounding_change", (F.col("road_change") - F.col("surrounding_change")).alias("difference"),
        )
    )


# ------------------------------------------------------------------------ queries

def nearest_tourist_road(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every located point's nearest tourist road by coordinates, to check the assignment by link."""
    t = Tables(spark, data_dir)
    return build_nearest_road(build_point_catalog(t.points, None), t.road_links, t.roads)


def road_index_vs_surroundings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each road's summer change against the general trend of its counties."""
    t = Tables(spark, data_dir)
    return build_index_vs_surroundings(build_point_catalog(t.points, None), t.road_links, t.roads, t.point_index)
