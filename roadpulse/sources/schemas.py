"""Declared schemas of the input tables.

Every read uses one of these, so a file with other types fails at the scan
instead of deep inside a plan.  Times are local wall-clock times without a zone
and are read as ``timestamp_ntz``.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


POINTS = _schema(
    ("trp_id", StringType()),
    ("name", StringType()),
    ("road_reference", StringType()),
    ("county_geono", IntegerType()),
    ("county_name", StringType()),
    ("municipality_name", StringType()),
    ("lat", DoubleType()),
    ("lon", DoubleType()),
    ("road_network_position", DoubleType()),
    ("road_network_link", LongType()),
    ("road_link_position", StringType()),
    ("source_order", LongType()),
)

POINT_TIME_SPAN = _schema(
    ("trp_id", StringType()),
    ("first_data", TimestampNTZType()),
    ("first_data_with_quality_metrics", TimestampNTZType()),
    ("latest_data", TimestampNTZType()),
)

ROADS = _schema(
    ("road_id", LongType()),
    ("road_name", StringType()),
    ("geometry", BinaryType()),
)

ROAD_LINKS = _schema(
    ("link_id", LongType()),
    ("road_id", LongType()),
    ("road_name", StringType()),
    ("road_length_m", DoubleType()),
    ("source_order", LongType()),
)

CURATED_POINTS = _schema(
    ("trp_id", StringType()),
    ("nearby_name", StringType()),
)

MONTHLY_TRAFFIC = _schema(
    ("trp_id", StringType()),
    ("year", IntegerType()),
    ("month", IntegerType()),
    ("mdt", DoubleType()),
    ("coverage", DoubleType()),
)

POINT_INDEX = _schema(
    ("trp_id", StringType()),
    ("year", IntegerType()),
    ("month", IntegerType()),
    ("day_type", StringType()),
    ("period", StringType()),
    ("index_total", DoubleType()),
    ("index_total_p", DoubleType()),
    ("base_volume", LongType()),
    ("calculation_volume", LongType()),
)

HOURLY_COUNTS = _schema(
    ("trp_id", StringType()),
    ("sensor_id", LongType()),
    ("lane", IntegerType()),
    ("hour_start", TimestampNTZType()),
    ("volume", LongType()),
    ("coverage", DoubleType()),
    ("received_at", TimestampNTZType()),
)

SCHEMAS: dict[str, StructType] = {
    "points": POINTS,
    "point_time_span": POINT_TIME_SPAN,
    "roads": ROADS,
    "road_links": ROAD_LINKS,
    "curated_points": CURATED_POINTS,
    "monthly_traffic": MONTHLY_TRAFFIC,
    "point_index": POINT_INDEX,
    "hourly_counts": HOURLY_COUNTS,
}
