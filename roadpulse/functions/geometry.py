"""Well-known binary geometry and distances on the earth."""

from __future__ import annotations

import struct

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, StructField, StructType

EARTH_RADIUS_KM = 6371.0088
LINE_STRING = 2


def _vertices(wkb: bytes) -> list[dict[str, float]]:
    order = "<" if wkb[:1] == b"\1" else ">"
    kind, n = struct.unpack_from(f"{order}II", wkb, 1)
    if kind != LINE_STRING:
        raise ValueError(f"expected a two-dimensional line string, found geometry type {kind}")
    places = np.frombuffer(wkb, dtype=f"{order}f8", count=2 * n, offset=9).reshape(-1, 2)
    return [{"lon": x, "lat": y} for x, y in places.tolist()]


@F.pandas_udf(ArrayType(StructType([StructField("lon", DoubleType()), StructField("lat", DoubleType())])))
def line_vertices(wkb: pd.Series) -> pd.Series:
    """Vertices of a line string, in order; NULL for NULL, an error for any other geometry."""
    return wkb.map(_vertices, na_action="ignore")


@F.pandas_udf(BinaryType())
def point_wkb(lon: pd.Series, lat: pd.Series) -> pd.Series:
    """A two-dimensional, little-endian point with x = longitude and y = latitude."""
    return pd.Series([struct.pack("<BIdd", 1, 1, x, y) for x, y in zip(lon, lat, strict=True)], dtype=object)


def great_circle_km(lon: Column, lat: Column, other_lon: Column, other_lat: Column) -> Column:
    """Distance in km along the surface of a sphere, by the haversine formula."""
    across = F.sin(F.radians(other_lat - lat) / 2)
    along = F.sin(F.radians(other_lon - lon) / 2)
    half = across * across + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * along * along
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(half, F.lit(1.0))))
