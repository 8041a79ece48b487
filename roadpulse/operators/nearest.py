"""Exact nearest places by joins on equal cells, without comparing every pair.

Positions are points in space, in km from the earth's centre, so no meridian or pole
needs care.  Space is cut into small cubes, and these into ever larger ones.

1. A small cube looks for places in its own and the 26 cubes around it, level by level.
   A place found there is less than four cube sides away.  Cubes one level up are four
   times as wide, so the cubes around it on that level hold every place that may be nearest.
2. Of these, only small cubes that can hold a nearest place stay, by the distances of
   cube centres.
3. Positions are compared with the places in the cubes that stayed.

Steps 1 and 2 work on occupied cubes, whose number is bounded by the area covered, not by
the number of positions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.geometry import EARTH_RADIUS_KM, great_circle_km

CUBE_KM = 8.0
# Cubes on the last level are wider than the earth, so the cubes around one hold every place.
LAST_LEVEL = 6
_CUBE = ["cx", "cy", "cz"]
_AROUND = ["gx", "gy", "gz"]


def _cube_columns() -> list[Column]:
    lon, lat = F.radians("lon"), F.radians("lat")
    axes = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return [F.floor(axis * (EARTH_RADIUS_KM / CUBE_KM)).cast("int").alias(name) for axis, name in zip(axes, _CUBE, strict=True)]


def _on_levels(cubes: DataFrame) -> DataFrame:
    """Each small cube with the larger cube around it on every level."""
    levels = cubes.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(LAST_LEVEL))))
    return levels.select("*", *[F.expr(f"shiftright({c}, 2 * level)").alias(g) for c, g in zip(_CUBE, _AROUND, strict=True)])


def _neighbourhood(cubes: DataFrame) -> DataFrame:
    """Each cube of ``_AROUND`` replaced by itself and the 26 around it."""
    steps = F.array(*[F.struct(*[F.lit(x).alias(g) for g, x in zip(_AROUND, step, strict=True)]) for step in product((-1, 0, 1), repeat=3)])
    moved = cubes.withColumn("step", F.explode(steps))
    return moved.select(
        *[c for c in cubes.columns if c not in _AROUND], *[(F.col(g) + F.col(f"step.{g}")).alias(g) for g in _AROUND]
    )


def nearest_place(positions: DataFrame, places: DataFrame, key: str, place: str, by: Sequence[str] = ()) -> DataFrame:
    """The nearest place of every position: ``key``, ``place`` and ``distance_km``.

    Both inputs have the columns ``lon`` and ``lat`` in degrees.  With ``by``, only places
    that are equal in these columns count.  The smaller ``place`` wins a tie.  Positions
    without any place to choose from are left out.
    """
    by = list(by)
    positions = positions.select(key, *by, "lon", "lat", *_cube_columns())
    places = places.select(F.col(place).alias("_place"), *by, F.col("lon").alias("_lon"), F.col("lat").alias("_lat"), *_cube_columns())
    asked, held = positions.select(*by, *_CUBE).distinct(), _on_levels(places.select(*by, *_CUBE).distinct())

    first = (
        _neighbourhood(_on_levels(asked))
        .join(held.select(*by, "level", *_AROUND).distinct(), [*by, "level", *_AROUND], "left_semi")
        .groupBy(*by, *_CUBE).agg(F.least(F.min("level") + 1, F.lit(LAST_LEVEL)).alias("level"))
    )
    around = _neighbourhood(
        first.select("*", *[F.expr(f"shiftright({c}, 2 * level)").alias(g) for c, g in zip(_CUBE, _AROUND, strict=True)])
    )
    found = held.select(*by, "level", *_AROUND, *[F.col(c).alias(f"p{c}") for c in _CUBE])
    apart = [F.col(c) - F.col(f"p{c}") for c in _CUBE]
    gap = F.sqrt(sum((x * x for x in apart[1:]), apart[0] * apart[0]).cast("double"))
    # A position and a place are nearer or farther apart than their cubes' centres by at most one diagonal.
    closest = F.min("gap").over(Window.partitionBy(*by, *_CUBE))
    pairs = (
        around.join(found, [*by, "level", *_AROUND])
        .select(*by, *_CUBE, *[f"p{c}" for c in _CUBE], gap.alias("gap"))
        .withColumn("closest", closest)
        .where(F.col("gap") <= F.col("closest") + 2 * math.sqrt(3) + 1e-6)
    )
    compared = positions.join(pairs, [*by, *_CUBE]).select(key, *by, "lon", "lat", *[F.col(f"p{c}").alias(c) for c in _CUBE])
    distance = great_circle_km(F.col("lon"), F.col("lat"), F.col("_lon"), F.col("_lat"))
    # First the distance to each place: plain numbers are kept per group while pairs stream by, so pairs aren't sorted.
    apart_km = compared.join(places, [*by, *_CUBE]).groupBy(key, "_place").agg(F.min(distance).alias("km"))
    best = apart_km.groupBy(key).agg(F.min(F.struct("km", "_place")).alias("best"))
    return best.select(key, F.col("best._place").alias(place), F.col("best.km").alias("distance_km"))
