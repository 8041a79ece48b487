"""Typed reads of the input tables.

Each table is one Parquet dataset named ``<base>/<name>.parquet``.  Reads use the
declared schema, so column pruning and filter pushdown reach the Parquet scan.
Spark would read a column that a file lacks as NULL, so missing columns are
reported before anything is computed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.sources.schemas import SCHEMAS


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one input table from an explicit path with its declared schema; a missing column is an error."""
    found = spark.read.parquet(path).columns
    missing = [column for column in SCHEMAS[name].names if column not in found]
    if missing:
        raise ValueError(f"{path} lacks columns of {name}: {', '.join(missing)}")
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def load(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from the folder ``base`` holding all input tables."""
    return read_table(spark, table_path(base, name), name)


class Tables:
    """The input tables of one data folder, read lazily and at most once per plan."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = load(self.spark, self.base, name)
        return self._cache[name]


def scan_monthly_traffic(
    spark: SparkSession, base: str, years: list[int] | None = None, points: DataFrame | None = None
) -> DataFrame:
    """Monthly traffic of the given years (pushed to the scan) and, optionally, of the given points."""
    df = load(spark, base, "monthly_traffic")
    if years is not None:
        df = df.where(F.col("year").isin(list(years)))
    if points is not None:
        df = df.join(points.select("trp_id"), "trp_id", "left_semi")
    return df


def scan_point_index(
    spark: SparkSession, base: str, years: list[int] | None = None, points: DataFrame | None = None
) -> DataFrame:
    """Point indexes of the given years (pushed to the scan) and, optionally, of the given points."""
    df = load(spark, base, "point_index")
    if years is not None:
        df = df.where(F.col("year").isin(list(years)))
    if points is not None:
        df = df.join(points.select("trp_id"), "trp_id", "left_semi")
    return df
