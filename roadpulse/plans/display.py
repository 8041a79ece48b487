"""Report tables as readers see them: formatted text under readable headers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.config import DEFAULTS
from roadpulse.functions.columns import date_label, display_number
from roadpulse.plans.index import road_index_table
from roadpulse.plans.selection import busiest_point_comparison

THOUSANDS_MARK = " "

HEADERS = {
    "road_name": "Nasjonal turistveg",
    "Turistveg": "Nasjonal turistveg",
    "index_period": "Periode",
    "summer": "juni - august",
    "lengde": "Lengde (km)",
    "n_trps": "Antall trafikkregistreringspunkt",
    "label": "Veg, sted",
    "nearby_name": "Område",
    "updated": "Sist oppdatert",
}
for _year in DEFAULTS.compare_years:
    HEADERS |= {f"mdt_{_year}": f"MDT juli {_year}", f"index_{_year}": f"Endring {_year - 1}-{_year} (%)"}


def _updated(date: dt.date | None) -> Column:
    """The day of the last update in words; today unless a date is given."""
    return date_label(F.current_date() if date is None else F.lit(date)).alias("updated")


def index_as_text(table: DataFrame, updated: dt.date | None = None) -> DataFrame:
    """An index table, of roads or of the network, with one decimal."""
    changes = ("juni", "juli", "august", "summer")
    return table.select(*[display_number(c).alias(c) if c in changes else c for c in table.columns], _updated(updated))


def overview_as_text(table: DataFrame, updated: dt.date | None = None) -> DataFrame:
    """The road overview with whole kilometres."""
    return table.select(
        "Turistveg", "Fylker", "Veger", display_number("lengde", 0, THOUSANDS_MARK).alias("lengde"),
        F.col("n_trps").cast("string").alias("n_trps"), _updated(updated),
    )


def comparison_as_text(table: DataFrame, updated: dt.date | None = None) -> DataFrame:
    """Points with years side by side: whole vehicles with a thousands mark, changes with one decimal."""
    columns = [
        display_number(c, 0, THOUSANDS_MARK).alias(c) if c.startswith("mdt_") else
        display_number(c).alias(c) if c.startswith("index_") else F.col(c)
        for c in table.columns if c != "trp_id"
    ]
    return table.select(*columns, _updated(updated))


def with_headers(table: DataFrame) -> DataFrame:
    return table.select(*[F.col(c).alias(HEADERS.get(c, c)) for c in table.columns])


def road_index_display(spark: SparkSession, data_dir: str, updated: dt.date | None = None) -> DataFrame:
    """The road index table with one decimal, report headers and the day of the last update."""
    return with_headers(index_as_text(road_index_table(spark, data_dir), updated))


def busiest_point_display(spark: SparkSession, data_dir: str, updated: dt.date | None = None) -> DataFrame:
    """Each road's busiest July point: whole vehicles with a thousands mark, changes with one decimal."""
    return with_headers(comparison_as_text(busiest_point_comparison(spark, data_dir), updated))
