"""A small hand-checkable data set: ties, NULLs, repeats, zero bases and unknown ids.

All names and numbers are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from roadpulse.sources.schemas import SCHEMAS

ROADS = [(1, "Åsveg", b"\x01"), (2, "Bergveg", b"\x02"), (3, "Tomveg", b"\x03")]
LENGTHS = {1: 12500.0, 2: 40400.0, 3: 9000.0}
NAMES = {1: "Åsveg", 2: "Bergveg", 3: "Tomveg"}
# (link, road) in delivery order; link 10 serves two roads and road 1 wins it.
LINKS = [(10, 1), (20, 2), (10, 2), (30, 3)]
POINTS = [
    # source_order, trp_id, name, road_reference, county, link
    (1, "A", "E10 NORD-FRON", "EV10", "Nordland", 10),
    (2, "B", "ØVRE BRU (FV27)", "FV27", "Innlandet", 10),
    (3, "C", "FV82 SUND", "FV82", "Nordland", 20),
    (4, "D", "VIK", "FV82", "Nordland", 20),
    (5, "X", "KAPP E69", "EV69", "Finnmark", 99),
    (6, "A", "DUPLICATE", "EV10", "Nordland", 20),
]
CURATED = [("X", "Kappet"), ("Z", "Ukjent")]
# trp_id -> {(year, month): (mdt, coverage)}
MONTHLY = {
    "A": {(2021, 7): (900.0, 100.0), (2022, 6): (800.0, 100.0), (2022, 7): (1000.0, 100.0), (2022, 8): (900.0, 100.0)},
    "B": {(2021, 7): (950.0, 100.0), (2022, 6): (500.0, 100.0), (2022, 7): (1000.0, 100.0), (2022, 8): (600.0, 100.0)},
    "C": {(2021, 7): (300.0, 50.0), (2022, 6): (200.0, 100.0), (2022, 7): (400.0, 100.0), (2022, 8): (301.0, 100.0)},
    "D": {(2022, 6): (700.0, None), (2022, 7): (800.0, 100.0), (2022, 8): (750.0, 100.0)},
    "X": {(2021, 7): (90.0, 100.0), (2022, 6): (100.0, 100.0), (2022, 7): (120.0, 100.0)},
}
# trp_id -> {(year, month): (base, calculation, index_total_p)} for day_type ALL, period month
INDEX = {
    "A": {(2021, 7): (1000, 1200, 20.0), (2022, 6): (1000, 1100, 10.0), (2022, 7): (2000, 2100, 5.0), (2022, 8): (1000, 1000, 0.0)},
    "B": {(2022, 6): (500, 400, -20.0), (2022, 7): (1000, 1200, 20.0), (2022, 8): (None, 300, None)},
    "C": {(2021, 7): (None, None, None), (2022, 6): (200, 210, 5.0), (2022, 7): (400, 400, 0.0), (2022, 8): (400, 440, 10.0)},
    "D": {(2022, 6): (100, 100, 0.0), (2022, 7): (100, 150, 50.0), (2022, 8): (100, 100, 0.0)},
    "X": {(2022, 6): (100, 110, 10.0), (2022, 7): (100, 130, 30.0)},
}


def _index_rows():
    rows = []
    for trp, cells in INDEX.items():
        for (y, m), (b, c, p) in cells.items():
            total = None if p is None else p + 100.0
            rows.append((trp, y, m, "ALL", "month", total, p, b, c))
    # Rows every summer filter must ignore: another day type, another period, May.
    rows.append(("A", 2022, 7, "WEEKDAY", "month", 150.0, 50.0, 10, 15))
    rows.append(("A", 2022, 7, "ALL", "year_to_date", 150.0, 50.0, 10, 15))
    rows.append(("A", 2022, 5, "ALL", "month", 150.0, 50.0, 10, 15))
    return rows


def write_tables(spark: SparkSession, folder: str) -> str:
    """Write the example tables as ``<folder>/<name>.parquet`` and return the folder."""
    data = {
        "roads": ROADS,
        "road_links": [
            (link, road, NAMES[road], LENGTHS[road], order)
            for order, (link, road) in enumerate(LINKS, start=1)
        ],
        "points": [
            (trp, name, ref, 1, county, "Kommune", 60.0, 10.0, 0.5, link, f"0.5@{link}", order)
            for order, trp, name, ref, county, link in POINTS
        ],
        "point_time_span": [
            (trp, dt.datetime(2017, 1, 1), dt.datetime(2017, 2, 1), dt.datetime(2023, 1, 1))
            for trp in "ABCDX"
        ],
        "curated_points": CURATED,
        "monthly_traffic": [
            (trp, y, m, mdt, cov) for trp, cells in MONTHLY.items() for (y, m), (mdt, cov) in cells.items()
        ],
        "point_index": _index_rows(),
        "hourly_counts": [],
    }
    for name, rows in data.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
