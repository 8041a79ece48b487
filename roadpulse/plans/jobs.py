"""Jobs that persist results: snapshots for later jobs and headed tables for people.

Each job writes through an :class:`~roadpulse.sources.outputs.OutputStore`, so
outputs of a run become visible only once written completely, and a rerun
replaces what readers see.  Jobs accept a ``store`` so that several of them can
share one run, as the full refresh does.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.config import DEFAULTS
from roadpulse.plans.catalog import (
    CATALOG_COLUMNS,
    TOURIST_ROAD_POINT_COLUMNS,
    build_point_catalog,
    build_points_on_roads,
    build_points_quarantine,
    build_road_names,
    build_road_overview,
    build_tourist_road_points,
)
from roadpulse.plans.display import comparison_as_text, index_as_text, overview_as_text, with_headers
from roadpulse.plans.geography import build_map_features
from roadpulse.plans.index import (
    build_corrected_index,
    build_index_table,
    build_point_index_quarantine,
    build_road_index_report,
    build_road_report_sections,
    build_summer_point_index,
    mark_distorting_rows,
)
from roadpulse.plans.quality import build_double_sites
from roadpulse.plans.selection import (
    Inputs,
    build_busiest_point_july,
    build_curated_point_july,
    build_summer_selection,
)
from roadpulse.plans.series import (
    build_monthly_quarantine,
    build_profile,
    build_road_traffic_series,
    build_summer_mdt_extract,
)
from roadpulse.sources.outputs import OutputStore
from roadpulse.sources.tables import Tables

REFRESH_OUTPUTS = (
    "point_metadata", "road_names", "road_geometry", "tourist_road_points", "monthly_series",
    "summer_mdt_export", "point_index_summer", "busiest_point_july", "road_index",
    "network_index", "curated_catalog", "curated_series", "curated_point_july",
    "summer_selection_export",
)


def _store(spark: SparkSession, store: OutputStore | None, out_root: str | None) -> OutputStore:
    return store if store is not None else OutputStore(spark, out_root)


def tourist_road_points(
    spark: SparkSession, data_dir: str, store: OutputStore | None = None, out_root: str | None = None
) -> DataFrame:
    """Catalogue of points on tourist roads with per-road counts and lists; saves the catalogue snapshots."""
    store = _store(spark, store, out_root)
    t = Tables(spark, data_dir)
    catalog = build_point_catalog(t.points, t.point_time_span)
    store.save("point_metadata", catalog.select(*CATALOG_COLUMNS))
    store.save("road_names", build_road_names(t.roads))
    store.save("road_geometry", t.roads)
    frame = build_tourist_road_points(build_points_on_roads(catalog, t.road_links))
    store.save("tourist_road_points", frame.select(*TOURIST_ROAD_POINT_COLUMNS))
    return store.load("tourist_road_points")


def summer_mdt_workbook(
    spark: SparkSession, data_dir: str, store: OutputStore | None = None, out_root: str | None = None
) -> DataFrame:
    """Saves the monthly road series and exports the two-summer MDT extract as a headed CSV."""
    store = _store(spark, store, out_root)
    t = Tables(spark, data_dir)
    on_roads = build_points_on_roads(build_point_catalog(t.points, None), t.road_links)
    store.save("monthly_series", build_road_traffic_series(t.monthly_traffic, on_roads))
    extract = build_summer_mdt_extract(store.load("monthly_series"))
    store.export_csv("summer_mdt_export", extract, ["Turistveg", "Veg_og_punkt", "Ar", "Maned"])
    return extract


def road_index_report(
    spark: SparkSession, data_dir: str, store: OutputStore | None = None, out_root: str | None = None
) -> DataFrame:
    """Flagship job: saves the summer point indexes and the road index table, exports the table."""
    store = _store(spark, store, out_root)
    t = Tables(spark, data_dir)
    on_roads = build_points_on_roads(build_point_catalog(t.points, None), t.road_links)
    store.save("point_index_summer", build_summer_point_index(t.point_index, on_roads))
    table = build_road_index_report(store.load("point_index_summer"), t.roads)
    store.save("road_index", table)
    saved = store.load("road_index")
    store.export_csv("road_index_export", saved, ["road_name", "index_period"])
    return saved


def network_index_report(
    spark: SparkSession, data_dir: str, store: OutputStore | None = None, out_root: str | None = None
) -> DataFrame:
    """Saves the network-wide summer index table."""
    store = _store(spark, store, out_root)
    summer_index = Inputs.from_run(Tables(spark, data_dir), store).summer_index
    store.save("network_index", build_index_table(summer_index, []))
    return store.load("network_index")


def busiest_point_july(
    spark: SparkSession, data_dir: str, store: OutputStore | None = None, out_root: str | None = None
) -> DataFrame:
    """Saves each road's busiest July point with two Julys side by side."""
    store = _store(spark, store, out_root)
    store.save("busiest_point_july", build_busiest_point_july(Inputs.from_run(Tables(spark, data_dir), store)))
    return store.load("busiest_point_july")


def curated_point_july(
    spark: SparkSession, data_dir: str, store: OutputStore | None = None, out_root: str | None = None
) -> DataFrame:
    """Saves the curated catalogue, its series and the two-July comparison of every curated point."""
    store = _store(spark, store, out_root)
    t = Tables(spark, data_dir)
    store.save("curated_catalog", Inputs.from_run(t, store).curated)
    store.save("curated_series", Inputs.from_run(t, store).curated_series)
    store.save("curated_point_july", build_curated_point_july(Inputs.from_run(t, store)))
    return store.load("curated_point_july")


def summer_selection_workbook(
    spark: SparkSession, data_dir: str, store: OutputStore | None = None, out_root: str | None = None
) -> DataFrame:
    """Exports summer month and season rows of road winners and curated points, area type first."""
    store = _store(spark, store, out_root)
    store.save("summer_selection", build_summer_selection(Inputs.from_run(Tables(spark, data_dir), store)))
    saved = store.load("summer_selection")
    store.export_csv("summer_selection_export", saved, ["area_type", "area", "trp_id", "months"])
    return saved


def report_display_tables(
    spark: SparkSession,
    data_dir: str,
    updated: dt.date | None = None,
    store: OutputStore | None = None,
    out_root: str | None = None,
) -> DataFrame:
    """Writes the report's five tables as readers see them, and returns the road index table as text.

    ``updated`` is the day of the last update, today unless given; every table carries it.
    Tables that the run has already saved are read back.
    """
    store = _store(spark, store, out_root)
    updated = updated or dt.date.today()
    t = Tables(spark, data_dir)
    inputs = Inputs.from_run(t, store)
    if "point_index_summer" not in store.paths:
        store.save("point_index_summer", inputs.summer_index)
        inputs = Inputs.from_run(t, store)

    def saved(name: str, build: Callable[[], DataFrame]) -> DataFrame:
        return store.load(name) if name in store.paths else build()

    tables = {
        "road_index": (
            index_as_text(saved("road_index", lambda: build_road_index_report(inputs.summer_index, t.roads)), updated),
            ["road_name", "index_period"],
        ),
        "network_index": (
            index_as_text(saved("network_index", lambda: build_index_table(inputs.summer_index, [])), updated), ["index_period"],
        ),
        "road_overview": (
            overview_as_text(build_road_overview(saved("tourist_road_points", lambda: build_tourist_road_points(inputs.on_roads))), updated),
            ["Turistveg"],
        ),
        "busiest_point_july": (
            comparison_as_text(saved("busiest_point_july", lambda: build_busiest_point_july(inputs)), updated), ["road_name", "label"],
        ),
        "curated_point_july": (
            comparison_as_text(saved("curated_point_july", lambda: build_curated_point_july(inputs)), updated), ["label", "nearby_name"],
        ),
    }
    for name, (table, order) in tables.items():
        store.save(f"{name}_text", table)
        store.export_csv(f"{name}_display", with_headers(store.load(f"{name}_text").orderBy(*order)))
    return store.load("road_index_text")


def tourist_road_map(
    spark: SparkSession,
    data_dir: str,
    year: int = DEFAULTS.pick_year,
    store: OutputStore | None = None,
    out_root: str | None = None,
) -> DataFrame:
    """Saves the report's map layer: roads and their points with the summer change of one year."""
    store = _store(spark, store, out_root)
    t = Tables(spark, data_dir)
    on_roads = build_points_on_roads(build_point_catalog(t.points, None), t.road_links)
    summer_index = build_summer_point_index(t.point_index, on_roads, [year])
    store.save("tourist_road_map", build_map_features(t.roads, on_roads, summer_index))
    return store.load("tourist_road_map")


def corrected_road_index(
    spark: SparkSession, data_dir: str, store: OutputStore | None = None, out_root: str | None = None
) -> DataFrame:
    """Saves each road's summer change without doubly counted sites and months that lack a volume.

    The rows left out are saved with their reason as ``road_index_quarantine``.
    """
    store = _store(spark, store, out_root)
    t = Tables(spark, data_dir)
    catalog = build_point_catalog(t.points, None)
    summer_index = build_summer_point_index(t.point_index, build_points_on_roads(catalog, t.road_links))
    marked = mark_distorting_rows(summer_index, build_double_sites(catalog, t.monthly_traffic, t.road_links))
    store.save("road_index_quarantine", marked.where(F.col("reason").isNotNull()))
    store.save("corrected_road_index", build_corrected_index(marked, t.roads))
    return store.load("corrected_road_index")


def full_refresh_run(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Rerun every job from the raw tables into one new run and list what was written.

    Readers switch to the new run output by output as each is committed; a
    stopped run leaves earlier committed outputs in place and its own partial
    folders uncommitted, and the next run replaces every output.
    """
    store = OutputStore(spark, out_root)
    for job in (
        tourist_road_points, summer_mdt_workbook, road_index_report, network_index_report,
        busiest_point_july, curated_point_july, summer_selection_workbook,
    ):
        job(spark, data_dir, store=store)
    return (
        store.written()
        .where(F.col("name").isin(list(REFRESH_OUTPUTS)))
        .select(F.col("name").alias("output_name"), F.col("n_rows"))
    )


def tourist_road_report(
    spark: SparkSession, data_dir: str, store: OutputStore | None = None, out_root: str | None = None
) -> DataFrame:
    """Report data for all roads from saved snapshots: overview, profiles and numbered sections.

    Without a store holding the snapshots, the three producing jobs run first.
    """
    if store is None:
        store = OutputStore(spark, out_root)
        tourist_road_points(spark, data_dir, store=store)
        summer_mdt_workbook(spark, data_dir, store=store)
        road_index_report(spark, data_dir, store=store)
    names = store.load("road_names")
    store.save("report_overview", build_road_overview(store.load("tourist_road_points")))
    store.save(
        "report_profiles",
        build_profile(store.load("monthly_series"), ["road_name", "trp_id", "label"]),
        partition_by=["road_name"],
    )
    sections = build_road_report_sections(store.load("road_index"), names)
    store.save("report_sections", sections, partition_by=["section"])
    return store.load("report_sections").select(
        F.col("section").cast("int").alias("section"),
        "road_name", "caption", "index_period", "juni", "juli", "august", "summer",
    )


def points_validation(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Quarantine registry rows that repeat or lack what the analyses need; keep passing rows."""
    store = OutputStore(spark, out_root)
    points = Tables(spark, data_dir).points
    store.save("points_quarantine", build_points_quarantine(points))
    quarantined = store.load("points_quarantine")
    store.save("points_passing", points.join(quarantined.select("source_order"), "source_order", "left_anti"))
    return quarantined


def monthly_traffic_validation(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Quarantine published monthly traffic rows by point-month and reason."""
    store = OutputStore(spark, out_root)
    t = Tables(spark, data_dir)
    store.save("monthly_traffic_quarantine", build_monthly_quarantine(t.monthly_traffic, t.points))
    return store.load("monthly_traffic_quarantine")


def point_index_validation(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Quarantine published point index rows by key and reason."""
    store = OutputStore(spark, out_root)
    t = Tables(spark, data_dir)
    store.save("point_index_quarantine", build_point_index_quarantine(t.point_index, t.points))
    return store.load("point_index_quarantine")
