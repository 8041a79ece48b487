"""Spark queries against their reference SQL, on the test tables and on the odd-rows copy."""

import os

import pytest

from roadpulse.plans import catalog, counts, geography, hours, index, jobs, quality, refresh, selection, series, trends
from roadpulse.plans.sql import names, reference_sql
from tests.comparison import duckdb_rows, same_rows

QUERIES = {
    "scan_points": catalog.scan_points,
    "scan_point_time_span": catalog.scan_point_time_span,
    "scan_roads": catalog.scan_roads,
    "scan_monthly_traffic": series.scan_monthly_traffic,
    "scan_point_index": index.scan_point_index,
    "road_index_table": index.road_index_table,
    "network_index_table": index.network_index_table,
    "summer_traffic_extract": series.summer_mdt_extract,
    "busiest_point_comparison": selection.busiest_point_comparison,
    "curated_point_comparison": selection.curated_point_comparison,
    "selected_roads_export": selection.summer_selection,
    "point_catalog": catalog.point_catalog,
    "road_names": catalog.road_names,
    "points_on_roads": catalog.points_on_roads,
    "road_overview": catalog.road_overview,
    "curated_point_catalog": catalog.curated_point_catalog,
    "duplicate_point_audit": catalog.duplicate_point_audit,
    "roads_without_points": catalog.roads_without_points,
    "shared_link_conflicts": catalog.shared_link_conflicts,
    "points_validation": jobs.points_validation,
    "tourist_road_points": jobs.tourist_road_points,
    "summer_point_index": index.summer_point_index,
    "road_index_by_month": index.road_index_by_month,
    "road_index_by_season": index.road_index_by_season,
    "road_index_report": jobs.road_index_report,
    "network_index_report": jobs.network_index_report,
    "road_report_sections": index.road_report_sections,
    "tourist_road_report": jobs.tourist_road_report,
    "index_with_subtotals": index.index_with_subtotals,
    "curated_point_index": index.curated_point_index,
    "chained_index": index.chained_index,
    "county_index_table": index.county_index_table,
    "day_type_road_index": index.day_type_road_index,
    "year_to_date_network_index": index.year_to_date_network_index,
    "point_index_validation": jobs.point_index_validation,
    "dense_monthly_traffic": series.dense_monthly_traffic,
    "road_traffic_series": series.road_traffic_series,
    "summer_mdt_workbook": jobs.summer_mdt_workbook,
    "curated_traffic_series": series.curated_traffic_series,
    "monthly_traffic_wide": series.monthly_traffic_wide,
    "seasonal_profile": series.seasonal_profile,
    "curated_seasonal_profile": series.curated_seasonal_profile,
    "point_year_over_year_mdt": series.point_year_over_year_mdt,
    "annual_average_daily_traffic": series.annual_average_daily_traffic,
    "top_busiest_points_network": series.top_busiest_points_network,
    "monthly_traffic_validation": jobs.monthly_traffic_validation,
    "monthly_traffic_year_refresh": refresh.monthly_traffic_year_refresh,
    "busiest_point_in_month": selection.busiest_point_in_month,
    "busiest_point_july": jobs.busiest_point_july,
    "append_manual_pick": selection.append_manual_pick,
    "busiest_point_in_season": selection.busiest_point_in_season,
    "season_month_detail": selection.season_month_detail,
    "season_summary": selection.season_summary,
    "summer_selection_workbook": jobs.summer_selection_workbook,
    "curated_point_july": jobs.curated_point_july,
    "hourly_counts_ingest": counts.hourly_counts_ingest,
    "daily_counts_from_hourly": counts.daily_counts_from_hourly,
    "daily_counts_upsert": refresh.daily_counts_upsert,
    "monthly_traffic_from_counts": counts.monthly_traffic_from_counts,
    "point_index_from_counts": counts.point_index_from_counts,
    "road_index_from_counts": counts.road_index_from_counts,
    "mdt_vs_counts_reconciliation": counts.mdt_vs_counts_reconciliation,
    "index_vs_counts_reconciliation": counts.index_vs_counts_reconciliation,
    "point_data_completeness": counts.point_data_completeness,
    "peak_hour_per_point": counts.peak_hour_per_point,
    "hourly_profile_by_weekday": counts.hourly_profile_by_weekday,
    "design_hour_volume": counts.design_hour_volume,
    "monthly_volume_revisions": counts.monthly_volume_revisions,
    "double_registered_sites": quality.double_registered_sites,
    "road_index_contributions": index.road_index_contributions,
    "corrected_road_index": jobs.corrected_road_index,
    "road_summer_mdt": series.road_summer_mdt,
    "annual_traffic_estimates": trends.annual_traffic_estimates,
    "neighbour_point_lag": hours.neighbour_point_lag,
    "road_index_vs_surroundings": geography.road_index_vs_surroundings,
}


def test_every_reference_has_a_query():
    assert set(names()) <= set(QUERIES)


def _compare(spark, folder, name):
    df = QUERIES[name](spark, folder)
    cols, want = duckdb_rows(folder, reference_sql(name))
    assert df.columns == cols, f"{name}: columns {df.columns} != {cols}"
    diff = same_rows([tuple(r) for r in df.collect()], want)
    assert diff is None, f"{name}: {diff}"
