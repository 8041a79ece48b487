"""Queries on the hand-checkable example; expected values are worked out by hand."""

import tempfile

import pytest

from roadpulse.plans import catalog, index, jobs, selection, series
from tests.worked_example import write_tables


@pytest.fixture(scope="module")
def example(spark):
    return write_tables(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def approx(x, digits=3):
    return None if x is None else round(x, digits)


def test_points_on_roads_first_row_and_first_road(spark, example):
    got = rows(catalog.points_on_roads(spark, example), "road_id", "trp_id", "label")
    assert got == [
        (1, "A", "E10 Nord-Fron"),
        (1, "B", "Fv27 Øvre Bru"),
        (2, "C", "Fv82 Sund"),
        (2, "D", "Fv82 Vik"),
    ]


def test_point_catalog_keeps_first_delivery(spark, example):
    cat = {r["trp_id"]: r for r in catalog.point_catalog(spark, example).collect()}
    assert cat["A"]["name"] == "E10 Nord-Fron"
    assert cat["A"]["road_network_link"] == 10
    assert cat["B"]["name"] == "Øvre Bru (Fv27)"
    assert cat["X"]["road_category_and_number"] == "E69"


def test_road_index_table(spark, example):
    got = [
        (r["road_name"], r["index_period"], approx(r["juni"]), approx(r["juli"]), approx(r["august"]), approx(r["summer"]))
        for r in index.road_index_table(spark, example).collect()
    ]
    assert sorted(got) == [
        ("Bergveg", "2020 - 2021", None, None, None, None),
        ("Bergveg", "2021 - 2022", 3.333, 10.0, 8.0, 7.692),
        ("Åsveg", "2020 - 2021", None, 20.0, None, 20.0),
        ("Åsveg", "2021 - 2022", 0.0, 10.0, 30.0, 10.909),
    ]


def test_network_index(spark, example):
    got = [
        (r["index_period"], approx(r["juni"]), approx(r["juli"]), approx(r["august"]), approx(r["summer"]))
        for r in index.network_index_table(spark, example).collect()
    ]
    assert sorted(got) == [
        ("2020 - 2021", None, 20.0, None, 20.0),
        ("2021 - 2022", 0.556, 10.0, 22.667, 10.294),
    ]


def test_subtotals_add_up(spark, example):
    df = index.index_with_subtotals(spark, example).collect()
    road_month = [r for r in df if r["road_id"] is not None and r["month"] is not None]
    network = {r["year"]: r for r in df if r["road_id"] is None and r["month"] is None}
    for year, net in network.items():
        assert net["base_volume"] == sum(r["base_volume"] for r in road_month if r["year"] == year)
        assert net["calculation_volume"] == sum(r["calculation_volume"] for r in road_month if r["year"] == year)


def test_dense_monthly_grid(spark, example):
    df = series.dense_monthly_traffic(spark, example)
    assert df.count() == 24
    assert df.where("mdt is not null").count() == 13


def test_busiest_point_in_month_keeps_ties(spark, example):
    got = rows(selection.busiest_point_in_month(spark, example), "road_name", "trp_id")
    assert got == [("Bergveg", "D"), ("Åsveg", "A"), ("Åsveg", "B")]


def test_busiest_point_in_season_strict_mean(spark, example):
    got = [
        (r["road_name"], r["trp_id"], approx(r["mean_mdt"]), r["n_months"])
        for r in selection.busiest_point_in_season(spark, example).collect()
    ]
    assert sorted(got) == [("Bergveg", "C", 300.333, 3), ("Åsveg", "A", 900.0, 3)]


def test_curated_catalog_drops_unknown(spark, example):
    got = rows(catalog.curated_point_catalog(spark, example), "trp_id", "label", "nearby_name")
    assert got == [("X", "E69 Kapp", "Kappet")]


def test_season_summary(spark, example):
    got = rows(selection.season_summary(spark, example), "population", "trp_id", "mdt", "index")
    # X's curated series has only the months its own gated facts show (June, July).
    assert got == [("curated", "X", 110.0, 20.0), ("road", "A", 900.0, 5.0), ("road", "C", 300.0, 5.0)]


def test_summer_selection_rows(spark, example):
    df = selection.summer_selection(spark, example)
    per_point = {r["trp_id"]: r["count"] for r in df.groupBy("trp_id").count().collect()}
    assert per_point == {"A": 4, "C": 4, "X": 3}


def test_road_overview_first_seen_lists(spark, example):
    got = rows(catalog.road_overview(spark, example), "Turistveg", "Fylker", "Veger", "lengde", "n_trps")
    assert got == [
        ("Bergveg", "Nordland", "Fv82", 40.4, 2),
        ("Åsveg", "Nordland, Innlandet", "E10, Fv27", 12.5, 2),
    ]


def test_roads_without_points(spark, example):
    got = rows(catalog.roads_without_points(spark, example), "road_id", "road_name", "n_links")
    assert got == [(3, "Tomveg", 1)]


def test_chained_index(spark, example):
    got = rows(index.chained_index(spark, example), "trp_id", "index")
    assert got == [("A", 26.0)]


def test_road_names_norwegian_order(spark, example):
    got = rows(catalog.road_names(spark, example), "name_rank", "road_name", "n_roads")
    assert got == [(1, "Bergveg", 3), (2, "Tomveg", 3), (3, "Åsveg", 3)]


def test_shared_link_conflicts(spark, example):
    got = rows(catalog.shared_link_conflicts(spark, example), "link_id", "n_roads", "chosen_road_id", "n_points")
    assert got == [(10, 2, 1, 2)]


def test_full_refresh_lists_outputs(spark, example, out_root):
    df = jobs.full_refresh_run(spark, example, out_root=out_root)
    got = dict(rows(df, "output_name", "n_rows"))
    assert set(got) == set(jobs.REFRESH_OUTPUTS)
    assert got["road_index"] == 4
    assert got["road_geometry"] == 3
    # A rerun replaces every output and gives the same counts.
    again = dict(rows(jobs.full_refresh_run(spark, example, out_root=out_root), "output_name", "n_rows"))
    assert again == got


def test_report_sections_from_snapshots(spark, example, out_root):
    got = rows(jobs.tourist_road_report(spark, example, out_root=out_root), "section", "road_name", "index_period")
    assert got == [
        (1, "Bergveg", "2020 - 2021"),
        (1, "Bergveg", "2021 - 2022"),
        (3, "Åsveg", "2020 - 2021"),
        (3, "Åsveg", "2021 - 2022"),
    ]
