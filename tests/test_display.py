"""Formatted text of report tables."""

import datetime as dt
import os

from roadpulse.functions.columns import date_label, display_number
from roadpulse.plans import catalog, display, index, jobs, selection
from roadpulse.sources.outputs import OutputStore


def test_numbers_as_text(spark):
    values = [None, -3.25, 0.25, 0.35, -0.04, 1234567.5, 12.0]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, x double").orderBy("i")
    one = [r[0] for r in df.select(display_number("x")).collect()]
    assert one == ["", "-3.2", "0.2", "0.4", "-0.0", "1234567.5", "12.0"]
    whole = [r[0] for r in df.select(display_number("x", 0, " ")).collect()]
    assert whole == ["", "-3", "0", "0", "-0", "1 234 568", "12"]


def test_date_in_words(spark):
    df = spark.createDataFrame([(dt.date(2023, 7, 3),), (None,)], "d date")
    assert [r[0] for r in df.select(date_label("d")).collect()] == ["3. juli, 2023", None]


def test_report_tables_are_text(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    for query in (display.road_index_display, display.busiest_point_display):
        table = query(spark, folder, dt.date(2023, 5, 17))
        assert {dtype for _, dtype in table.dtypes} == {"string"}
        assert {r["Sist oppdatert"] for r in table.collect()} == {"17. mai, 2023"}


def test_five_report_tables_are_written_with_headers(spark, data_root, out_root):
    folder, store = os.path.join(data_root, "sf0.01"), OutputStore(spark, out_root)
    table = jobs.report_display_tables(spark, folder, dt.date(2023, 7, 5), store=store)
    assert table.dtypes == [(c, "string") for c in ("road_name", "index_period", "juni", "juli", "august", "summer", "updated")]
    texts = {(r["road_name"], r["index_period"]): r for r in table.collect()}
    numbers = index.road_index_table(spark, folder).collect()
    assert len(texts) == len(numbers)
    for r in numbers:
        text = texts[r["road_name"], r["index_period"]]
        assert text["updated"] == "5. juli, 2023"
        assert [text[c] for c in ("juni", "juli", "august", "summer")] == ["" if r[c] is None else f"{r[c]:.1f}" for c in ("juni", "juli", "august", "summer")]

    def written(name):
        return spark.read.option("header", True).option("encoding", "UTF-8").csv(store.current_path(f"{name}_display"))

    network = written("network_index")
    assert network.columns == ["Periode", "juni", "juli", "august", "juni - august", "Sist oppdatert"]
    assert network.count() == index.network_index_table(spark, folder).count()
    assert written("road_index").columns[:2] == ["Nasjonal turistveg", "Periode"]
    lengths = {r["Nasjonal turistveg"]: r["Lengde (km)"] for r in written("road_overview").collect()}
    assert lengths == {r["Turistveg"]: f"{r['lengde']:.0f}" for r in catalog.road_overview(spark, folder).collect()}
    busiest = written("busiest_point_july").collect()
    wanted = selection.busiest_point_comparison(spark, folder).collect()
    assert sorted(r["MDT juli 2022"] for r in busiest) == sorted(f"{r['mdt_2022']:,.0f}".replace(",", " ") for r in wanted)
    curated = written("curated_point_july")
    assert curated.columns[:2] == ["Veg, sted", "Område"] and curated.count() == selection.curated_point_comparison(spark, folder).count()
