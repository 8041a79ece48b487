"""Snapshots and exports: round trips, reruns and failed runs."""

import pytest
from pyspark.sql import functions as F

from roadpulse.sources.outputs import OutputStore
from roadpulse.sources.tables import load

ROWS = [("Åsveg", 1, None), ("Bjørk", None, 2.5), (None, 3, 0.0)]
SCHEMA = "road_name string, n bigint, x double"


def test_parquet_round_trip_keeps_text_nulls_and_order(spark, out_root):
    store = OutputStore(spark, out_root)
    store.save("names", spark.createDataFrame(ROWS, SCHEMA))
    back = store.load("names")
    assert back.columns == ["road_name", "n", "x"]
    assert sorted(map(tuple, back.collect()), key=str) == sorted(ROWS, key=str)


def test_csv_export_has_header_and_utf8(spark, out_root):
    store = OutputStore(spark, out_root)
    path = store.export_csv("names_csv", spark.createDataFrame(ROWS, SCHEMA), ["n"])
    back = spark.read.option("header", True).option("encoding", "UTF-8").csv(path)
    assert back.columns == ["road_name", "n", "x"]
    assert {r.road_name for r in back.collect()} == {"Åsveg", "Bjørk", None}


def test_rerun_replaces_what_readers_see(spark, out_root):
    first = OutputStore(spark, out_root)
    first.save("table", spark.createDataFrame([(1,)], "v int"))
    second = OutputStore(spark, out_root)
    second.save("table", spark.createDataFrame([(2,)], "v int"))
    assert [r.v for r in OutputStore(spark, out_root).load("table").collect()] == [2]


def test_failed_run_leaves_previous_output_visible(spark, out_root):
    good = OutputStore(spark, out_root)
    good.save("table", spark.createDataFrame([(1,)], "v int"))
    failing = OutputStore(spark, out_root)
    # A plan that fails while writing: division by zero (ANSI mode, Spark's default).
    bad = spark.createDataFrame([(1,), (0,)], "v int").select((F.lit(1) / F.col("v")).cast("int").alias("v"))
    with pytest.raises(Exception):
        failing.save("table", bad)
    assert [r.v for r in OutputStore(spark, out_root).load("table").collect()] == [1]
    assert failing.written().count() == 0


def test_large_csv_export_is_written_in_ordered_parts(spark, out_root):
    store = OutputStore(spark, out_root)
    rows = spark.range(1000).select(F.col("id").alias("n"), F.repeat(F.lit("x"), 50).alias("text"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        path = store.export_csv("large", rows.orderBy(F.rand(1)), ["n"])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    parts = sorted(spark.read.text(path).inputFiles())
    assert len(parts) > 1
    values = [int(r.n) for part in parts for r in spark.read.option("header", True).csv(part).collect()]
    assert values == list(range(1000))


def test_missing_input_column_is_reported(spark, out_root):
    # Made-up table with a renamed column.
    spark.createDataFrame([("P1", "A")], "trp_id string, nearby string").write.parquet(f"{out_root}/curated_points.parquet")
    with pytest.raises(ValueError, match="nearby_name"):
        load(spark, out_root, "curated_points")
