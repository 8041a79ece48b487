"""Nearest roads, the map layer and the surroundings of roads. All positions are made up for the tests."""

import math
import os
import random
import struct

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadpulse.functions.geometry import line_vertices, point_wkb
from roadpulse.operators.nearest import nearest_place
from roadpulse.plans import catalog, geography, index, jobs
from roadpulse.sources.outputs import OutputStore
from roadpulse.sources.tables import load


def km(a, b):
    lon1, lat1, lon2, lat2 = map(math.radians, (*a, *b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371.0088 * math.asin(min(1, math.sqrt(h)))


def vertices(wkb):
    order = "<" if wkb[0] == 1 else ">"
    kind, n = struct.unpack(f"{order}II", wkb[1:9])
    assert kind == 2
    return [struct.unpack_from(f"{order}dd", wkb, 9 + 16 * i) for i in range(n)]


def test_nearest_place_equals_brute_force_everywhere(spark):
    rng = random.Random(1)
    near = [(5 + rng.random() * 20, 58 + rng.random() * 12) for _ in range(150)]
    far = [(rng.uniform(-180, 180), rng.uniform(-90, 90)) for _ in range(60)] + [(179.99, 0.0), (-179.99, 0.0), (0.0, 90.0), (12.0, -90.0)]
    places = [(i % 9, 5 + rng.random() * 10, 60 + rng.random() * 8) for i in range(400)] + [(20, 179.9, 0.1), (3, 7.0, 61.0), (2, 7.0, 61.0)]
    positions = [(i, *p) for i, p in enumerate([*near, *far, (7.0, 61.0)])]
    found = nearest_place(
        spark.createDataFrame(positions, "id int, lon double, lat double"), spark.createDataFrame(places, "road int, lon double, lat double"), "id", "road"
    )
    rows = {r["id"]: r for r in found.collect()}
    assert len(rows) == len(positions)
    for i, *p in positions:
        distance, road = min((km(p, q), road) for road, *q in places)
        assert rows[i]["distance_km"] == pytest.approx(distance, abs=1e-6)
        assert rows[i]["road"] == road
    assert rows[len(positions) - 1]["road"] == 2


def test_distances_are_reduced_without_sorting_them(spark, capsys):
    # Made-up positions. Every position meets many places, so sorting the pairs would take memory for all of them.
    places = spark.createDataFrame([(i, 10.0 + i / 1000, 60.0) for i in range(20)], "place long, lon double, lat double")
    positions = spark.createDataFrame([(f"P{i}", 10.0, 60.0 + i / 1000) for i in range(20)], "key string, lon double, lat double")
    nearest_place(positions, places, "key", "place").explain()
    aggregates = [line for line in capsys.readouterr().out.splitlines() if "Aggregate(" in line and "ASIN" in line]
    assert aggregates and all("HashAggregate(" in line for line in aggregates)


def test_nearest_place_among_equals_only(spark):
    positions = spark.createDataFrame([(1, "a", 10.0, 60.0), (2, "b", 10.0, 60.0), (3, "c", 10.0, 60.0), (4, None, 10.0, 60.0)], "id int, kind string, lon double, lat double")
    places = spark.createDataFrame([(7, "a", -80.0, -60.0), (8, "b", 10.0, 60.1), (9, "b", 10.0, 61.0)], "place int, kind string, lon double, lat double")
    rows = {r["id"]: r["place"] for r in nearest_place(positions, places, "id", "place", by=["kind"]).collect()}
    assert rows == {1: 7, 2: 8}
    assert nearest_place(positions, places.limit(0), "id", "place").count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_nearest_tourist_road_equals_brute_force(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    lines = {r["road_id"]: np.array(vertices(bytes(r["geometry"]))) for r in load(spark, folder, "roads").collect()}
    points = {r["trp_id"]: r for r in catalog.point_catalog(spark, folder).where("lat IS NOT NULL AND lon IS NOT NULL").collect()}
    linked = {r["trp_id"]: r["road_id"] for r in catalog.points_on_roads(spark, folder).collect()}
    rows = geography.nearest_tourist_road(spark, folder).collect()
    assert {r["trp_id"] for r in rows} == set(points) and len(rows) == len(points)

    def distance(point, road):
        lon, lat = np.radians(lines[road]).T
        x, y = math.radians(point["lon"]), math.radians(point["lat"])
        half = np.sin((lat - y) / 2) ** 2 + math.cos(y) * np.cos(lat) * np.sin((lon - x) / 2) ** 2
        return float(2 * 6371.0088 * np.arcsin(np.sqrt(half)).min())

    for r in rows:
        each = {road: distance(points[r["trp_id"]], road) for road in lines}
        assert r["distance_km"] == pytest.approx(min(each.values()), rel=1e-9)
        assert each[r["nearest_road_id"]] == pytest.approx(r["distance_km"], rel=1e-9)
        assert r["linked_road_id"] == linked.get(r["trp_id"])
        if r["linked_road_id"] is None:
            assert r["linked_distance_km"] is None
        else:
            assert r["linked_distance_km"] == pytest.approx(each[r["linked_road_id"]], rel=1e-9)
            assert r["distance_km"] <= r["linked_distance_km"]


def test_geometry_round_trip_and_errors(spark):
    line = struct.pack(">BII4d", 0, 2, 2, 10.0, 60.0, 11.0, 61.0)
    df = spark.createDataFrame([(line, 10.5, 60.5), (None, -1.0, 2.0)], "g binary, lon double, lat double")
    first, second = df.select(line_vertices("g").alias("v"), point_wkb("lon", "lat").alias("p")).collect()
    assert [tuple(v) for v in first["v"]] == [(10.0, 60.0), (11.0, 61.0)] and second["v"] is None
    assert struct.unpack("<BIdd", bytes(first["p"])) == (1, 1, 10.5, 60.5)
    with pytest.raises(Exception, match="geometry type 1"):
        df.select(line_vertices(point_wkb("lon", "lat"))).collect()


def test_map_layer_holds_every_road_and_located_point(spark, data_root, out_root):
    folder = os.path.join(data_root, "sf0.01")
    store = OutputStore(spark, out_root)
    jobs.tourist_road_map(spark, folder, store=store)
    saved = OutputStore(spark, out_root).load("tourist_road_map").collect()
    roads = {str(r["road_id"]): r for r in load(spark, folder, "roads").collect()}
    season = {str(r["road_id"]): r["summer"] for r in index.road_index_by_season(spark, folder).where("index_period = '2021 - 2022'").collect()}
    lines = [r for r in saved if r["feature_type"] == "road"]
    assert {r["feature_id"]: bytes(r["geometry"]) for r in lines} == {k: bytes(r["geometry"]) for k, r in roads.items()}
    assert {r["feature_id"]: r["change"] for r in lines} == {k: season.get(k) for k in roads}

    places = {r["trp_id"]: (r["lon"], r["lat"]) for r in catalog.point_catalog(spark, folder).collect() if r["lon"] is not None}
    labels = {r["trp_id"]: r["label"] for r in catalog.points_on_roads(spark, folder).collect() if r["trp_id"] in places}
    sums = {}
    for r in index.summer_point_index(spark, folder, [2022]).collect():
        base, calculation = sums.get(r["trp_id"], (0, 0))
        sums[r["trp_id"]] = base + (r["base_volume"] or 0), calculation + (r["calculation_volume"] or 0)
    points = [r for r in saved if r["feature_type"] == "point"]
    assert {r["feature_id"]: r["label"] for r in points} == labels and len(points) == len(labels)
    for r in points:
        assert struct.unpack("<BIdd", bytes(r["geometry"]))[2:] == places[r["feature_id"]]
        base, calculation = sums.get(r["feature_id"], (0, 0))
        assert r["change"] == (pytest.approx(100 * (calculation / base - 1), abs=1e-9) if base else None)


def test_a_road_in_two_counties_counts_each_surrounding_point_once(spark):
    def point(key, link, county):
        return key, link, county, key, None
    known = spark.createDataFrame(
        [point("a", 1, 1), point("b", 1, 1), point("c", 1, 2), point("x", None, 1), point("y", 9, 2), point("z", None, 3), point("n", None, None)],
        "trp_id string, road_network_link long, county_geono int, name string, road_category_and_number string",
    )
    links = spark.createDataFrame([(1, 5, "R", 1.0, 1)], "link_id long, road_id long, road_name string, road_length_m double, source_order long")
    roads = spark.createDataFrame([(5, "R")], "road_id long, road_name string")
    volumes = {"a": (100, 110), "x": (100, 150), "y": (300, 300), "z": (1, 99), "n": (1, 99)}
    rows = [(k, 2022, 7, "ALL", "month", None, None, *v) for k, v in volumes.items()] + [("y", 2022, 8, "ALL", "month", None, None, None, 50)]
    point_index = spark.createDataFrame(
        rows, "trp_id string, year int, month int, day_type string, period string, index_total double, index_total_p double, base_volume long, calculation_volume long"
    )
    (row,) = geography.build_index_vs_surroundings(known, links, roads, point_index).collect()
    assert (row["road_id"], row["year"], row["road_name"], row["n_points"]) == (5, 2022, "R", 2)
    assert (row["road_change"], row["surrounding_change"], row["difference"]) == pytest.approx((10.0, 25.0, -15.0))
