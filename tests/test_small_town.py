"""Jobs on a hand-drawn town whose results can be worked out on paper.

Positions are in units of 1e-4 degree around latitude and longitude 0, where a unit is U map units
both ways.  Two buildings stand side by side with a pond between them, all on the zero meridian.
"""

import json
import math
from datetime import datetime

import numpy as np
import pytest

from kiez.plans import clustering, extract, geodata, tiles
from kiez.sources import osm

U = 6378137.0 * math.radians(1e-4)
CAFE, BAKERY, BAR, PARKING, PRIVATE, PLACE = range(101, 107)
HOUSE, LOCKED, MALL, POND, LONG, SHORT, SHORT_TOO, RING = range(1, 9)
TOWN = 1

POINTS = {
    CAFE: (-2, 1, ["amenity", "cafe"]),
    BAKERY: (-2, 1.5, ["shop", "bakery", "name", "Crumb"]),
    BAR: (8, 1, ["amenity", "bar"]),
    PARKING: (-2, 0.5, ["amenity", "parking"]),
    PRIVATE: (2, 1, ["amenity", "cafe", "access", "private"]),
    PLACE: (-1, 1, ["place", "town", "name", "Smallham"]),
}
BOXES = {
    HOUSE: (-3, 0, -1, 2, ["building", "yes"]),
    LOCKED: (7, 0, 9, 2, ["building", "yes", "access", "private"]),
    MALL: (1, 0, 3, 2, ["building", "retail", "shop", "mall"]),
    POND: (-0.5, 0.5, 0.5, 1.5, ["natural", "water", "water", "lake"]),
    RING: (-50, -50, 50, 50, []),
}
STREETS = {
    LONG: (-4, 1.8, 4, 1.8, ["highway", "residential", "name", "Long Road"]),
    SHORT: (-2.5, -1, -2.5, 3, ["highway", "footway", "name", "Short Row"]),
    SHORT_TOO: (2.5, -1, 2.5, 3, ["highway", "footway", "name", "Short Row"]),
}


@pytest.fixture(scope="module")
def town(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("town"))
    new, old = datetime(2020, 6, 15), datetime(2020, 1, 15)
    author = (1, "someone")
    nodes, ways = [], []

    def node(i, x, y, tags, version=1, ts=new):
        nodes.append((i, round(y * 1000), round(x * 1000), tags, version, 1, ts, *author))

    for i, (x, y, tags) in POINTS.items():
        node(i, x, y, tags)
    node(CAFE, 30, 30, [], 0, old)  # an older version elsewhere
    for i, (x1, y1, x2, y2, tags) in BOXES.items():
        refs = [1000 * i + k for k in range(4)]
        for ref, x, y in zip(refs, (x1, x2, x2, x1), (y1, y1, y2, y2)):
            node(ref, x, y, [])
        ways.append((i, [*refs, refs[0]], tags, 1, 1, new, *author))
    for i, (x1, y1, x2, y2, tags) in STREETS.items():
        node(1000 * i, x1, y1, [])
        node(1000 * i + 1, x2, y2, [])
        ways.append((i, [1000 * i, 1000 * i + 1], tags, 1, 1, new, *author))
    tags = ["type", "boundary", "boundary", "administrative", "admin_level", "8", "name", "Smallham"]
    relations = [(TOWN, ["way"], [RING], ["outer"], tags, 1, 1, new, *author)]
    meta = "tags array<string>, version int, changeset long, ts timestamp, uid long, user string"
    for name, rows, own in (("node", nodes, "lat long, lon long"), ("way", ways, "nodes array<long>"),
                            ("relation", relations, "member_types array<string>, member_ids array<long>, member_roles array<string>")):
        spark.createDataFrame(rows, f"id long, {own}, {meta}").write.parquet(f"{folder}/osm_{name}.parquet")
    return folder


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_layers(spark, town):
    got = {(r.layer, r.osm_id): r for r in extract.build_osm_layers(spark, town).collect()}
    assert set(got) == ({("point", i) for i in POINTS} | {("polygon", i) for i in (HOUSE, LOCKED, MALL, POND, -TOWN)}
                        | {("line", i) for i in STREETS})
    assert got["polygon", HOUSE].area == pytest.approx(4 * U * U)
    assert got["polygon", -TOWN].area == pytest.approx(10_000 * U * U)


def test_filters(spark, town):
    assert rows(extract.select_buildings(spark, town), "osm_id", "production", "notebook") == [
        (HOUSE, True, True), (LOCKED, False, True), (MALL, True, False)]
    assert rows(extract.select_water(spark, town), "osm_id") == [(POND,)]
    private = {("point", PRIVATE), ("polygon", LOCKED)}
    assert not private & set(rows(extract.exclude_private(spark, town), "layer", "osm_id"))


def test_points_in_buildings(spark, town):
    # the town's label lies on the edge of the house, which isn't inside
    assert rows(extract.join_points_in_polygons(spark, town), "point_id", "building_id") == [
        (CAFE, HOUSE), (BAKERY, HOUSE), (BAR, LOCKED), (PARKING, HOUSE), (PRIVATE, MALL)]


def test_points_of_interest(spark, town):
    got = rows(clustering.setup_pois(spark, town), "source_kind", "source_id", "building_id", "footprint")
    assert got == [("node", CAFE, HOUSE, "building"), ("node", BAKERY, HOUSE, "building"), ("node", BAR, None, "diamond"),
                   ("polygon", MALL, None, "polygon")]


def test_preclusters(spark, town):
    (p,) = clustering.setup_preclusters(spark, town).collect()
    # both buildings, and the bar's diamond of radius 10 that is 5 U further east
    assert (p.pois_count, p.min_pts, p.area) == (4, 3, round(17 * U * U + 50 * U + 100))
    assert len(rows(clustering.join_within(spark, town), "source_id")) == 4
    assert rows(geodata.filter_at_points(spark, town), "place_id", "place_name") == [(PLACE, "Smallham")]
    assert set(rows(geodata.filter_by_region(spark, town), "region_name", "within")) == {("Smallham", True)}


def test_fine_clusters_leave_the_bar_out(spark, town):
    got = clustering.adaptive_dbscan(spark, town).where("cid IS NOT NULL")
    assert rows(got, "source_id") == [(CAFE,), (BAKERY,), (MALL,)]


def test_tiles_split_at_the_meridian(spark, town):
    got = tiles.tile_aois(spark, town).collect()
    middle = {z: 2 ** (z - 1) for z in tiles.ZOOMS}
    assert {(r.zoom, r.tile_x, r.tile_y) for r in got} == {(z, m - west, m - 1) for z, m in middle.items() for west in (0, 1)}
    assert len(got) == 6 and all(r.area == pytest.approx(5.5 * U * U) for r in got)
    assert {json.loads(r.geojson)["type"] for r in got} == {"Polygon"}


def test_upsert_replaces_the_stored_table(spark, tmp_path):
    path, schema = f"{tmp_path}/current", "kind string, id long, version int, ts timestamp"
    t = datetime(2020, 1, 1)
    spark.createDataFrame([("node", 1, 2, t), ("node", 2, 1, t)], schema).write.parquet(path)
    batch = spark.createDataFrame([("node", 1, 1, t), ("node", 2, 3, t), ("way", 1, 1, t)], schema)
    for _ in range(2):  # a replay changes nothing
        osm.upsert_stored(spark, path, batch)
        assert rows(spark.read.parquet(path), "kind", "id", "version") == [("node", 1, 2), ("node", 2, 3), ("way", 1, 1)]
