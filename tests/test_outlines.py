"""Outlines drawn in pieces, and shapes grown to all sides, against areas worked out on paper."""

import math
import os
import random

import numpy as np
import pytest

from kiez.functions import planar
from kiez.plans import aois, outlines

UNIT = 6378137.0 * math.radians(1e-4)  # map units in 1e-4 degree at latitude and longitude 0

# Nodes by id on a grid of 1e-4 degree; 99 has no position.
NODES = {1: (0, 0), 2: (4, 0), 3: (10, 0), 4: (10, 10), 5: (0, 10), 6: (0, 4), 11: (2, 2), 12: (4, 2), 13: (4, 4), 14: (2, 4),
         21: (20, 0), 22: (22, 0), 23: (22, 2), 24: (20, 2)}
WAYS = {1: [1, 2, 3], 2: [4, 3], 3: [4, 5], 4: [6, 5], 5: [1, 6], 6: [11, 12, 13], 7: [11, 14, 13], 8: [21, 22, 23, 24, 21], 9: [5, 99, 6], 10: [2, 6]}
SQUARE = [(w, "outer") for w in (3, 1, 5, 2, 4)]
RELATIONS = {
    1: SQUARE, 2: [*SQUARE, (6, "Inner"), (7, "inner"), (1, "outer")], 3: [*SQUARE, (8, "outer"), (1, "label")], 4: SQUARE[:-1],
    5: [*SQUARE, (77, "inner")], 6: [(3, "outer"), (1, "outer"), (5, "outer"), (2, "outer"), (9, "outer")], 7: [(8, "inner")], 8: [],
    9: [*SQUARE, (10, "outer")], 10: [*SQUARE, (6, "outer"), (7, "outer")],
}


def test_pieces_become_polygons(spark):
    nodes = [(i, round(y * 1000), round(x * 1000), []) for i, (x, y) in NODES.items()] + [(99, None, None, [])]
    nodes = spark.createDataFrame(nodes + nodes[:3], "id long, lat long, lon long, tags array<string>")
    ways = spark.createDataFrame([(i, n, []) for i, n in WAYS.items()] + [(1, WAYS[1], [])], "id long, nodes array<long>, tags array<string>")
    tags = ["type", "boundary", "name", "Smallham", "admin_level", "8"]
    relations = [(i, ["way"] * len(m), [w for w, _ in m], [r for _, r in m], tags) for i, m in RELATIONS.items()]
    relations += [relations[0], (50, ["way"], [8], ["outer"], ["type", "route"])]
    schema = "id long, member_types array<string>, member_ids array<long>, member_roles array<string>, tags array<string>"
    found = {-r.osm_id: r for r in outlines.outlines(nodes, ways, spark.createDataFrame(relations, schema)).collect()}
    assert {i: r.status for i, r in found.items()} == {1: "ok", 2: "ok", 3: "ok", 4: "open", 5: "missing", 6: "missing", 7: "open", 8: "open", 9: "open", 10: "ok"}
    shapes = {i: [[np.array(ring) for ring in part] for part in r.geom] for i, r in found.items() if r.status == "ok"}
    areas = {i: planar.polygon_area(s) / UNIT**2 for i, s in shapes.items()}
    assert areas == {1: pytest.approx(100), 2: pytest.approx(96), 3: pytest.approx(104), 10: pytest.approx(96)}
    assert [len(shapes[i]) for i in (1, 2, 3)] == [1, 1, 2] and len(shapes[2][0]) == 2
    assert all(planar.is_valid(s) for s in shapes.values())


def test_districts(spark, data_dir):
    rows = outlines.assemble_outlines(spark, os.path.join(data_dir, "sf0.001")).collect()
    assert {r.status for r in rows} >= {"ok", "open"} and all((r.wkt is None) == (r.status != "ok") for r in rows)
    assert all(r.area > 0 and r.n_parts for r in rows if r.status == "ok")


def ring(*points):
    return np.array([*points, points[0]], float)


def test_grown_shapes():
    corner = [[ring((0, 0), (100, 0), (100, 50), (50, 50), (50, 100), (0, 100))]]
    exact = 7500 + 400 * 50 - 50 * 50 + 5 * math.pi * 2500 / 4  # the strips at the inward corner overlap in a square
    assert 0.99 * exact <= planar.polygon_area(planar.grown(corner, 50.0)) <= exact
    wide, narrow = ([[ring((0, 0), (400, 0), (400, 400), (0, 400)), ring((100, 100), (100, 100 + s), (100 + s, 100 + s), (100 + s, 100))]] for s in (200, 90))
    assert len(planar.grown(wide, 50.0)[0]) == 2 and len(planar.grown(narrow, 50.0)[0]) == 1
    rng = random.Random(4)
    for shape in (corner, wide, narrow):
        found = planar.grown(shape, 50.0)
        assert planar.is_valid(found) and len(found) == 1
        edges, own = planar.segments_of(found), planar.segments_of(shape)
        for x, y in ((rng.uniform(-60, 460), rng.uniform(-60, 460)) for _ in range(400)):
            away = 0.0 if planar.locate_points([x], [y], own)[0] >= 0 else planar._point_segment_dist(x, y, *own.T).min()
            inside = planar.locate_points([x], [y], edges)[0] >= 0
            assert inside if away <= 49.75 else not inside if away > 50 else True


def test_grown_areas(spark, data_dir):
    rows = aois.grow_aois(spark, os.path.join(data_dir, "sf0.001")).collect()
    assert rows and all(r.grown_area > r.area + math.pi * 2450 for r in rows)
