"""Unions spread over tasks, against areas worked out on paper and one union at once."""

import random

import numpy as np
import pytest

from kiez.functions import geometry as G
from kiez.functions import planar
from kiez.plans import aois

SCHEMA = "town string, id long, geom array<array<array<array<double>>>>"


def box(x, y, w, h):
    return [[[[float(a), float(b)] for a, b in ((x, y), (x + w, y), (x + w, y + h), (x, y + h), (x, y))]]]


def united(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    return aois.dissolve(df.select("*", *G.bbox_columns("geom")), ["town"], "id", counted=True).collect()


def arrays(geom):
    return [[np.array(r) for r in p] for p in geom]


def test_one_area_over_many_cells(spark):
    # A frame of 4 x 40 houses around a courtyard, 12 km wide, so that it spans three sizes of cells and the origin.
    side = [(300 * k - 6000, -6000) for k in range(40)]
    frame = [*side, *[(y, x) for x, y in side], *[(x, 6000) for x, _ in side], *[(6000, y + 300) for y, _ in side]]
    rows = [("a", k + 10, box(x, y, 300, 300)) for k, (x, y) in enumerate(frame)]
    rows += [("a", 5, box(0, 0, 100, 100)), ("b", 7, box(0, 0, 100, 100)), ("b", 8, box(0, 0, 100, 100)), ("b", 9, box(100, 100, 50, 50))]
    found = sorted((r.town, r.first_key, r.n_shapes, len(r.geom[0]), round(planar.polygon_area(arrays(r.geom)), 3)) for r in united(spark, rows))
    houses = len({(x, y) for x, y in frame})
    assert found == [("a", 5, 1, 1, 10000.0), ("a", 10, len(frame), 2, houses * 90000.0), ("b", 7, 2, 1, 10000.0), ("b", 9, 1, 1, 2500.0)]


def test_equals_one_union(spark):
    rng = random.Random(4)
    shapes = {k: box(rng.randrange(0, 4000), rng.randrange(0, 4000), rng.randrange(50, 700), rng.randrange(50, 700)) for k in range(160)}
    rows = united(spark, [("a", k, s) for k, s in shapes.items()])
    whole = planar.union([arrays(s) for s in shapes.values()])
    assert sum(r.n_shapes for r in rows) == len(shapes)
    assert sorted((round(planar.polygon_area(arrays(r.geom)), 3), len(r.geom[0])) for r in rows) == sorted(
        (round(planar.polygon_area([p]), 3), len(p)) for p in whole)
    assert all(planar.is_valid(arrays(r.geom)) for r in rows)


@pytest.mark.parametrize("meet", [True, False])
def test_courtyard_closed_by_a_corner(meet):
    # Four houses around a yard; the last touches the first in one point only, or not at all.
    houses = [box(0, 0, 3, 1), box(2, 1, 1, 2), box(0, 2, 2, 1), box(-1 if meet else -2, 1, 1, 2)]
    found = planar.union([arrays(h) for h in houses])
    assert [len(part) for part in found] == ([2] if meet else [1, 1])
    assert all(planar.is_valid([p]) for p in found)
    assert planar.polygon_area(found) == pytest.approx(9)
