"""Areas brought up to date against a full export of all rows."""

import os

import pytest

from kiez.operators import dbscan
from kiez.plans import aois, refresh
from kiez.plans.workspace import Workspace


def test_update_equals_a_full_export(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    got = refresh.refresh_aois(spark, root, "2024-01-01T00:00:00Z").collect()
    ws = Workspace(spark, root)
    want = {r.aoi_id: r.area for r in aois.export_table(ws).collect()}
    assert {r.aoi_id: pytest.approx(r.area) for r in got if r.status != "gone"} == want
    new = refresh.State(spark, root, "new")
    for name, full in (("pois", ws.pois()), ("preclusters", ws.preclusters()), ("hulls", ws.hulls()), ("layers", ws.layers())):
        keys = [c for c in ("layer", "osm_id", "source_kind", "source_id", "building_id", "precluster_id", "cid") if c in full.columns]
        rows = [sorted((tuple(r) for r in d.selectExpr(*keys, "round(area, 3)").collect()), key=str) for d in (new.stored(name, None), full)]
        assert rows[0] == rows[1], name
    assert {r.status for r in got} & {"changed", "new"}


def test_status(spark):
    square = lambda i, x, side=10.0: (i, side * side, [[[[x, 0.0], [x + side, 0.0], [x + side, side], [x, side], [x, 0.0]]]], x, 0.0, x + side, side)
    schema = "aoi_id long, area double, geom array<array<array<array<double>>>>, xmin double, ymin double, xmax double, ymax double"
    old = spark.createDataFrame([square(1, 0.0), square(2, 20.0), square(3, 28.0), square(4, 50.0), square(5, 80.0)], schema)
    new = spark.createDataFrame([square(1, 0.0), square(2, 20.0, 18.0), square(3, 60.0), square(4, 80.0001)], schema)
    got = {(r.status, r.aoi_id): r.shared for r in refresh.compare_areas(old, new).collect()}
    assert got == {("kept", 1): pytest.approx(100), ("changed", 2): pytest.approx(180), ("new", 3): 0, ("gone", 4): 0,
                   ("kept", 4): pytest.approx(99.999)}


def test_close_points_are_searched_once(spark, data_dir, monkeypatch):
    searched = []

    def pairs(shapes, eps, *args, **kwargs):
        searched.append(eps)
        return search(shapes, eps, *args, **kwargs)

    search = dbscan.neighbour_pairs
    for module in (dbscan, refresh):
        monkeypatch.setattr(module, "neighbour_pairs", pairs)
    root = os.path.join(data_dir, "sf0.001")
    state = refresh.first_state(refresh.State(spark, root, "links"))
    assert state.stored("point_groups", None).count() == state.pois().select("shape_id").distinct().count()
    assert searched.count(refresh.LINK) == 1
    assert searched.count(0.0) == 1  # parts that touch
