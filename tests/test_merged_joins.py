"""Joins whose sides grow with the map merge them; Spark would send small-looking ones to the driver."""

import json

from kiez.plans import geodata
from kiez.plans.workspace import Workspace


def plan_of(df, capsys):
    df.explain()
    return capsys.readouterr().out


def test_borders(spark, tmp_path, capsys, monkeypatch):
    # a made-up border
    ring = [[[0, 0], [1, 0], [1, 1], [0, 0]]]
    feature = {"type": "Feature", "properties": {"name": "Here"}, "geometry": {"type": "Polygon", "coordinates": ring}}
    body = json.dumps({"type": "FeatureCollection", "features": [feature]})
    spark.createDataFrame([("here.geojson", body)], "file_name string, body string").write.parquet(f"{tmp_path}/boundary_files.parquet")
    ws = Workspace(spark, str(tmp_path))
    monkeypatch.setattr(ws, "stored", lambda name, build: build())
    found = geodata.boundaries(ws)
    assert [(r.file_name, r.accepted, r.name) for r in found.collect()] == [("here.geojson", True, "Here")]
    assert "BroadcastHashJoin" not in plan_of(found, capsys)
