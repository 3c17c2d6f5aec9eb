"""Visits to areas, against a plain walk through every track."""

import datetime as dt
import os
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from kiez.functions import geometry as G
from kiez.functions import planar
from kiez.plans import aois, visits
from kiez.plans.workspace import Workspace

TRACKS = "track_id long, ts timestamp, lat long, lon long"


def expected(fixes, areas):
    """``{aoi_id: (visits, tracks, minutes, busiest hour)}`` of fixes ``track, microseconds, x, y``."""
    tracks = {}
    for track, t, x, y in sorted(set(fixes)):
        tracks.setdefault(track, []).append((t, x, y))
    result = {}
    for aoi, shape in areas.items():
        found = []
        for track, rows in tracks.items():
            t, x, y = (np.array(c) for c in zip(*rows))
            inside = planar.locate_points(x, y, planar.segments_of(shape)) >= 0
            run = []
            for at, here in [*zip(t.tolist(), inside), (0, False)]:
                if run and (not here or at - run[-1] > 600e6):
                    if run[-1] - run[0] >= 300e6:
                        found.append((track, run[0], run[-1]))
                    run = []
                if here:
                    run.append(at)
        hours = Counter(first // 3_600_000_000 % 24 for _, first, _ in found)
        busiest = min(hours, key=lambda h: (-hours[h], h), default=None)
        result[aoi] = (len(found), len({f[0] for f in found}), round(sum(b - a for _, a, b in found) / 60e6, 3), busiest)
    return result


def counted(areas, found):
    return {r.aoi_id: (r.n_visits, r.n_tracks, round(r.minutes, 3), r.busiest_hour) for r in visits.busyness(areas, found).collect()}


def square(spark):
    ring = [[0.0, 0.0], [100.0, 0.0], [100.0, 100.0], [0.0, 100.0], [0.0, 0.0]]
    far = [[x + 9000.0, y] for x, y in ring]
    df = spark.createDataFrame([(1, [[ring]]), (2, [[far]])], "aoi_id long, geom array<array<array<array<double>>>>")
    return df.select("*", *G.bbox_columns("geom"))


def test_what_ends_a_visit(spark):
    def fixes(track, *minutes, away=()):
        start = dt.datetime(2026, 6, 1, 9, 50)
        return [(track, start + dt.timedelta(minutes=m), 90_000 if m in away else 1000, 1000) for m in minutes]

    rows = fixes(1, 0, 5, 15, 25, 70, 74)           # over the hour; then a gap and too short a stay
    rows += fixes(2, 0, 3, 6, 9, 12, away=(6,))     # one fix outside cuts it into two short ones
    rows += fixes(3, 0, 5, 16, 21) + fixes(3, 21)   # eleven minutes without a fix; one row repeated
    rows += [(4, dt.datetime(2026, 6, 1, 10, 0), None, None)]
    rows += fixes(5, *range(0, 400, 9))             # a device that stays for hours
    areas = square(spark)
    found = visits.visits(spark.createDataFrame(rows[::-1], TRACKS), areas)
    assert counted(areas, found) == {1: (4, 3, 25 + 5 + 5 + 396, 9), 2: (0, 0, 0, None)}


def test_no_tracks(spark):
    areas = square(spark)
    assert counted(areas, visits.visits(spark.createDataFrame([], TRACKS), areas)) == {1: (0, 0, 0, None), 2: (0, 0, 0, None)}


def test_given_tracks(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    ws = Workspace(spark, root)
    areas = aois.export_table(ws)
    shapes = {r.aoi_id: [[np.array(ring) for ring in part] for part in r.geom] for r in areas.select("aoi_id", "geom").collect()}
    fixes = ws.raw("track_point").where("lat IS NOT NULL AND lon IS NOT NULL").select(
        "track_id", F.unix_micros("ts"), G.lon_to_x("lon / 1e7"), G.lat_to_y("lat / 1e7"))
    got = {r.aoi_id: (r.n_visits, r.n_tracks, round(r.minutes, 3), r.busiest_hour) for r in visits.count_visits(spark, root).collect()}
    assert got == expected([tuple(r) for r in fixes.collect()], shapes)
    assert any(n for n, *_ in got.values())
