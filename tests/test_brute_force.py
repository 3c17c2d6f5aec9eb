"""Spark jobs on the smallest extract checked against direct, single-process
computations of the same definitions."""

import heapq
import math
import os
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from kiez.functions import geometry as G
from kiez.functions import planar
from kiez.operators.spatial_join import _edge_array
from kiez.plans import clustering
from kiez.plans.workspace import Workspace


@pytest.fixture(scope="module")
def ws(spark, data_dir):
    return Workspace(spark, os.path.join(data_dir, "sf0.001"))


def _pois(ws):
    t = ws.pois().select("source_kind", "source_id", "building_id", "shape_id", "geom", "cx", "cy").toArrow()
    keys = list(zip(*[t.column(c).to_pylist() for c in ("source_kind", "source_id", "building_id")]))
    shapes = G.shapes_from_arrow(t.column("geom"))
    return keys, [_edge_array(s) for s in shapes], t


def _dbscan(keys, segs, rows, eps, min_pts):
    n = len(rows)
    d = planar.shape_distances([segs[i] for i in rows for _ in rows], [True] * n * n,
                               [segs[j] for _ in rows for j in rows], [True] * n * n).reshape(n, n)
    nb = [[j for j in range(n) if j != i and d[i, j] <= eps] for i in range(n)]
    core = [len(nb[i]) + 1 >= min_pts for i in range(n)]
    parent = list(range(n))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i in range(n):
        for j in nb[i]:
            if core[i] and core[j]:
                a, b = find(i), find(j)
                if a != b:
                    parent[max(a, b)] = min(a, b)
    best = {}
    for i in range(n):
        if core[i]:
            best[find(i)] = min(best.get(find(i), keys[rows[i]][1]), keys[rows[i]][1])
    out = {}
    for i in range(n):
        if core[i]:
            out[keys[rows[i]]] = (best[find(i)], True)
        else:
            cs = [best[find(j)] for j in nb[i] if core[j]]
            out[keys[rows[i]]] = (min(cs) if cs else None, False)
    return out


def test_fixed_dbscan_equals_direct(ws):
    keys, segs, _ = _pois(ws)
    want = _dbscan(keys, segs, list(range(len(keys))), 35.0, 3)
    got = {(r.source_kind, r.source_id, r.building_id): (r.cid, r.is_core)
           for r in ws.fixed_clusters().collect()}
    assert got == want


def test_adaptive_dbscan_equals_direct(ws):
    keys, segs, _ = _pois(ws)
    index = {k: i for i, k in enumerate(keys)}
    min_pts = {r.precluster_id: r.min_pts for r in ws.preclusters().collect()}
    members = {}
    for r in ws.members_within().collect():
        members.setdefault(r.precluster_id, []).append(index[(r.source_kind, r.source_id, r.building_id)])
    got = {}
    for r in ws.adaptive().collect():
        got.setdefault(r.precluster_id, {})[(r.source_kind, r.source_id, r.building_id)] = (r.cid, r.is_core)
    assert set(got) == set(members)
    for pid, rows in members.items():
        assert got[pid] == _dbscan(keys, segs, rows, 35.0, min_pts[pid])


def test_hull_areas_equal_direct(ws):
    keys, segs, t = _pois(ws)
    index = {k: i for i, k in enumerate(keys)}
    shapes = G.shapes_from_arrow(t.column("geom"))
    groups = {}
    for r in ws.adaptive().where("cid IS NOT NULL").collect():
        groups.setdefault((r.precluster_id, r.cid), []).append(index[(r.source_kind, r.source_id, r.building_id)])
    got = {(r.precluster_id, r.cid): (r.n_members, r.area) for r in ws.hulls().collect()}
    assert set(got) == set(groups)
    for k, rows in groups.items():
        pts = np.vstack([ring for i in rows for p in shapes[i] for ring in p])
        hull = planar.convex_hull(pts)
        area = abs(planar.ring_signed_area(np.vstack([hull, hull[:1]])))
        assert got[k][0] == len(rows) and got[k][1] == pytest.approx(area)


def _gc(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * 6372800.0 * math.atan2(math.sqrt(a), math.sqrt(1 - a))


def test_cluster_counts_agree(spark, ws, data_dir):
    r = clustering.count_clusters(spark, os.path.join(data_dir, "sf0.001")).collect()[0]
    assert r.n_fixed == ws.fixed_clusters().where("cid IS NOT NULL").select("cid").distinct().count()
    assert r.n_preclusters == ws.preclusters().count()


def test_box_scan_equals_all_box_pairs(spark, ws, data_dir):
    from kiez.plans import geodata

    root = os.path.join(data_dir, "sf0.001")
    pois = ws.pois().select("source_kind", "source_id", "building_id", "xmin", "ymin", "xmax", "ymax").collect()
    bnd = geodata.boundaries(ws).where("accepted").select("file_name", "xmin", "ymin", "xmax", "ymax").collect()
    want = {(b.file_name, p.source_kind, p.source_id, p.building_id) for b in bnd for p in pois
            if p.xmin <= b.xmax and b.xmin <= p.xmax and p.ymin <= b.ymax and b.ymin <= p.ymax}
    got = {tuple(r) for r in geodata.scan_layer(spark, root).collect()}
    assert got == want


def test_radius_selection_equals_direct(spark, ws, data_dir):
    from kiez.plans import geodata

    root = os.path.join(data_dir, "sf0.001")
    req = geodata.requests(ws).where("valid").select("request_id", "x", "y").collect()
    pre = ws.preclusters().select("precluster_id", "geom").toArrow()
    ids = pre.column("precluster_id").to_pylist()
    shapes = G.shapes_from_arrow(pre.column("geom"))
    want = {}
    for r in req:
        pt = np.array([[r.x, r.y, r.x, r.y]])
        for pid, s in zip(ids, shapes):
            d = planar.shape_distances([pt], [False], [_edge_array(s)], [True])[0]
            if d <= 2000.0:
                far = max(float(np.hypot(v[0] - r.x, v[1] - r.y)) for p in s for ring in p for v in ring)
                want[(r.request_id, pid)] = far <= 2000.0
    got = {(r.request_id, r.precluster_id): r.within for r in geodata.filter_by_radius(spark, root).collect()}
    assert got == want


def test_water_removal_equals_direct(spark, ws, data_dir):
    from kiez.plans import aois
    from kiez.plans.extract import water_polygons

    root = os.path.join(data_dir, "sf0.001")
    hulls = ws.hulls().where("geom_type = 'Polygon'").select("precluster_id", "cid", "geom").toArrow()
    water = water_polygons(ws).select("geom").toArrow()
    hs = G.shapes_from_arrow(hulls.column("geom"))
    ws_shapes = G.shapes_from_arrow(water.column("geom"))
    want = {}
    for pid, cid, h in zip(hulls.column("precluster_id").to_pylist(), hulls.column("cid").to_pylist(), hs):
        met = [w for w in ws_shapes
               if planar.shape_distances([_edge_array(h)], [True], [_edge_array(w)], [True])[0] == 0]
        cut = [part for w in met for part in w]
        want[(pid, cid)] = (len(met), planar.polygon_area(planar.difference(h, cut) if cut else h))
    got = {(r.precluster_id, r.cid): (r.n_water, r.area) for r in aois.subtract_water(spark, root).collect()}
    assert got.keys() == want.keys()
    for k, (n, area) in want.items():
        assert got[k][0] == n and got[k][1] == pytest.approx(area, abs=1e-6)


def test_merged_hulls_equal_direct_union(spark, ws, data_dir):
    from kiez.plans import aois

    root = os.path.join(data_dir, "sf0.001")
    hulls = ws.hulls().where("geom_type = 'Polygon'").select("geom").toArrow()
    union = planar.union([s for s in G.shapes_from_arrow(hulls.column("geom"))])
    want = sorted(round(planar.polygon_area([p]), 4) for p in union)
    got = sorted(round(r.area, 4) for r in aois.merge_overlapping(spark, root).collect())
    assert got == want


def test_single_linkage_groups_equal_direct(spark, ws, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    keys, segs, t = _pois(ws)
    shapes = G.shapes_from_arrow(t.column("geom"))
    n = len(keys)
    d = planar.shape_distances([segs[i] for i in range(n) for _ in range(n)], [True] * n * n,
                               [segs[j] for _ in range(n) for j in range(n)], [True] * n * n).reshape(n, n)
    parent = list(range(n))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i in range(n):
        for j in range(i + 1, n):
            if d[i, j] <= 100.0:
                a, b = find(i), find(j)
                if a != b:
                    parent[max(a, b)] = min(a, b)
    groups = {}
    for i in range(n):
        groups.setdefault(find(i), []).append(i)
    want = {}
    for rows in groups.values():
        pts = np.vstack([ring for i in rows for p in shapes[i] for ring in p])
        hull = planar.convex_hull(pts)
        area = abs(planar.ring_signed_area(np.vstack([hull, hull[:1]]))) if len(hull) >= 3 else 0.0
        want[min(keys[i][1] for i in rows)] = (len(rows), area)
    got = {r.group_id: (r.n_members, r.hull_area) for r in clustering.cluster_within(spark, root).collect()}
    assert got.keys() == want.keys()
    for k, (m, area) in want.items():
        assert got[k][0] == m and got[k][1] == pytest.approx(area)


def test_dissolve_per_precluster_equals_direct(spark, ws, data_dir):
    from kiez.plans import aois

    root = os.path.join(data_dir, "sf0.001")
    keys, _, t = _pois(ws)
    index = {k: i for i, k in enumerate(keys)}
    shapes = G.shapes_from_arrow(t.column("geom"))
    members = {}
    for r in ws.fixed_clusters(100.0, 3).where("cid IS NOT NULL").collect():
        members.setdefault(r.cid, []).append(index[(r.source_kind, r.source_id, r.building_id)])
    want = {}
    for pid, rows in members.items():
        u = planar.union([shapes[i] for i in rows])
        want[pid] = (len(rows), planar.polygon_area(u), len(u))
    got = {r.precluster_id: (r.n_members, r.area, r.n_parts) for r in aois.dissolve_by(spark, root).collect()}
    assert got.keys() == want.keys()
    for k, (m, area, parts) in want.items():
        assert got[k][0] == m and got[k][1] == pytest.approx(area) and got[k][2] == parts


def test_exported_areas_equal_direct_sanitising(spark, ws, data_dir):
    from kiez.plans import aois

    root = os.path.join(data_dir, "sf0.001")
    free = aois.water_free_hulls(ws).select("geom").toArrow()
    parts = [[p] for s in G.shapes_from_arrow(free.column("geom")) if s for p in s]
    want = []
    for part in planar.union(parts):
        rings = [planar.simplify_ring(r, 5.0) for r in part]
        if len(rings[0]) < 4:
            continue
        kept = planar.orient_parts([[rings[0]] + [r for r in rings[1:] if len(r) >= 4]])
        if planar.is_valid(kept):
            want.append(round(planar.polygon_area(kept), 4))
    got = sorted(round(r.area, 4) for r in aois.export_aois(spark, root).collect())
    assert got == sorted(want)


def test_candidates_follow_chosen_preclusters(spark, ws, data_dir):
    from kiez.plans import geodata

    root = os.path.join(data_dir, "sf0.001")
    per_hull = {}
    for r in ws.members_within().collect():
        per_hull[r.precluster_id] = per_hull.get(r.precluster_id, 0) + 1
    chosen = {}
    for r in geodata.filter_by_radius(spark, root).collect():
        chosen.setdefault(r.request_id, []).append(r.precluster_id)
    for r in geodata.has_candidates(spark, root).collect():
        pres = chosen.get(r.request_id, [])
        n = sum(per_hull.get(p, 0) for p in pres)
        assert (r.n_preclusters, r.n_pois, r.has_candidates) == (len(pres), n, n > 0)


def test_cluster_colours_follow_the_rank_formula(spark, ws, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    rows = clustering.color_clusters(spark, root).collect()
    ids = sorted({r.cid for r in rows if r.cid is not None})
    for r in rows:
        if r.cid is None:
            assert r.color == "#red"
            continue
        t = 2 * ids.index(r.cid) / len(ids)
        b = int(max(0, 255 * (1 - t)))
        red = int(max(0, 255 * (t - 1)))
        assert r.color == f"rgb({red}, {255 - b - red}, {b})"
