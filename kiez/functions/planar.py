"""Planar geometry helpers that run inside Spark tasks.

Shapes are plain nested lists, the same nesting as GeoJSON MultiPolygon
coordinates: a shape is a list of parts, a part a list of rings or paths,
a ring an ``(n, 2)`` float array.  Polygon rings are closed (first vertex
repeated last); shells run counter-clockwise and holes clockwise.

Everything here works on one shape or one small group of shapes at a
time.  Spark does the partitioning, joining and grouping; these functions
are the per-row arithmetic that Spark's built-in expressions cannot state.
"""

from __future__ import annotations

import math

import numpy as np

TWO_PI = 2.0 * math.pi
LEAST_DIG = 0.01  # area that a dig past the target must remove
PAIRS_AT_ONCE = 2_000_000  # pairs of points or edges compared in one array


# ---------------------------------------------------------------- measures

def ring_signed_area(ring: np.ndarray) -> float:
    """Shoelace area, positive for counter-clockwise rings."""
    if len(ring) < 4:
        return 0.0
    x = ring[:, 0] - ring[0, 0]
    y = ring[:, 1] - ring[0, 1]
    return 0.5 * float(np.sum(x[:-1] * y[1:] - x[1:] * y[:-1]))


def polygon_area(parts) -> float:
    """Area of a (multi)polygon: shells minus holes."""
    total = 0.0
    for part in parts:
        for k, ring in enumerate(part):
            a = abs(ring_signed_area(ring))
            total += a if k == 0 else -a
    return total


def _ring_moments(ring: np.ndarray, ox: float, oy: float):
    x = ring[:, 0] - ox
    y = ring[:, 1] - oy
    c = x[:-1] * y[1:] - x[1:] * y[:-1]
    a = 0.5 * float(np.sum(c))
    mx = float(np.sum((x[:-1] + x[1:]) * c)) / 6.0
    my = float(np.sum((y[:-1] + y[1:]) * c)) / 6.0
    return a, mx, my


def polygon_centroid(parts):
    """Area-weighted centroid with holes subtracted; ``(nan, nan)`` if empty."""
    if not parts or not parts[0]:
        return float("nan"), float("nan")
    ox, oy = float(parts[0][0][0, 0]), float(parts[0][0][0, 1])
    ta = tx = ty = 0.0
    for part in parts:
        for k, ring in enumerate(part):
            if len(ring) < 4:
                continue
            a, mx, my = _ring_moments(ring, ox, oy)
            sign = 1.0 if (a >= 0) == (k == 0) else -1.0
            ta += sign * a
            tx += sign * mx
            ty += sign * my
    if ta == 0.0:
        pts = np.concatenate([r for p in parts for r in p])
        return float(pts[:, 0].mean()), float(pts[:, 1].mean())
    return ox + tx / ta, oy + ty / ta


def path_length(path: np.ndarray) -> float:
    if len(path) < 2:
        return 0.0
    d = np.diff(path, axis=0)
    return float(np.sum(np.hypot(d[:, 0], d[:, 1])))


# ------------------------------------------------------------- normalising

def close_ring(ring: np.ndarray) -> np.ndarray:
    if len(ring) and (ring[0, 0] != ring[-1, 0] or ring[0, 1] != ring[-1, 1]):
        ring = np.vstack([ring, ring[:1]])
    return ring


def orient_ring(ring: np.ndarray, ccw: bool) -> np.ndarray:
    a = ring_signed_area(ring)
    if (a > 0) != ccw and a != 0:
        return ring[::-1].copy()
    return ring


def orient_parts(parts):
    """Shells counter-clockwise, holes clockwise."""
    return [[orient_ring(r, k == 0) for k, r in enumerate(p)] for p in parts]


# ------------------------------------------------------------ convex hull

def convex_hull(points: np.ndarray) -> np.ndarray:
    """Andrew's monotone chain; returns hull vertices counter-clockwise, not
    closed, with collinear and repeated points removed."""
    pts = np.unique(np.asarray(points, dtype=float).reshape(-1, 2), axis=0)
    if len(pts) <= 2:
        return pts
    ox, oy = pts[0]
    p = pts - (ox, oy)

    def half(seq):
        out = []
        for q in seq:
            while len(out) >= 2:
                a, b = out[-2], out[-1]
                if (b[0] - a[0]) * (q[1] - a[1]) - (b[1] - a[1]) * (q[0] - a[0]) <= 0:
                    out.pop()
                else:
                    break
            out.append(q)
        return out

    lower = half(p)
    upper = half(p[::-1])
    hull = np.array(lower[:-1] + upper[:-1])
    return hull + (ox, oy)


def hull_shape(points: np.ndarray):
    """Convex hull as ``(geom_type, parts)``: a Point, LineString or Polygon."""
    h = convex_hull(points)
    if len(h) == 1:
        return "Point", [[h]]
    if len(h) == 2:
        return "LineString", [[h]]
    return "Polygon", [[np.vstack([h, h[:1]])]]


# ------------------------------------------------------ point predicates

def segments_of(parts, closed: bool = True) -> np.ndarray:
    """All edges of a shape as an ``(s, 4)`` array ``x1, y1, x2, y2``."""
    segs = [np.hstack([r[:-1], r[1:]]) for p in parts for r in p if len(r) >= 2]
    if not segs:
        return np.zeros((0, 4))
    return np.vstack(segs)


def winding(px: np.ndarray, py: np.ndarray, segs: np.ndarray) -> np.ndarray:
    """Winding number of each point with respect to oriented edges."""
    px = np.asarray(px, dtype=float)[:, None]
    py = np.asarray(py, dtype=float)[:, None]
    x1, y1, x2, y2 = (segs[None, :, i] for i in range(4))
    out = np.empty(len(px), dtype=int)
    step = max(1, PAIRS_AT_ONCE // max(1, len(segs)))
    for s in range(0, len(px), step):
        qx, qy = px[s:s + step], py[s:s + step]
        side = (x2 - x1) * (qy - y1) - (qx - x1) * (y2 - y1)
        up = (y1 <= qy) & (y2 > qy) & (side > 0)
        down = (y2 <= qy) & (y1 > qy) & (side < 0)
        out[s:s + step] = np.sum(up, axis=1) - np.sum(down, axis=1)
    return out


def locate_points(px, py, segs: np.ndarray, tol: float = 1e-9):
    """For each point: 1 inside, 0 on the boundary, -1 outside (even-odd)."""
    px = np.asarray(px, dtype=float)
    py = np.asarray(py, dtype=float)
    if len(segs) == 0:
        return -np.ones(len(px), dtype=int)
    out = np.empty(len(px), dtype=int)
    step = max(1, PAIRS_AT_ONCE // max(1, len(segs)))
    for s in range(0, len(px), step):
        qx = px[s:s + step, None]
        qy = py[s:s + step, None]
        x1, y1, x2, y2 = (segs[None, :, i] for i in range(4))
        crosses = ((y1 > qy) != (y2 > qy))
        with np.errstate(divide="ignore", invalid="ignore"):
            xi = x1 + (qy - y1) * (x2 - x1) / (y2 - y1)
        inside = np.sum(crosses & (qx < xi), axis=1) % 2 == 1
        d = _point_segment_dist(qx, qy, x1, y1, x2, y2)
        on = np.any(d <= tol, axis=1)
        out[s:s + step] = np.where(on, 0, np.where(inside, 1, -1))
    return out


def _point_segment_dist(px, py, x1, y1, x2, y2):
    dx = x2 - x1
    dy = y2 - y1
    ll = dx * dx + dy * dy
    with np.errstate(divide="ignore", invalid="ignore"):
        t = np.where(ll > 0, ((px - x1) * dx + (py - y1) * dy) / ll, 0.0)
    t = np.clip(t, 0.0, 1.0)
    return np.hypot(px - (x1 + t * dx), py - (y1 + t * dy))


# ------------------------------------------------- pairwise shape tests

def _pad(seg_list, n_max):
    out = np.full((len(seg_list), n_max, 4), np.nan)
    for i, s in enumerate(seg_list):
        out[i, : len(s)] = s
    return out


def _batch_min_vertex_dist(va, sb):
    """va (n, k, 2) vertices, sb (n, m, 4) segments -> (n,) min distance."""
    px = va[:, :, None, 0]
    py = va[:, :, None, 1]
    x1, y1, x2, y2 = (sb[:, None, :, i] for i in range(4))
    d = _point_segment_dist(px, py, x1, y1, x2, y2)
    return np.nanmin(np.where(np.isnan(d), np.inf, d).reshape(len(va), -1), axis=1)


def _batch_cross(sa, sb):
    """Any proper or touching intersection between edges of a and b."""
    ax1, ay1, ax2, ay2 = (sa[:, :, None, i] for i in range(4))
    bx1, by1, bx2, by2 = (sb[:, None, :, i] for i in range(4))
    d1 = (bx2 - bx1) * (ay1 - by1) - (by2 - by1) * (ax1 - bx1)
    d2 = (bx2 - bx1) * (ay2 - by1) - (by2 - by1) * (ax2 - bx1)
    d3 = (ax2 - ax1) * (by1 - ay1) - (ay2 - ay1) * (bx1 - ax1)
    d4 = (ax2 - ax1) * (by2 - ay1) - (ay2 - ay1) * (bx2 - ax1)
    hit = (d1 * d2 < 0) & (d3 * d4 < 0)
    return np.any(hit.reshape(len(sa), -1), axis=1)


def _batch_inside(pt, sb):
    """pt (n, 2) strictly inside the even-odd region of sb (n, m, 4)."""
    qx = pt[:, None, 0]
    qy = pt[:, None, 1]
    x1, y1, x2, y2 = (sb[:, :, i] for i in range(4))
    crosses = (y1 > qy) != (y2 > qy)
    with np.errstate(divide="ignore", invalid="ignore"):
        xi = x1 + (qy - y1) * (x2 - x1) / (y2 - y1)
    return np.sum(crosses & (qx < xi), axis=1) % 2 == 1


def _any_ring_inside(sa, sb):
    """Whether the first vertex of any ring of a lies strictly inside b; a ring
    starts where an edge doesn't continue the one before."""
    inside = _batch_inside(sa[:, 0, :2], sb)
    pair, edge = np.nonzero(np.any(sa[:, 1:, :2] != sa[:, :-1, 2:], axis=2) & ~np.isnan(sa[:, 1:, 0]))
    step = max(1, 1_000_000 // sb.shape[1])
    for at in range(0, len(pair), step):
        rows = pair[at:at + step]
        np.logical_or.at(inside, rows, _batch_inside(sa[rows, edge[at:at + step] + 1, :2], sb[rows]))
    return inside


def _vertices(segs):
    if len(segs) == 0:
        return np.zeros((0, 2))
    return np.vstack([segs[:, :2], segs[-1:, 2:]]) if len(segs) else segs[:, :2]


def shape_distances(shapes_a, area_a, shapes_b, area_b, budget: int = 3_000_000):
    """Smallest planar distance for each pair ``(shapes_a[i], shapes_b[i])``.

    A shape is given as its edge array (``segments_of``); for a point, a
    single zero-length edge.  ``area_a``/``area_b`` say whether a side has an
    interior (a polygon), so that containment counts as distance 0.
    Work is vectorised over pairs in chunks of about ``budget`` edge pairs.
    """
    n = len(shapes_a)
    out = np.full(n, np.inf)
    if n == 0:
        return out
    size = np.array([max(1, len(a)) * max(1, len(b)) for a, b in zip(shapes_a, shapes_b)])
    order = np.argsort(size, kind="stable")
    start = 0
    while start < n:
        stop = start + 1
        while stop < n and size[order[stop]] * (stop - start + 1) <= budget:
            stop += 1
        idx = order[start:stop]
        la = max(len(shapes_a[i]) for i in idx)
        lb = max(len(shapes_b[i]) for i in idx)
        sa = _pad([shapes_a[i] for i in idx], max(1, la))
        sb = _pad([shapes_b[i] for i in idx], max(1, lb))
        va = np.concatenate([sa[:, :, :2], sa[:, :, 2:]], axis=1)
        vb = np.concatenate([sb[:, :, :2], sb[:, :, 2:]], axis=1)
        d = np.minimum(_batch_min_vertex_dist(va, sb), _batch_min_vertex_dist(vb, sa))
        zero = _batch_cross(sa, sb)
        ia = np.asarray([area_a[i] for i in idx], dtype=bool)
        ib = np.asarray([area_b[i] for i in idx], dtype=bool)
        if ib.any():
            zero |= ib & _any_ring_inside(sa, sb)
        if ia.any():
            zero |= ia & _any_ring_inside(sb, sa)
        out[idx] = np.where(zero, 0.0, d)
        start = stop
    return out


def covers(outer_parts, inner_parts, inner_is_area: bool, tol: float = 1e-9) -> bool:
    """True when no point of ``inner`` lies outside the polygon ``outer``
    (boundary contact allowed)."""
    so = segments_of(outer_parts)
    si = segments_of(inner_parts)
    if len(outer_parts) == 1 and len(outer_parts[0]) == 1 and is_convex_ring(outer_parts[0][0]):
        # a convex polygon holding every vertex holds their convex hull
        pts = np.concatenate([r for p in inner_parts for r in p])
        return bool(np.all(locate_points(pts[:, 0], pts[:, 1], so, tol) >= 0))
    if len(si) == 0:
        pts = np.concatenate([r for p in inner_parts for r in p])
        return bool(np.all(locate_points(pts[:, 0], pts[:, 1], so, tol) >= 0))
    if len(so) == 0:
        return False
    verts = np.vstack([si[:, :2], si[:, 2:]])
    if np.any(locate_points(verts[:, 0], verts[:, 1], so, tol) < 0):
        return False
    # split the inner edges at every crossing with the outer boundary and
    # require every piece's midpoint to stay inside or on the boundary
    pieces = _split_segments_against(si, so)
    mid_x = 0.5 * (pieces[:, 0] + pieces[:, 2])
    mid_y = 0.5 * (pieces[:, 1] + pieces[:, 3])
    if np.any(locate_points(mid_x, mid_y, so, tol) < 0):
        return False
    if inner_is_area:
        # an outer hole wholly inside the inner shape is not covered
        vo = so[:, :2]
        if np.any(locate_points(vo[:, 0], vo[:, 1], si, tol) > 0):
            return False
        # nor is one that touches its edge all around; no inner edge enters a hole here, so one point tells
        holes = [interior_point([[ring]]) for part in outer_parts for ring in part[1:]]
        if holes and np.any(locate_points(*np.array(holes).T, si, tol) > 0):
            return False
    return True


def is_convex_ring(ring: np.ndarray) -> bool:
    """True for a closed ring whose turns all go the same way (collinear
    vertices allowed)."""
    r = ring[:-1] if len(ring) > 1 and np.all(ring[0] == ring[-1]) else ring
    if len(r) < 3:
        return False
    a = r
    b = np.roll(r, -1, axis=0)
    c = np.roll(r, -2, axis=0)
    cross = (b[:, 0] - a[:, 0]) * (c[:, 1] - b[:, 1]) - (b[:, 1] - a[:, 1]) * (c[:, 0] - b[:, 0])
    return bool(np.all(cross >= 0) or np.all(cross <= 0))


def _split_segments_against(segs, cutters):
    """Split each edge of ``segs`` wherever it meets an edge of ``cutters``."""
    out = []
    for s in segs:
        ts = [0.0, 1.0]
        x1, y1, x2, y2 = s
        rx, ry = x2 - x1, y2 - y1
        qx, qy = cutters[:, 0], cutters[:, 1]
        sx, sy = cutters[:, 2] - qx, cutters[:, 3] - qy
        den = rx * sy - ry * sx
        with np.errstate(divide="ignore", invalid="ignore"):
            t = ((qx - x1) * sy - (qy - y1) * sx) / den
            u = ((qx - x1) * ry - (qy - y1) * rx) / den
        ok = (den != 0) & (t > 0) & (t < 1) & (u >= 0) & (u <= 1)
        ts.extend(t[ok].tolist())
        ll = rx * rx + ry * ry
        if ll > 0:
            for px, py in ((qx, qy), (cutters[:, 2], cutters[:, 3])):
                tt = ((px - x1) * rx + (py - y1) * ry) / ll
                d = np.abs((px - x1) * ry - (py - y1) * rx) / math.sqrt(ll)
                sel = (tt > 0) & (tt < 1) & (d < 1e-9)
                ts.extend(tt[sel].tolist())
        ts = np.unique(np.asarray(ts))
        p = np.column_stack([x1 + ts * rx, y1 + ts * ry])
        out.append(np.hstack([p[:-1], p[1:]]))
    return np.vstack(out) if out else np.zeros((0, 4))


# ------------------------------------------------------------- overlay

def _node_segments(segs: np.ndarray, tol: float):
    """Split segments at all mutual intersections; returns (k, 4) pieces."""
    n = len(segs)
    if n == 0:
        return segs
    x1, y1, x2, y2 = segs.T
    xmin = np.minimum(x1, x2)
    xmax = np.maximum(x1, x2)
    ymin = np.minimum(y1, y2)
    ymax = np.maximum(y1, y2)
    order = np.argsort(xmin, kind="stable")
    xs = xmin[order]
    ends = np.searchsorted(xs, xmax[order] + tol, side="right")
    counts = ends - np.arange(n) - 1
    counts = np.maximum(counts, 0)
    # pairs that overlap in x are listed for a bounded stretch of segments at a time
    stretch = np.cumsum(counts) // PAIRS_AT_ONCE
    found = []
    for some in np.split(np.arange(n), np.flatnonzero(np.diff(stretch)) + 1):
        c = counts[some]
        ii = np.repeat(some, c)
        jj = ii + 1 + np.arange(c.sum()) - np.repeat(np.cumsum(c) - c, c)
        a, b = order[ii], order[jj]
        keep = (ymin[a] <= ymax[b] + tol) & (ymin[b] <= ymax[a] + tol)
        found.append((a[keep], b[keep]))
    a, b = (np.concatenate(side) for side in zip(*found))
    splits = [[0.0, 1.0] for _ in range(n)]
    if len(a):
        rx, ry = x2[a] - x1[a], y2[a] - y1[a]
        sx, sy = x2[b] - x1[b], y2[b] - y1[b]
        den = rx * sy - ry * sx
        qx, qy = x1[b] - x1[a], y1[b] - y1[a]
        with np.errstate(divide="ignore", invalid="ignore"):
            t = (qx * sy - qy * sx) / den
            u = (qx * ry - qy * rx) / den
        proper = (np.abs(den) > 0) & (t > 0) & (t < 1) & (u > 0) & (u < 1)
        for i, j, ti, ui in zip(a[proper], b[proper], t[proper], u[proper]):
            splits[i].append(float(ti))
            splits[j].append(float(ui))
        # endpoints of one segment lying on the other (touches, overlaps)
        for s_idx, o_idx in ((a, b), (b, a)):
            ox1, oy1 = x1[o_idx], y1[o_idx]
            dx, dy = x2[o_idx] - ox1, y2[o_idx] - oy1
            ll = dx * dx + dy * dy
            for px, py in ((x1[s_idx], y1[s_idx]), (x2[s_idx], y2[s_idx])):
                with np.errstate(divide="ignore", invalid="ignore"):
                    tt = ((px - ox1) * dx + (py - oy1) * dy) / ll
                    dd = np.abs((px - ox1) * dy - (py - oy1) * dx) / np.sqrt(ll)
                sel = (ll > 0) & (tt > 0) & (tt < 1) & (dd <= tol)
                for o, tv in zip(o_idx[sel], tt[sel]):
                    splits[o].append(float(tv))
    pieces = []
    for i in range(n):
        ts = splits[i]
        if len(ts) == 2:
            pieces.append(segs[i : i + 1])
            continue
        ts = np.unique(np.asarray(ts))
        px = x1[i] + ts * (x2[i] - x1[i])
        py = y1[i] + ts * (y2[i] - y1[i])
        p = np.column_stack([px, py])
        pieces.append(np.hstack([p[:-1], p[1:]]))
    return np.vstack(pieces)


def _simple_rings(ring: list[int]):
    """Cut a closed walk wherever it passes a node again: a hole that touches its
    shell in one point is a ring of its own."""
    path, at = [], {}
    for v in ring:
        if v in at:
            loop = path[at[v]:]
            yield [*loop, v]
            for u in loop[1:]:
                del at[u]
            del path[at[v] + 1:]
        else:
            at[v] = len(path)
            path.append(v)


def _trace(kept_from, kept_to, node_xy):
    """Trace closed rings from directed edges whose kept side is on the left."""
    out_edges: dict[int, list[int]] = {}
    for e, u in enumerate(kept_from):
        out_edges.setdefault(int(u), []).append(e)
    used = np.zeros(len(kept_from), dtype=bool)
    ang = np.arctan2(node_xy[kept_to, 1] - node_xy[kept_from, 1],
                     node_xy[kept_to, 0] - node_xy[kept_from, 0])
    rings = []
    for e0 in range(len(kept_from)):
        if used[e0]:
            continue
        ring = [int(kept_from[e0])]
        e = e0
        guard = 0
        while True:
            used[e] = True
            v = int(kept_to[e])
            ring.append(v)
            back = math.atan2(node_xy[kept_from[e], 1] - node_xy[v, 1],
                              node_xy[kept_from[e], 0] - node_xy[v, 0])
            best, best_off = -1, 10.0
            for c in out_edges.get(v, ()):
                if used[c] and c != e0:
                    continue
                off = (back - ang[c]) % TWO_PI
                if off <= 1e-15:
                    off = TWO_PI
                if off < best_off:
                    best, best_off = c, off
            if best < 0 or best == e0:
                break
            e = best
            guard += 1
            if guard > len(kept_from) + 1:
                break
        if ring[0] == ring[-1]:
            rings += [node_xy[np.asarray(r)] for r in _simple_rings(ring) if len(r) >= 4]
    return rings


def _assemble(rings):
    shells = [r for r in rings if ring_signed_area(r) > 0]
    holes = [r for r in rings if ring_signed_area(r) < 0]
    shells.sort(key=ring_signed_area)
    parts = [[s] for s in shells]
    if holes and shells:
        shell_segs = [segments_of([[s]]) for s in shells]
        for h in holes:
            mx = 0.5 * (h[0, 0] + h[1, 0])
            my = 0.5 * (h[0, 1] + h[1, 1])
            for k, ss in enumerate(shell_segs):
                if locate_points([mx], [my], ss)[0] > 0:
                    parts[k].append(h)
                    break
    return parts


GRID = 1e-7  # points of an overlay that are so near are one


def overlay(inputs, rule, grid: float = GRID):
    """Boolean combination of polygon sets.

    ``inputs`` is a list of shapes (each a list of parts of rings, any
    orientation) and ``rule`` maps a tuple of winding-number arrays, one per
    input, to a boolean array "inside the result".  Edges are split at every
    crossing, merged on a fine grid, kept where the rule differs on their two
    sides and traced into rings; shapes meeting at a single point stay
    separate parts.  Returns a list of parts, shells first, in input units.
    """
    all_pts = [r for shape in inputs for p in shape for r in p if len(r)]
    if not all_pts:
        return []
    stack = np.vstack(all_pts)
    ox, oy = float(stack[:, 0].min()), float(stack[:, 1].min())
    seg_sets = []
    for shape in inputs:
        oriented = orient_parts([[close_ring(r - (ox, oy)) for r in p if len(r) >= 3] for p in shape])
        seg_sets.append(segments_of(oriented))
    every = np.vstack([s for s in seg_sets if len(s)]) if any(len(s) for s in seg_sets) else np.zeros((0, 4))
    every = every[(every[:, 0] != every[:, 2]) | (every[:, 1] != every[:, 3])]
    if len(every) == 0:
        return []
    pieces = _node_segments(every, tol=grid)
    pts = np.vstack([pieces[:, :2], pieces[:, 2:]])
    keys = np.round(pts / grid).astype(np.int64)
    _, first, inv = np.unique(keys, axis=0, return_index=True, return_inverse=True)
    inv = inv.reshape(-1)
    node_xy = pts[first]
    m = len(pieces)
    u, v = inv[:m], inv[m:]
    ok = u != v
    u, v = u[ok], v[ok]
    lo, hi = np.minimum(u, v), np.maximum(u, v)
    edges = np.unique(np.column_stack([lo, hi]), axis=0)
    if len(edges) == 0:
        return []
    p = node_xy[edges[:, 0]]
    q = node_xy[edges[:, 1]]
    d = q - p
    length = np.hypot(d[:, 0], d[:, 1])
    nx, ny = -d[:, 1] / length, d[:, 0] / length
    delta = np.minimum(length * 1e-4, 1e-6)
    mx, my = 0.5 * (p[:, 0] + q[:, 0]), 0.5 * (p[:, 1] + q[:, 1])
    lx, ly = mx + delta * nx, my + delta * ny
    rx, ry = mx - delta * nx, my - delta * ny
    wl = tuple(winding(lx, ly, s) if len(s) else np.zeros(len(lx), int) for s in seg_sets)
    wr = tuple(winding(rx, ry, s) if len(s) else np.zeros(len(rx), int) for s in seg_sets)
    in_l = np.asarray(rule(wl), dtype=bool)
    in_r = np.asarray(rule(wr), dtype=bool)
    keep = in_l != in_r
    src = np.where(in_l, edges[:, 0], edges[:, 1])[keep]
    dst = np.where(in_l, edges[:, 1], edges[:, 0])[keep]
    rings = _trace(src, dst, node_xy)
    parts = _assemble(rings)
    return [[r + (ox, oy) for r in part] for part in parts]


PLAIN_CORNERS = 8
PLAIN_WIDTH = 1e-5


def _plain_corners(parts):
    """The corners, counter-clockwise, of a shape that is one small convex ring, as most buildings are, else None.

    No corner is nearer than ``PLAIN_WIDTH`` to the line of an edge that it isn't on, so the ring can't touch itself.
    """
    if len(parts) != 1 or len(parts[0]) != 1 or not 4 <= len(parts[0][0]) <= PLAIN_CORNERS + 1:
        return None
    *ring, last = np.asarray(parts[0][0], float).tolist()
    if ring[0] != last:
        return None
    (x0, y0), (x1, y1), (x2, y2) = ring[:3]
    if (x1 - x0) * (y2 - y0) < (x2 - x0) * (y1 - y0):
        ring.reverse()
    for i, (x1, y1) in enumerate(ring):
        x0, y0 = ring[i - 1]
        dx, dy = x1 - x0, y1 - y0
        least = PLAIN_WIDTH * math.hypot(dx, dy)
        for k, (x, y) in enumerate(ring):
            if k != i and k != (i - 1) % len(ring) and not dx * (y - y0) - dy * (x - x0) > least:
                return None
    return ring


def union(shapes):
    corners = _plain_corners(shapes[0]) if len(shapes) == 1 else None
    if corners is None:
        return overlay([[pp for s in shapes for pp in s]], lambda w: w[0] > 0)
    # A plain ring is its own union; it starts where overlay() would start it.
    ox, oy = (min(c) for c in zip(*corners))
    n, nodes = len(corners), [(round((x - ox) / GRID), round((y - oy) / GRID)) for x, y in corners]
    low = min(range(n), key=nodes.__getitem__)
    start = low if nodes[(low + 1) % n] < nodes[low - 1] else low - 1
    return [[np.array([corners[(start + k) % n] for k in range(n + 1)]) - (ox, oy) + (ox, oy)]]


def difference(a, b):
    if not b:
        return union([a])
    return overlay([a, b], lambda w: (w[0] > 0) & (w[1] <= 0))


def intersection(a, b):
    return overlay([a, b], lambda w: (w[0] > 0) & (w[1] > 0))


def shared_area(a, b) -> float:
    """Area of the intersection of two polygons."""
    for inner, outer in ((a, b), (b, a)):
        points = np.vstack([r for p in inner for r in p])
        (xmin, ymin), (xmax, ymax) = points.min(axis=0), points.max(axis=0)
        x1, y1, x2, y2 = edges = segments_of(orient_parts(outer)).T
        if not np.any((np.minimum(x1, x2) <= xmax) & (np.maximum(x1, x2) >= xmin) & (np.minimum(y1, y2) <= ymax) & (np.maximum(y1, y2) >= ymin)):
            # No edge of the other shape comes near, so this one lies wholly inside or outside it.
            return polygon_area(union([inner])) if winding(points[:1, 0], points[:1, 1], edges.T)[0] > 0 else 0.0
    return polygon_area(intersection(a, b))


def make_valid(parts):
    """Rebuild a possibly self-crossing polygon, keeping every region its
    shells enclose (non-zero winding) outside their own holes.  The direction
    in which a ring is drawn doesn't matter."""
    rebuilt = []
    for part in parts:
        shell, *holes = part or [[]]
        if len(shell) < 3:
            continue
        rings = [[close_ring(shell)]]
        # each hole is a set of its own: two holes drawn in opposite directions mustn't cancel out
        rings += [[close_ring(h)] for h in holes if len(h) >= 3]
        # a bow tie's two lobes (+1, -1) both survive
        rebuilt.append(_overlay_raw(rings, lambda w: (w[0] != 0) & np.all([h == 0 for h in w[1:]], axis=0)))
    rebuilt = [r for r in rebuilt if r]
    return union(rebuilt) if len(rebuilt) > 1 else rebuilt[0] if rebuilt else []


def _overlay_raw(ring_sets, rule, grid: float = 1e-7):
    stack = np.vstack([r for rs in ring_sets for r in rs])
    ox, oy = float(stack[:, 0].min()), float(stack[:, 1].min())
    seg_sets = [np.vstack([np.hstack([r[:-1] - (ox, oy), r[1:] - (ox, oy)]) for r in rs]) for rs in ring_sets]
    every = np.vstack(seg_sets)
    every = every[(every[:, 0] != every[:, 2]) | (every[:, 1] != every[:, 3])]
    if len(every) == 0:
        return []
    pieces = _node_segments(every, tol=grid)
    pts = np.vstack([pieces[:, :2], pieces[:, 2:]])
    keys = np.round(pts / grid).astype(np.int64)
    _, first, inv = np.unique(keys, axis=0, return_index=True, return_inverse=True)
    inv = inv.reshape(-1)
    node_xy = pts[first]
    m = len(pieces)
    u, v = inv[:m], inv[m:]
    ok = u != v
    lo, hi = np.minimum(u[ok], v[ok]), np.maximum(u[ok], v[ok])
    edges = np.unique(np.column_stack([lo, hi]), axis=0)
    p = node_xy[edges[:, 0]]
    q = node_xy[edges[:, 1]]
    d = q - p
    length = np.hypot(d[:, 0], d[:, 1])
    nx, ny = -d[:, 1] / length, d[:, 0] / length
    delta = np.minimum(length * 1e-4, 1e-6)
    mx, my = 0.5 * (p[:, 0] + q[:, 0]), 0.5 * (p[:, 1] + q[:, 1])
    wl = tuple(winding(mx + delta * nx, my + delta * ny, s) for s in seg_sets)
    wr = tuple(winding(mx - delta * nx, my - delta * ny, s) for s in seg_sets)
    in_l = np.asarray(rule(wl), dtype=bool)
    in_r = np.asarray(rule(wr), dtype=bool)
    keep = in_l != in_r
    src = np.where(in_l, edges[:, 0], edges[:, 1])[keep]
    dst = np.where(in_l, edges[:, 1], edges[:, 0])[keep]
    parts = _assemble(_trace(src, dst, node_xy))
    return [[r + (ox, oy) for r in part] for part in parts]


def enclosed(outer, inner):
    """The points that the paths ``outer`` enclose an odd number of times, except
    those that ``inner`` do.  Paths may run either way and need not be joined, as
    long as each set of them closes."""
    sets = [paths for paths in (outer, inner) if paths]
    if not outer:
        return []
    return _overlay_raw(sets, lambda w: (w[0] % 2 != 0) & np.all([i % 2 == 0 for i in w[1:]], axis=0))


def grown(parts, distance: float, quad_segs: int = 8):
    """A polygon of any shape with all points up to ``distance`` from it: outer
    corners become round, inward ones stay sharp and holes shrink.  Arcs are
    drawn inside the true ones, by ``quad_segs`` pieces a quarter circle."""
    strips = [[buffer_convex(np.array([[x1, y1], [x2, y2]]), distance, quad_segs)] for x1, y1, x2, y2 in segments_of(parts)]
    return union([parts, strips])


# ------------------------------------------------------------- validity

def _segments_touch(s, t, tol):
    """Classify the contact of two segments: 0 none, 1 point, 2 overlap."""
    x1, y1, x2, y2 = s
    x3, y3, x4, y4 = t
    rx, ry = x2 - x1, y2 - y1
    sx, sy = x4 - x3, y4 - y3
    den = rx * sy - ry * sx
    qx, qy = x3 - x1, y3 - y1
    if abs(den) > 1e-300:
        tt = (qx * sy - qy * sx) / den
        uu = (qx * ry - qy * rx) / den
        if -1e-12 <= tt <= 1 + 1e-12 and -1e-12 <= uu <= 1 + 1e-12:
            return 1
        return 0
    # parallel
    ll = rx * rx + ry * ry
    if ll == 0:
        return 0
    if abs(qx * ry - qy * rx) / math.sqrt(ll) > tol:
        return 0
    t0 = (qx * rx + qy * ry) / ll
    t1 = ((x4 - x1) * rx + (y4 - y1) * ry) / ll
    lo, hi = min(t0, t1), max(t0, t1)
    ov = min(1.0, hi) - max(0.0, lo)
    if ov > 1e-12:
        return 2
    if ov >= -1e-12:
        return 1
    return 0


def _without_repeats(ring: np.ndarray) -> np.ndarray:
    """The ring without vertices equal to the one before."""
    return ring[np.r_[True, np.any(ring[1:] != ring[:-1], axis=1)]] if len(ring) else ring


def is_valid(parts, tol: float = 1e-9) -> bool:
    """OGC simple-features validity of a (multi)polygon."""
    if not parts:
        return False
    if _plain_corners(parts):
        return True
    parts = [[_without_repeats(r) for r in part] for part in parts]
    all_rings = []
    for pi, part in enumerate(parts):
        if not part:
            return False
        for ri, r in enumerate(part):
            if len(r) < 4 or r[0, 0] != r[-1, 0] or r[0, 1] != r[-1, 1]:
                return False
            if len(np.unique(r[:-1], axis=0)) < 3:
                return False
            if ring_signed_area(r) == 0:
                return False
            all_rings.append((pi, ri, r))
    segs = []
    for pi, ri, r in all_rings:
        n = len(r) - 1
        for k in range(n):
            segs.append((pi, ri, k, n, r[k, 0], r[k, 1], r[k + 1, 0], r[k + 1, 1]))
    arr = np.array([s[4:] for s in segs])
    xmin = np.minimum(arr[:, 0], arr[:, 2])
    xmax = np.maximum(arr[:, 0], arr[:, 2])
    ymin = np.minimum(arr[:, 1], arr[:, 3])
    ymax = np.maximum(arr[:, 1], arr[:, 3])
    order = np.argsort(xmin, kind="stable")
    for oi, i in enumerate(order):
        for j in order[oi + 1:]:
            if xmin[j] > xmax[i] + tol:
                break
            if ymin[j] > ymax[i] + tol or ymin[i] > ymax[j] + tol:
                continue
            a, b = segs[i], segs[j]
            kind = _segments_touch(arr[i], arr[j], tol)
            if kind == 0:
                continue
            if kind == 2:
                return False
            if a[0] == b[0] and a[1] == b[1]:
                n = a[3]
                ka, kb = a[2], b[2]
                adjacent = abs(ka - kb) == 1 or abs(ka - kb) == n - 1
                if adjacent:
                    continue
                return False
            # different rings or parts: a proper crossing is invalid
            if _proper_cross(arr[i], arr[j]):
                return False
    for pi, part in enumerate(parts):
        shell = segments_of([[part[0]]])
        for h in part[1:]:
            mids_x = 0.5 * (h[:-1, 0] + h[1:, 0])
            mids_y = 0.5 * (h[:-1, 1] + h[1:, 1])
            if np.any(locate_points(mids_x, mids_y, shell, tol) < 0):
                return False
    if len(parts) > 1:
        for pi, part in enumerate(parts):
            seg_p = segments_of([part])
            for pj, other in enumerate(parts):
                if pi == pj:
                    continue
                r = other[0]
                mids_x = 0.5 * (r[:-1, 0] + r[1:, 0])
                mids_y = 0.5 * (r[:-1, 1] + r[1:, 1])
                if np.any(locate_points(mids_x, mids_y, seg_p, tol) > 0):
                    return False
                if np.any(locate_points(r[:-1, 0], r[:-1, 1], seg_p, tol) > 0):
                    return False
    return True


def _proper_cross(s, t):
    x1, y1, x2, y2 = s
    x3, y3, x4, y4 = t
    d1 = (x4 - x3) * (y1 - y3) - (y4 - y3) * (x1 - x3)
    d2 = (x4 - x3) * (y2 - y3) - (y4 - y3) * (x2 - x3)
    d3 = (x2 - x1) * (y3 - y1) - (y2 - y1) * (x3 - x1)
    d4 = (x2 - x1) * (y4 - y1) - (y2 - y1) * (x4 - x1)
    return d1 * d2 < 0 and d3 * d4 < 0


# ------------------------------------------------------------ simplify

def douglas_peucker(path: np.ndarray, tol: float) -> np.ndarray:
    """Keep both ends; keep the farthest vertex (first on ties) while it is
    more than ``tol`` from the chord, recursively."""
    n = len(path)
    if n <= 2:
        return path
    keep = np.zeros(n, dtype=bool)
    keep[0] = keep[-1] = True
    stack = [(0, n - 1)]
    while stack:
        i, j = stack.pop()
        if j <= i + 1:
            continue
        seg = path[i + 1 : j]
        d = _point_segment_dist(seg[:, 0], seg[:, 1], path[i, 0], path[i, 1], path[j, 0], path[j, 1])
        k = int(np.argmax(d))
        if d[k] > tol:
            k += i + 1
            keep[k] = True
            stack.append((i, k))
            stack.append((k, j))
    return path[keep]


def simplify_ring(ring: np.ndarray, tol: float) -> np.ndarray:
    """Simplify a closed ring as a line from its lowest-x (then lowest-y)
    vertex back to that vertex."""
    body = ring[:-1]
    k = int(np.lexsort((body[:, 1], body[:, 0]))[0])
    rolled = np.vstack([body[k:], body[:k], body[k : k + 1]])
    return douglas_peucker(rolled, tol)


# -------------------------------------------------------- interior point

def interior_point(parts):
    """A point strictly inside the polygon: the midpoint of the widest
    horizontal span on a scan line through the middle of the largest part."""
    best = None
    for part in parts:
        segs = segments_of([part])
        ys = np.unique(np.concatenate([r[:, 1] for r in part]))
        if len(ys) < 2:
            continue
        cand = list(0.5 * (ys[:-1] + ys[1:]))
        mid = 0.5 * (ys.min() + ys.max())
        cand.sort(key=lambda y: abs(y - mid))
        for y in cand:
            x1, y1, x2, y2 = segs.T
            crosses = (y1 > y) != (y2 > y)
            with np.errstate(divide="ignore", invalid="ignore"):
                xi = x1 + (y - y1) * (x2 - x1) / (y2 - y1)
            xs = np.sort(xi[crosses])
            if len(xs) < 2:
                continue
            widths = xs[1::2] - xs[0::2]
            k = int(np.argmax(widths))
            if best is None or widths[k] > best[0]:
                best = (float(widths[k]), 0.5 * (xs[2 * k] + xs[2 * k + 1]), float(y))
            break
    if best is None:
        return float("nan"), float("nan")
    return best[1], best[2]


# ----------------------------------------------------------- clip lines

def clip_path(path: np.ndarray, poly_parts):
    """Pieces of a path inside a polygon, boundary included."""
    segs = np.hstack([path[:-1], path[1:]])
    cut = _split_segments_against(segs, segments_of(poly_parts))
    # edges without length, as between repeated vertices, neither count nor end a piece
    cut = cut[np.any(cut[:, :2] != cut[:, 2:], axis=1)] if len(cut) else cut
    if len(cut) == 0:
        return []
    mx = 0.5 * (cut[:, 0] + cut[:, 2])
    my = 0.5 * (cut[:, 1] + cut[:, 3])
    inside = locate_points(mx, my, segments_of(poly_parts)) >= 0
    pieces = []
    cur = None
    for k in range(len(cut)):
        if inside[k]:
            if cur is None:
                cur = [cut[k, :2], cut[k, 2:]]
            else:
                cur.append(cut[k, 2:])
        elif cur is not None:
            pieces.append(np.array(cur))
            cur = None
    if cur is not None:
        pieces.append(np.array(cur))
    return pieces


def regular_polygon(x: float, y: float, d: float, quad_segs: int) -> np.ndarray:
    """Closed ``4*quad_segs``-gon of radius ``d``, first vertex east, CCW."""
    n = 4 * quad_segs
    a = np.arange(n + 1) * (TWO_PI / n)
    ring = np.column_stack([x + d * np.cos(a), y + d * np.sin(a)])
    ring[-1] = ring[0]
    return ring


def buffer_convex(ring: np.ndarray, d: float, quad_segs: int = 8) -> np.ndarray:
    """Outward buffer of a convex ring (or point set) with round corners."""
    n = 4 * quad_segs
    a = np.arange(n) * (TWO_PI / n)
    circ = np.column_stack([np.cos(a), np.sin(a)]) * d
    pts = (ring[:, None, :] + circ[None, :, :]).reshape(-1, 2)
    h = convex_hull(pts)
    return np.vstack([h, h[:1]])


def snap_ring(ring: np.ndarray, grid: float) -> np.ndarray:
    """Round vertices to multiples of ``grid`` and drop consecutive repeats."""
    q = np.round(np.asarray(ring, dtype=float) / grid) * grid
    keep = np.ones(len(q), dtype=bool)
    keep[1:] = np.any(q[1:] != q[:-1], axis=1)
    return q[keep]


# ---------------------------------------------------------- concave hull

def _cross2(o, a, b):
    return (a[..., 0] - o[..., 0]) * (b[..., 1] - o[..., 1]) - (a[..., 1] - o[..., 1]) * (b[..., 0] - o[..., 0])


def _proper_hits(p, q, segs, tol):
    """Segments of ``segs`` (k, 4) that properly cross segment p-q."""
    if len(segs) == 0:
        return False
    a = segs[:, :2]
    b = segs[:, 2:]
    pq = np.broadcast_to(p, a.shape), np.broadcast_to(q, a.shape)
    d1 = _cross2(a, b, pq[0])
    d2 = _cross2(a, b, pq[1])
    d3 = _cross2(pq[0], pq[1], a)
    d4 = _cross2(pq[0], pq[1], b)
    return bool(np.any((d1 * d2 < -tol) & (d3 * d4 < -tol)))


def _empty_corners(a, b, inner, room: float) -> np.ndarray:
    """Indexes of the points p, nearest to edge a-b first, whose triangle a-b-p has
    an area of at most ``room`` and holds no other point of ``inner``.

    A triangle holds a point that is seen under no larger angle from both a and b.
    So by rising angle at a, only points with a new smallest angle at b are left.
    """
    side = b - a
    length = np.hypot(*side)
    along, height = (inner - a) @ side / length, _cross2(a, b, inner) / length
    at_a, at_b = np.arctan2(height, along), np.arctan2(height, length - along)
    order = np.lexsort((at_b, at_a))
    order = order[height[order] > 0]
    least = np.minimum.accumulate(np.r_[np.inf, at_b[order]])
    free = np.sort(order[at_b[order] < least[:-1]])
    free = free[height[free] * length / 2 <= room]
    far = _point_segment_dist(inner[free, 0], inner[free, 1], a[0], a[1], b[0], b[1])
    return free[np.argsort(far, kind="stable")]


def concave_hull(points: np.ndarray, constraints: np.ndarray, target: float,
                 areas: np.ndarray | None = None, pass_target: bool = False) -> np.ndarray:
    """Dig inward from the convex hull of ``points`` toward ``target`` of its
    area.  An edge a-b is replaced by a-p-b through an interior point p when
    the closed triangle a-b-p holds no other point, no constraint edge or
    hull edge crosses a-p or p-b, the new edges and the triangle stay out of
    every footprint interior (``areas``: counter-clockwise footprint edges),
    and the area stays at least ``target`` times the convex area.  With
    ``pass_target`` the last dig may go below it, and ends the digging.  Longest
    edges are tried first; digging stops when no edge can move.  An edge that
    can't move never can later, since the hull only shrinks, so it is tried
    once.  Returns the ring counter-clockwise, closed.
    """
    hull = convex_hull(points)
    if len(hull) < 3 or target >= 1.0:
        return np.vstack([hull, hull[:1]]) if len(hull) >= 3 else hull
    ox, oy = hull[:, 0].min(), hull[:, 1].min()
    shift = np.array([ox, oy, ox, oy])
    pts = np.unique(np.asarray(points, float).reshape(-1, 2), axis=0) - (ox, oy)
    cons = np.asarray(constraints, float).reshape(-1, 4) - shift if len(constraints) else np.zeros((0, 4))
    fill = np.asarray(areas, float).reshape(-1, 4) - shift if areas is not None and len(areas) else np.zeros((0, 4))
    ring = [tuple(v) for v in (hull - (ox, oy))]
    convex = abs(ring_signed_area(np.vstack([np.array(ring), np.array(ring[:1])])))
    area = convex
    floor_area = target * convex
    tol = 1e-12 * max(1.0, convex)
    fractions = np.array([0.1, 0.3, 0.5, 0.7, 0.9])
    room = math.inf if pass_target else area - floor_area
    stuck = set()
    moved = True
    while moved and (not pass_target or area > floor_area):
        moved = False
        r = np.array(ring)
        n = len(r)
        closed = np.vstack([r, r[:1]])
        segs = np.hstack([closed[:-1], closed[1:]])
        loc = locate_points(pts[:, 0], pts[:, 1], segs)
        inner = pts[loc == 1]
        if len(inner) == 0:
            break
        lengths = np.hypot(segs[:, 2] - segs[:, 0], segs[:, 3] - segs[:, 1])
        for i in np.argsort(-lengths, kind="stable"):
            a, b = r[i], r[(i + 1) % n]
            if (*a, *b) in stuck:
                continue
            for k in _empty_corners(a, b, inner, room + tol):
                p = inner[k]
                tri = _cross2(a, b, p) / 2.0
                if tri <= LEAST_DIG * pass_target or tri > room:
                    continue
                c1 = _cross2(a, b, pts)
                c2 = _cross2(b, p, pts)
                c3 = _cross2(p, a, pts)
                corner = (np.all(pts == a, axis=1) | np.all(pts == b, axis=1) | np.all(pts == p, axis=1))
                if np.any((c1 >= -tol) & (c2 >= -tol) & (c3 >= -tol) & ~corner):
                    continue
                if _proper_hits(a, p, cons, tol) or _proper_hits(p, b, cons, tol):
                    continue
                if _proper_hits(a, p, segs, tol) or _proper_hits(p, b, segs, tol):
                    continue
                if len(fill):
                    probe = np.vstack([a + fractions[:, None] * (p - a), p + fractions[:, None] * (b - p),
                                       ((a + b + p) / 3.0)[None, :]])
                    if np.any(winding(probe[:, 0], probe[:, 1], fill) > 0):
                        continue
                ring.insert(i + 1, (float(p[0]), float(p[1])))
                area -= tri
                room -= tri
                moved = True
                break
            if moved:
                break
            stuck.add((*a, *b))
    out = np.array(ring) + (ox, oy)
    return np.vstack([out, out[:1]])


def locate_points_batch(px, py, seg_list, tol: float = 1e-9, budget: int = 2_000_000) -> np.ndarray:
    """``locate_points`` for many (point, polygon) pairs at once: 1 inside,
    0 on the boundary, -1 outside (even-odd), vectorised over padded edges."""
    n = len(seg_list)
    out = np.full(n, -1, dtype=np.int32)
    if n == 0:
        return out
    px = np.asarray(px, dtype=float)
    py = np.asarray(py, dtype=float)
    sizes = np.array([max(1, len(s)) for s in seg_list])
    order = np.argsort(sizes, kind="stable")
    start = 0
    while start < n:
        stop = start + 1
        while stop < n and sizes[order[stop]] * (stop - start + 1) <= budget:
            stop += 1
        idx = order[start:stop]
        sb = _pad([seg_list[i] for i in idx], int(sizes[idx].max()))
        qx = px[idx][:, None]
        qy = py[idx][:, None]
        x1, y1, x2, y2 = (sb[:, :, i] for i in range(4))
        crosses = (y1 > qy) != (y2 > qy)
        with np.errstate(divide="ignore", invalid="ignore"):
            xi = x1 + (qy - y1) * (x2 - x1) / (y2 - y1)
        inside = np.sum(crosses & (qx < xi), axis=1) % 2 == 1
        d = _point_segment_dist(qx, qy, x1, y1, x2, y2)
        on = np.any(np.where(np.isnan(d), np.inf, d) <= tol, axis=1)
        out[idx] = np.where(on, 0, np.where(inside, 1, -1))
        start = stop
    return out
