import math

import numpy as np
import pytest

from kiez.functions import geometry, planar


def sq(x, y, w, h):
    return np.array([[x, y], [x + w, y], [x + w, y + h], [x, y + h], [x, y]], float)


def test_union_of_offset_squares():
    u = planar.union([[[sq(0, 0, 10, 10)]], [[sq(5, 5, 10, 10)]]])
    assert len(u) == 1 and planar.polygon_area(u) == pytest.approx(175)


def test_squares_meeting_at_a_corner_stay_apart():
    u = planar.union([[[sq(0, 0, 10, 10)]], [[sq(10, 10, 10, 10)]]])
    assert len(u) == 2 and planar.polygon_area(u) == pytest.approx(200)


def test_lake_inside_hull_leaves_a_hole():
    d = planar.difference([[sq(0, 0, 100, 100)]], [[sq(40, 40, 20, 20)]])
    assert len(d) == 1 and len(d[0]) == 2 and planar.polygon_area(d) == pytest.approx(9600)


def test_river_through_hull_splits_it():
    d = planar.difference([[sq(0, 0, 100, 100)]], [[sq(45, -10, 10, 120)]])
    assert len(d) == 2 and planar.polygon_area(d) == pytest.approx(9000)


def test_bow_tie_is_invalid_and_repairs_into_two_triangles():
    bt = np.array([[0, 0], [10, 10], [10, 0], [0, 10], [0, 0]], float)
    assert not planar.is_valid([[bt]])
    fixed = planar.make_valid([[bt]])
    assert len(fixed) == 2 and planar.polygon_area(fixed) == pytest.approx(50)
    assert planar.is_valid(fixed)


def test_hole_touching_shell_at_one_point_is_valid():
    hole = np.array([[0, 5], [3, 7], [3, 3], [0, 5]], float)
    assert planar.is_valid([[sq(0, 0, 10, 10), hole]])


def test_overlapping_parts_are_invalid():
    assert not planar.is_valid([[sq(0, 0, 10, 10)], [sq(5, 5, 10, 10)]])


def test_convex_hull_drops_collinear_points():
    h = planar.convex_hull(np.array([[0, 0], [1, 0], [2, 0], [2, 2], [0, 2], [1, 1]], float))
    assert len(h) == 4


def test_distances_touching_inside_and_apart():
    a = planar.segments_of([[sq(0, 0, 10, 10)]])
    far = planar.segments_of([[sq(45, 0, 10, 10)]])
    inner = planar.segments_of([[sq(2, 2, 1, 1)]])
    d = planar.shape_distances([a, a, a], [True] * 3, [far, inner, a], [True] * 3)
    assert list(d) == [35.0, 0.0, 0.0]


def test_douglas_peucker_keeps_far_vertex_and_ends():
    path = np.array([[0, 0], [5, 6], [10, 0], [15, 1], [20, 0]], float)
    s = planar.douglas_peucker(path, 5.0)
    assert s[0].tolist() == [0, 0] and s[-1].tolist() == [20, 0]
    assert [5, 6] in s.tolist() and [15, 1] not in s.tolist()


def test_regular_polygon_area():
    ring = planar.regular_polygon(0, 0, 10, 8)
    assert abs(planar.ring_signed_area(ring)) == pytest.approx(1600 * math.sin(math.pi / 16))
    assert abs(planar.ring_signed_area(planar.regular_polygon(0, 0, 10, 1))) == pytest.approx(200)


def test_clip_path_inside_polygon():
    pieces = planar.clip_path(np.array([[-5, 5], [15, 5]], float), [[sq(0, 0, 10, 10)]])
    assert len(pieces) == 1 and planar.path_length(pieces[0]) == pytest.approx(10)


def test_interior_point_of_concave_shape():
    u_shape = np.array([[0, 0], [30, 0], [30, 30], [20, 30], [20, 10], [10, 10], [10, 30], [0, 30], [0, 0]], float)
    x, y = planar.interior_point([[u_shape]])
    assert planar.locate_points([x], [y], planar.segments_of([[u_shape]]))[0] == 1


def test_concave_hull_keeps_its_laws():
    import random

    rng = random.Random(2)
    shrunk = 0
    for _ in range(120):
        fps = []
        for _ in range(rng.randint(3, 10)):
            w = rng.uniform(5, 20)
            fps.append(sq(rng.uniform(0, 200), rng.uniform(0, 200), w, w))
        pts = np.vstack([f[:-1] for f in fps])
        cons = np.vstack([planar.segments_of([[f]]) for f in fps])
        target = rng.choice([0.999, 0.99, 0.9, 0.5])
        ring = planar.concave_hull(pts, cons, target, areas=cons)
        area = abs(planar.ring_signed_area(ring))
        convex = abs(planar.ring_signed_area(planar.concave_hull(pts, cons, 1.0)))
        assert planar.is_valid([[planar.orient_ring(ring, True)]])
        assert target * convex - 1e-6 <= area <= convex + 1e-6
        assert all(planar.covers([[ring]], [[f]], True) for f in fps)
        shrunk += area < convex - 1e-9
    assert shrunk > 0


def test_digging_stops_only_when_no_point_can_be_reached():
    rng = np.random.default_rng(4)
    for _ in range(40):
        pts = rng.uniform(0, 100, (40, 2))
        ring = planar.concave_hull(pts, np.zeros((0, 4)), 0.8)
        area = planar.ring_signed_area(ring)
        room = area - 0.8 * planar.ring_signed_area(planar.concave_hull(pts, np.zeros((0, 4)), 1.0))
        segs = planar.segments_of([[ring]])
        inner = pts[planar.locate_points(pts[:, 0], pts[:, 1], segs) == 1]
        for a, b in zip(ring[:-1], ring[1:], strict=True):
            for p in inner:
                tri = np.array([a, b, p, a])
                size = planar.ring_signed_area(tri)
                if 0 < size <= room:
                    others = pts[[not any((q == c).all() for c in (a, b, p)) for q in pts]]
                    held = (planar.locate_points(others[:, 0], others[:, 1], planar.segments_of([[tri]])) >= 0).any()
                    assert held or planar._proper_hits(a, p, segs, 1e-9) or planar._proper_hits(p, b, segs, 1e-9)


def test_second_part_inside_a_polygon_is_at_distance_zero():
    hull = planar.segments_of([[sq(0, 0, 100, 100)]])
    lake = planar.segments_of([[sq(140, 0, 10, 10)], [sq(50, 50, 10, 10)]])
    away = planar.segments_of([[sq(140, 0, 10, 10)], [sq(150, 50, 10, 10)]])
    d = planar.shape_distances([hull, lake, hull], [True] * 3, [lake, hull, away], [True] * 3)
    assert list(d) == [0.0, 0.0, 40.0]


def test_repeated_vertices_change_neither_validity_nor_pieces():
    ring = sq(0, 0, 10, 10)
    assert planar.is_valid([[np.insert(ring, 2, ring[2], axis=0)]])
    path = np.array([[-5, 5], [5, 5], [5, 5], [15, 5]], float)
    (piece,) = planar.clip_path(path, [[ring]])
    assert piece[0].tolist() == [0, 5] and piece[-1].tolist() == [10, 5]


@pytest.mark.parametrize("turned", [False, True])
def test_repair_keeps_holes_whichever_way_they_are_drawn(turned):
    hole, other = sq(10, 10, 10, 10), sq(15, 10, 10, 10)[::-1]
    fixed = planar.make_valid([[sq(0, 0, 100, 50), hole[::-1] if turned else hole, other]])
    assert planar.polygon_area(fixed) == pytest.approx(4850) and planar.is_valid(fixed)
    island = planar.make_valid([[sq(0, 0, 100, 50), sq(10, 10, 20, 20)], [sq(15, 15, 5, 5)]])
    assert planar.polygon_area(island) == pytest.approx(4625)


def test_a_shape_that_fills_a_hole_is_not_covered():
    def box(x1, y1, x2, y2):
        return np.array([[x1, y1], [x2, y1], [x2, y2], [x1, y2], [x1, y1]], float)

    holed = [[box(0, 0, 10, 10), box(4, 4, 6, 6)[::-1]]]
    assert not planar.covers(holed, [[box(4, 4, 6, 6)]], True)
    assert not planar.covers(holed, [[box(4, 4, 8, 6)]], True)
    assert planar.covers(holed, [[box(6, 4, 8, 6)]], True)


def test_union_in_stretches_equals_union_at_once(monkeypatch):
    squares = [[[np.array([[x, y], [x + 3, y], [x + 3, y + 3], [x, y + 3], [x, y]], float)]]
               for x in range(0, 12, 2) for y in range(0, 12, 2)]
    assert planar.polygon_area(planar.union(squares)) == pytest.approx(169)
    monkeypatch.setattr(planar, "PAIRS_AT_ONCE", 50)
    assert planar.polygon_area(planar.union(squares)) == pytest.approx(169)


def test_last_dig_may_pass_the_target():
    points = np.array([(0, 0), (100, 0), (100, 100), (0, 100), (50, 3), (97, 50)], float)
    area = lambda **how: planar.polygon_area([[planar.concave_hull(points, np.zeros((0, 4)), 0.999, **how)]])
    assert area() == pytest.approx(10_000)  # either dig would remove 150
    assert area(pass_target=True) == pytest.approx(9_850)


def _ring(rng, n, turn):
    """A ring with corners on an ellipse, drawn in either direction from any corner."""
    at = np.sort(rng.choice(40, n, replace=False)) * (2 * np.pi / 40) + turn
    xy = np.column_stack([1e6 + 9 * np.cos(at), 6e6 + 5 * np.sin(at)])[::rng.choice([-1, 1])]
    return [[np.vstack([xy, xy[:1]])]]


def test_union_of_one_plain_ring_equals_the_overlay():
    rng = np.random.default_rng(5)
    for k in range(300):
        shape = _ring(rng, 3 + k % 6, rng.random() if k % 2 else 0.0)
        [[ring]] = planar.overlay([shape], lambda w: w[0] > 0)
        [[found]] = planar.union([shape])
        assert np.array_equal(found, ring)
        assert planar.is_valid(shape)


def test_rings_that_are_not_plain_are_judged_in_full():
    assert not planar.is_valid([[np.array([[0, 0], [4, 4], [4, 0], [0, 4], [0, 0]], float)]])
    assert not planar.is_valid([[np.array([[0, 0], [4, 0], [2, 0], [0, 0]], float)]])
    star = np.array([[np.cos(2 * np.pi * 2 * k / 5), np.sin(2 * np.pi * 2 * k / 5)] for k in range(6)]) * 10
    star[-1] = star[0]
    assert not planar.is_valid([[star]])


def test_shared_area_of_shapes_inside_across_and_apart():
    ring = [[sq(0, 0, 100, 100), sq(40, 40, 20, 20)[::-1]]]
    for shape, area in (([[sq(5, 5, 10, 10)]], 100), ([[sq(45, 45, 5, 5)]], 0), ([[sq(-5, 5, 10, 10)]], 50),
                        ([[sq(30, 30, 40, 40)]], 1200), ([[sq(200, 0, 5, 5)]], 0), ([[sq(-5, -5, 200, 200)]], 9600)):
        assert planar.shared_area(shape, ring) == pytest.approx(area)
        assert planar.shared_area(ring, shape) == pytest.approx(area)


def test_shapes_of_a_slice_read_only_its_own_points(monkeypatch):
    shapes = [[[sq(k, 0, 1, 1)], [sq(k, 5, 1, 1), sq(k, 5, 0.5, 0.5)]] if k % 3 else None for k in range(3000)]
    column = geometry.shapes_to_arrow(shapes)
    read = []
    stack = np.column_stack
    monkeypatch.setattr(np, "column_stack", lambda parts: read.append(len(parts[0])) or stack(parts))
    for at in (0, 1, 1499, 2997):
        found = geometry.shapes_from_arrow(column.slice(at, 3))
        for shape, same in zip(found, shapes[at:at + 3], strict=True):
            assert (shape is None) == (same is None)
            for part, its in zip(shape or [], same or [], strict=True):
                assert all(np.array_equal(r, s) for r, s in zip(part, its, strict=True))
    assert read == [30] * 4
