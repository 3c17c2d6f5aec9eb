"""Convex hulls per group, computed as hulls of partial hulls.

Vertices are exploded on the JVM side and de-duplicated; each group's
points are first reduced to the hull of every grid cell they fall in, then
the hull of those partial hulls is taken.  A group holding a third of all
rows therefore never reaches one task as raw points.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiez.functions import geometry as G
from kiez.functions import planar
from kiez.operators.groups import column_xy, group_map

PARTIAL_CELL = 256.0


def _partial(key, tbl):
    h = planar.convex_hull(column_xy(tbl))
    return [{"x": float(p[0]), "y": float(p[1])} for p in h]


def _final(key, tbl):
    gt, parts = planar.hull_shape(column_xy(tbl))
    ring = parts[0][0]
    if gt == "Polygon":
        area = abs(planar.ring_signed_area(ring))
        nv = len(ring) - 1
    else:
        area = 0.0
        nv = len(ring)
    return [{"geom_type": gt, "geom": [[r.tolist() for r in p] for p in parts], "area": area, "n_vertices": nv}]


def hull_points(df: DataFrame, keys: list[str], geom: str = "geom") -> DataFrame:
    """Distinct ``keys, x, y`` of all vertices of the shapes in each group."""
    v = df.select(*keys, F.explode(G.vertices(geom)).alias("_p"))
    return v.select(*keys, F.col("_p")[0].alias("x"), F.col("_p")[1].alias("y")).distinct()


def convex_hull_by(df: DataFrame, keys: list[str], geom: str = "geom", points: DataFrame | None = None) -> DataFrame:
    """``keys, geom_type, geom, area, n_vertices`` of each group's convex hull.

    ``n_vertices`` counts corners only (no collinear, repeated or closing
    vertices).  Degenerate groups give a Point or LineString of area 0.
    """
    pts = points if points is not None else hull_points(df, keys, geom)
    cell = F.lit(PARTIAL_CELL)
    pts = pts.withColumn("_cell", F.struct(F.floor(F.col("x") / cell).alias("i"), F.floor(F.col("y") / cell).alias("j")))
    partial = group_map(pts, keys + ["_cell"], _partial,
                        [T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
    partial = partial.drop("_cell")
    return group_map(partial, keys, _final,
                     [T.StructField("geom_type", T.StringType()), T.StructField("geom", G.GEOM),
                      T.StructField("area", T.DoubleType()), T.StructField("n_vertices", T.IntegerType())])


def hull_of_points_array(xy: np.ndarray):
    return planar.hull_shape(xy)


SNAP_GRID = 1e-4


def _concave_group(target, geom_col, kind_col, pass_target):
    def run(key, tbl):
        shapes = G.shapes_from_arrow(tbl.column(geom_col))
        kinds = tbl.column(kind_col).to_pylist() if kind_col else ["polygon"] * len(shapes)
        pts, cons, areas = [], [], []
        for s, k in zip(shapes, kinds):
            if not s:
                continue
            seg = planar.segments_of(planar.orient_parts(s) if k == "polygon" else s)
            for p in s:
                for r in p:
                    pts.append(np.asarray(r, float))
            if len(seg):
                cons.append(seg)
                if k == "polygon":
                    areas.append(seg)
        pts = np.vstack(pts)
        cons = np.vstack(cons) if cons else np.zeros((0, 4))
        areas = np.vstack(areas) if areas else np.zeros((0, 4))
        convex = planar.convex_hull(pts)
        if len(convex) < 3:
            gt, parts = planar.hull_shape(pts)
            return [{"geom_type": gt, "geom": [[r.tolist() for r in p] for p in parts], "area": 0.0,
                     "convex_area": 0.0}]
        convex_area = abs(planar.ring_signed_area(np.vstack([convex, convex[:1]])))
        ring = planar.concave_hull(pts, cons, target, areas=areas, pass_target=pass_target)
        snapped = planar.snap_ring(ring, SNAP_GRID)
        if len(snapped) < 4 or not planar.is_valid([[planar.orient_ring(snapped, True)]]):
            snapped = planar.snap_ring(np.vstack([convex, convex[:1]]), SNAP_GRID)
        snapped = planar.orient_ring(snapped, True)
        return [{"geom_type": "Polygon", "geom": [[snapped.tolist()]],
                 "area": abs(planar.ring_signed_area(snapped)), "convex_area": convex_area}]
    return run


def concave_hull_by(df: DataFrame, keys: list[str], target: float, geom: str = "geom",
                    kind: str | None = None, pass_target: bool = False) -> DataFrame:
    """``keys, geom_type, geom, area, convex_area`` of each group's concave
    hull: dug inward from the convex hull toward ``target`` of its area
    without uncovering any input shape, then snapped to a 0.0001 grid.
    ``kind`` names a column with 'polygon' or 'line' per row (default:
    all polygons); lines constrain the digging but have no interior.
    ``pass_target`` lets the last dig go below the target.

    Digging is sequential per group, so one group's shapes meet in one task.
    """
    cols = keys + [geom] + ([kind] if kind else [])
    return group_map(df.select(*cols), keys, _concave_group(target, geom, kind, pass_target),
                     [T.StructField("geom_type", T.StringType()), T.StructField("geom", G.GEOM),
                      T.StructField("area", T.DoubleType()), T.StructField("convex_area", T.DoubleType())])
