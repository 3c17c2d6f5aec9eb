"""Spatial joins written as equi-joins on grid cells.

Spark plans a bare spatial predicate as a nested loop.  Here each bounding
box is exploded into the grid cells it covers, the two sides are equi-joined
on the cell (a shuffle join that Spark can size, broadcast or split for
skew), boxes are compared, and a pair is kept only in the one cell that
holds the lower-left corner of the two boxes' overlap, so no ``distinct`` is
needed.  The exact predicate then runs on the surviving pairs in Arrow
batches.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiez.functions import geometry as G
from kiez.functions import planar


def prefixed(df: DataFrame, prefix: str) -> DataFrame:
    return df.select(*[F.col(c).alias(prefix + c) for c in df.columns])


def _explode_cells(df: DataFrame, p: str, cell: float, grow: float) -> DataFrame:
    c = F.lit(float(cell))
    gx = F.sequence(F.floor((F.col(p + "xmin") - grow) / c), F.floor((F.col(p + "xmax") + grow) / c))
    gy = F.sequence(F.floor((F.col(p + "ymin") - grow) / c), F.floor((F.col(p + "ymax") + grow) / c))
    return df.select("*", F.explode(gx).alias("_cx")).select("*", F.explode(gy).alias("_cy"))


def grid_pairs(left: DataFrame, right: DataFrame, cell: float, distance: float = 0.0,
               extra_keys: list[tuple[str, str]] | None = None, condition: Column | None = None) -> DataFrame:
    """Candidate pairs whose boxes lie within ``distance`` of each other.

    ``left`` columns start with ``a_`` and ``right`` with ``b_``; both carry
    ``*xmin, *ymin, *xmax, *ymax``.  ``extra_keys`` adds equi-join keys (for
    example a group id) and ``condition`` a further filter, such as
    ``a_id < b_id`` for a self-join.  Every qualifying pair appears once.
    """
    d = float(distance)
    lc = _explode_cells(left, "a_", cell, d)
    rc = _explode_cells(right, "b_", cell, 0.0)
    # Spark takes rows spread over cells for as small as the boxes they come from and would send them all to the driver.
    j = lc.join(rc.withColumnRenamed("_cx", "_bcx").withColumnRenamed("_cy", "_bcy").hint("merge"),
                (F.col("_cx") == F.col("_bcx")) & (F.col("_cy") == F.col("_bcy"))
                & _and([F.col(lk) == F.col(rk) for lk, rk in extra_keys or []]))
    box = ((F.col("a_xmin") - d <= F.col("b_xmax")) & (F.col("b_xmin") <= F.col("a_xmax") + d)
           & (F.col("a_ymin") - d <= F.col("b_ymax")) & (F.col("b_ymin") <= F.col("a_ymax") + d))
    c = F.lit(float(cell))
    ref = ((F.col("_cx") == F.floor(F.greatest(F.col("a_xmin") - d, F.col("b_xmin")) / c))
           & (F.col("_cy") == F.floor(F.greatest(F.col("a_ymin") - d, F.col("b_ymin")) / c)))
    out = j.filter(box & ref)
    if condition is not None:
        out = out.filter(condition)
    return out.drop("_cx", "_cy", "_bcx", "_bcy")


COARSER = 4  # the cells of each grid are so many times as wide as those of the next finer one


def _deal(df: DataFrame, p: str, cell: float, grow: float, others: list[int], left: bool) -> DataFrame:
    """Rows of ``df`` for every grid cell and part in which they can meet the other side.

    A pair meets in the own grid of its larger box.  There the larger box is copied to all parts of its cells,
    and the smaller one goes to one part; boxes of one grid meet as if the right one were larger.
    """
    own = F.col("_own")
    finer = F.array(*[F.lit(k) for k in sorted(others)])
    meets = F.filter(finer, lambda k: k >= own if left else k > own)
    roles = F.concat(F.transform(meets, lambda k: F.struct(k.alias("level"), F.lit(False).alias("wide"))),
                     F.array(F.struct(own.alias("level"), F.lit(True).alias("wide"))))
    least = min(others, default=0) + int(left)
    dealt = df.select("*", F.explode(roles).alias("_role")).where(~F.col("_role.wide") | (F.col("_role.level") >= least))
    parts = F.pow(F.lit(2), F.col("_role.level")).cast("long")
    one = F.pmod(F.xxhash64(*[p + c for c in G.BBOX]), parts)
    spread = F.when(F.col("_role.wide"), F.sequence(F.lit(0).cast("long"), parts - 1)).otherwise(F.array(one))
    side = F.pow(F.lit(float(COARSER)), F.col("_role.level")) * float(cell)
    dealt = dealt.select(*df.columns, F.col("_role.level").alias("_level"), (F.col("_role.wide") == F.lit(left)).alias("_left_wide"),
                         side.alias("_side"), F.explode(spread).alias("_part"))
    for axis in "xy":
        cells = F.sequence(F.floor((F.col(f"{p}{axis}min") - grow) / F.col("_side")),
                           F.floor((F.col(f"{p}{axis}max") + grow) / F.col("_side")))
        dealt = dealt.select("*", F.explode(cells).alias("_c" + axis))
    return dealt


def box_pairs(left: DataFrame, right: DataFrame, cell: float, distance: float = 0.0) -> DataFrame:
    """Pairs as from :func:`grid_pairs`, for boxes of very unequal sizes.

    Each box has a grid by its size, in which it covers four cells at most, so a lake of any length takes few rows.
    Wide cells are dealt to several parts: one lake's cell may hold all buildings of a city.
    """
    d = float(distance)

    def sized(df: DataFrame, p: str, grow: float) -> DataFrame:
        width = F.greatest(F.col(p + "xmax") - F.col(p + "xmin"), F.col(p + "ymax") - F.col(p + "ymin")) + 2 * grow
        # The logarithm of no width is null, which greatest() passes over.
        return df.withColumn("_own", F.greatest(F.lit(0), F.ceil(F.log(float(COARSER), width / float(cell)))).cast("int"))

    left, right = sized(left, "a_", d), sized(right, "b_", 0.0)
    # At most one row a side for each size of grid.
    grids = left.select(F.lit(True).alias("left"), "_own").union(right.select(F.lit(False), "_own")).distinct().collect()
    a = _deal(left, "a_", cell, d, [r["_own"] for r in grids if not r["left"]], True).drop("_own")
    b = _deal(right, "b_", cell, 0.0, [r["_own"] for r in grids if r["left"]], False).drop("_own", "_side")
    near = [(F.col(f"a_{v}min") - d <= F.col(f"b_{v}max")) & (F.col(f"b_{v}min") <= F.col(f"a_{v}max") + d) for v in "xy"]
    corner = [F.col("_c" + v) == F.floor(F.greatest(F.col(f"a_{v}min") - d, F.col(f"b_{v}min")) / F.col("_side")) for v in "xy"]
    place = ["_level", "_left_wide", "_part", "_cx", "_cy"]
    return a.join(b.hint("merge"), place).where(_and(near + corner)).drop(*place, "_side")


def shape_pairs(left: DataFrame, right: DataFrame, left_key: list[str], right_key: list[str], cell: float,
                distance: float = 0.0, inside: bool = False) -> DataFrame:
    """Candidate pairs whose boxes lie within ``distance`` of each other, with all columns of both sides.

    Only keys and boxes enter the grid; shapes are joined to the pairs found.  The
    keys must be unique, and both sides should be stored tables, as they are read twice or more.
    ``inside`` keeps pairs whose left box lies in the right one.
    """
    pairs = box_pairs(left.select(*left_key, *["a_" + c for c in G.BBOX]), right.select(*right_key, *["b_" + c for c in G.BBOX]),
                      cell, distance)
    if inside:
        pairs = pairs.where("a_xmin >= b_xmin AND a_xmax <= b_xmax AND a_ymin >= b_ymin AND a_ymax <= b_ymax")
    return pairs.select(*left_key, *right_key).join(left, left_key).join(right, right_key)


def _and(conds):
    out = F.lit(True)
    for c in conds:
        out = out & c
    return out


def _edge_array(shape):
    segs = planar.segments_of(shape)
    if len(segs) == 0:
        pts = [r for p in shape for r in p if len(r)]
        if not pts:
            return np.zeros((0, 4))
        v = pts[0][0]
        return np.array([[v[0], v[1], v[0], v[1]]])
    return segs


def _distance_batch(a_geom, b_geom, a_area, b_area):
    def fn(batch):
        ga = G.shapes_from_arrow(batch.column(batch.schema.get_field_index(a_geom)))
        gb = G.shapes_from_arrow(batch.column(batch.schema.get_field_index(b_geom)))
        aa = batch.column(batch.schema.get_field_index(a_area)).to_numpy(zero_copy_only=False)
        ab = batch.column(batch.schema.get_field_index(b_area)).to_numpy(zero_copy_only=False)
        sa = [_edge_array(s) for s in ga]
        sb = [_edge_array(s) for s in gb]
        return {"distance": planar.shape_distances(sa, aa.astype(bool), sb, ab.astype(bool))}
    return fn


def with_distance(pairs: DataFrame, a_geom: str = "a_geom", b_geom: str = "b_geom",
                  a_area: str = "a_is_area", b_area: str = "b_is_area", keep: list[str] | None = None) -> DataFrame:
    """Add the exact smallest planar distance between two shape columns
    (0 when they touch, overlap or one contains the other)."""
    return G.map_batches(pairs, _distance_batch(a_geom, b_geom, a_area, b_area),
                         [T.StructField("distance", T.DoubleType())], keep=keep)


def _relation_batch(a_geom, b_geom, a_area):
    def fn(batch):
        ga = G.shapes_from_arrow(batch.column(batch.schema.get_field_index(a_geom)))
        gb = G.shapes_from_arrow(batch.column(batch.schema.get_field_index(b_geom)))
        aa = batch.column(batch.schema.get_field_index(a_area)).to_numpy(zero_copy_only=False)
        inside = [planar.covers(b, a, bool(ia)) for a, b, ia in zip(ga, gb, aa)]
        return {"a_within_b": inside}
    return fn


def with_within(pairs: DataFrame, a_geom: str = "a_geom", b_geom: str = "b_geom",
                a_area: str = "a_is_area", keep: list[str] | None = None) -> DataFrame:
    """Add ``a_within_b``: no point of shape a lies outside polygon b."""
    return G.map_batches(pairs, _relation_batch(a_geom, b_geom, a_area),
                         [T.StructField("a_within_b", T.BooleanType())], keep=keep)


def _locate_batch(px, py, b_geom):
    def fn(batch):
        xs = batch.column(batch.schema.get_field_index(px)).to_numpy(zero_copy_only=False)
        ys = batch.column(batch.schema.get_field_index(py)).to_numpy(zero_copy_only=False)
        gb = G.shapes_from_arrow(batch.column(batch.schema.get_field_index(b_geom)))
        return {"location": planar.locate_points_batch(xs, ys, [planar.segments_of(g) for g in gb])}
    return fn


def with_point_location(pairs: DataFrame, px: str, py: str, b_geom: str = "b_geom",
                        keep: list[str] | None = None) -> DataFrame:
    """Add ``location``: 1 when the point is in the polygon's interior, 0 on
    its boundary, -1 outside (holes are outside)."""
    return G.map_batches(pairs, _locate_batch(px, py, b_geom),
                         [T.StructField("location", T.IntegerType())], keep=keep)
