"""Unions of any number of touching shapes, spread over tasks.

Shapes are united by grid cell first, then by cells several times as wide,
and at last by group.  Each step drops the walls that its shapes share, so
the next one reads outlines only.  Shapes are never cut: each belongs to the
cell of its lower left corner.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiez.functions import geometry as G
from kiez.functions import planar
from kiez.operators.groups import group_map

CELL = 512.0
WIDER = 4  # cells of one step that lie side by side in a cell of the next


def _unite(tbl: pa.Table) -> list[dict]:
    shapes = G.shapes_from_arrow(tbl.column("geom"))
    parts = planar.union([s for s in shapes if s])
    rows = [{"geom": [[r.tolist() for r in p]], "n_shapes": 0, "first_key": None} for p in parts]
    if not rows:
        return []
    if len(parts) > 1:
        edges = [planar.segments_of([p]) for p in parts]
        boxes = np.array([[*p[0].min(axis=0), *p[0].max(axis=0)] for p in parts])
    for shape, n, first in zip(shapes, tbl.column("n_shapes").to_pylist(), tbl.column("first_key").to_pylist(), strict=True):
        home = 0
        if len(parts) > 1:
            x, y = planar.interior_point(shape or [])
            near = np.flatnonzero((boxes[:, 0] <= x) & (x <= boxes[:, 2]) & (boxes[:, 1] <= y) & (y <= boxes[:, 3]))
            home = next((k for k in near if planar.locate_points([x], [y], edges[k])[0] >= 0), None)
        if home is not None:
            row = rows[home]
            row["n_shapes"] += n
            row["first_key"] = first if row["first_key"] is None else min(row["first_key"], first)
    return rows


def union_by_cell(shapes: DataFrame, keys: list[str], number: str | None = None) -> DataFrame:
    """One row per polygon of each group's union: ``keys..., geom, n_shapes, first_key``.

    ``shapes`` holds ``keys..., geom`` and box columns.  ``n_shapes`` counts the shapes in the polygon and
    ``first_key`` is the smallest value of their column ``number`` (0 without one); a shape of several parts
    counts where its widest part lies.  The last step holds one group's outlines, so groups should be connected.
    """
    first = F.col(number) if number else F.lit(0)
    cells = shapes.select(*keys, "geom", F.lit(1).cast("long").alias("n_shapes"), first.cast("long").alias("first_key"),
                          *[F.floor(F.col(f"{v}min") / CELL).alias("_" + v) for v in "xy"])
    span = F.greatest(*[F.max("_" + v) - F.min("_" + v) for v in "xy"]) + 1
    widest = cells.groupBy(*keys).agg(span.alias("span")).agg(F.max("span")).first()[0] or 1
    fields = [T.StructField("geom", G.GEOM), T.StructField("n_shapes", T.LongType()), T.StructField("first_key", T.LongType())]

    def first_step(key, tbl):
        return _unite(tbl)

    def next_step(key, tbl):
        return _unite(tbl) if tbl.num_rows > 1 else tbl.select([f.name for f in fields]).to_pylist()

    steps = math.ceil(math.log(widest, WIDER))
    for k in range(steps):
        cells = group_map(cells, [*keys, "_x", "_y"], next_step if k else first_step, fields)
        cells = cells.withColumns({"_" + v: F.floor(F.col("_" + v) / WIDER) for v in "xy"})
    return group_map(cells.drop("_x", "_y"), keys, next_step if steps else first_step, fields)
