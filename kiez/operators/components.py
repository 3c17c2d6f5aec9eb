"""Distributed connected components.

Each task first contracts the edges it holds with a union-find, which
replaces its part of the graph by stars with the same connectivity.  The
remaining links between tasks are resolved with alternating large-star and
small-star rounds (Kiveris et al., 2014), each cut from the lineage with a
reliable checkpoint.  The result maps every vertex to the smallest vertex id
of its component.  Vertex ids may be any orderable type, for example a long
or a ``struct(group, id)``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiez.session import cut_lineage, ship_package

MAX_ROUNDS = 64
OUTPUT_ROWS = 65_536


def _vertex(value):
    """A vertex id as a hashable, orderable value; structs, nested ones too, become tuples."""
    return tuple(map(_vertex, value.values())) if isinstance(value, dict) else value


def _struct(value, kind: pa.DataType):
    """The opposite of ``_vertex``, for a column of this type."""
    if not pa.types.is_struct(kind) or value is None:
        return value
    return {f.name: _struct(v, f.type) for f, v in zip(kind, value, strict=True)}


def _local_contract(edges: DataFrame) -> DataFrame:
    """Per partition: union-find over the edges present, emitting
    ``(u, v)`` = (root, member) with root < member."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent = {}
        schema = None

        def find(x):
            root = x
            while parent[root] != root:
                root = parent[root]
            while parent[x] != root:
                parent[x], x = root, parent[x]
            return root

        for batch in batches:
            schema = batch.schema
            for a, b in zip(*(map(_vertex, batch.column(k).to_pylist()) for k in (0, 1)), strict=True):
                ra, rb = find(parent.setdefault(a, a)), find(parent.setdefault(b, b))
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
        members = [x for x in parent if parent[x] != x]
        for at in range(0, len(members), OUTPUT_ROWS):
            part = members[at:at + OUTPUT_ROWS]
            columns = [pa.array([_struct(v, f.type) for v in side], f.type)
                       for side, f in zip((map(find, part), part), schema, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, schema=schema)

    return edges.mapInArrow(run, edges.schema)


def _is_star_forest(e: DataFrame) -> bool:
    """True when every member has one root and no root is a member: the
    labels are final.  One job."""
    as_v = e.select(F.col("v").alias("n"), F.lit(1).alias("nv"), F.lit(0).alias("nu"))
    as_u = e.select(F.col("u").alias("n"), F.lit(0).alias("nv"), F.lit(1).alias("nu")).distinct()
    stats = as_v.unionByName(as_u).groupBy("n").agg(F.sum("nv").alias("nv"), F.sum("nu").alias("nu"))
    return stats.where("nv > 1 OR (nv >= 1 AND nu >= 1)").limit(1).count() == 0


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst",
                         locality: str | None = None) -> DataFrame:
    """``(vertex, component)`` for every vertex that appears in ``edges``.

    ``component`` is the smallest vertex id of the component.  ``locality``
    names a column (for example a spatial tile) by which edges are grouped
    before the per-task contraction, so that most components are finished
    locally and the global rounds only resolve links between tiles.  Raises
    if the rounds do not converge rather than returning partial labels.
    Joins merge the result, which may hold all vertices, instead of sending it to the driver.
    """
    ship_package(edges.sparkSession)
    cols = [F.least(src, dst).alias("u"), F.greatest(src, dst).alias("v")]
    if locality:
        e = edges.select(*cols, locality).where("u != v")
        e = e.repartition(locality).drop(locality)
    else:
        e = edges.select(*cols).where("u != v")
    e = cut_lineage(_local_contract(e).distinct())
    for _ in range(MAX_ROUNDS):
        if _is_star_forest(e):
            roots = e.select(F.col("u").alias("vertex"), F.col("u").alias("component")).distinct()
            return e.select(F.col("v").alias("vertex"), F.col("u").alias("component")).unionByName(roots).hint("merge")
        sym = e.select(F.col("u").alias("x"), F.col("v").alias("y")).unionByName(
            e.select(F.col("v").alias("x"), F.col("u").alias("y")))
        # Merged, as each round would else send a table of up to all vertices to the driver.
        m = sym.groupBy("x").agg(F.min("y").alias("m")).select("x", F.least("x", "m").alias("m"))
        large = (sym.where("y > x").join(m.hint("merge"), "x")
                 .select(F.col("m").alias("lo"), F.col("y").alias("hi"))
                 .where("lo != hi"))
        m2 = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = (large.join(m2.hint("merge"), "hi").select(F.col("lo").alias("p"), "m")
                 .unionByName(m2.select(F.col("hi").alias("p"), "m"))
                 .where("p != m")
                 .select(F.least("p", "m").alias("u"), F.greatest("p", "m").alias("v"))
                 .distinct())
        e = cut_lineage(small)
    raise RuntimeError("connected components did not converge")
