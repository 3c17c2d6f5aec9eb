"""Density clustering (DBSCAN, Ester et al. 1996) on shape-to-shape distance.

Rows are *shapes*: distinct footprints with a weight (how many input rows
share the footprint), so repeated footprints are collapsed before the
self-join instead of multiplying pairs.  The neighbourhood is a grid
self-join with an exact distance test; core rows are counted with a
``groupBy``; clusters are connected components over core-core links; border
rows take the smallest cluster id among their core neighbours.  Ids never
depend on row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiez.operators import spatial_join as sj
from kiez.operators.components import connected_components
from kiez.session import cut_lineage

# Edge length of the spatial tiles that group links before the per-task
# contraction of connected components (map units).
TILE = 4096.0


def neighbour_pairs(shapes: DataFrame, eps: float, group: str | None = None, cell: float | None = None) -> DataFrame:
    """Unordered pairs ``(a_nid, b_nid)`` of different shapes within ``eps``.

    ``shapes`` has ``nid`` (unique), ``geom``, ``is_area`` and the box
    columns, plus ``group`` when pairs must stay inside a group.
    """
    cols = ["nid", "geom", "is_area", "xmin", "ymin", "xmax", "ymax"] + ([group] if group else [])
    s = shapes.select(*cols)
    a = sj.prefixed(s, "a_")
    b = sj.prefixed(s, "b_")
    keys = [("a_" + group, "b_" + group)] if group else None
    cand = sj.grid_pairs(a, b, cell or max(2.0 * eps, 50.0), distance=eps, extra_keys=keys,
                         condition=F.col("a_nid") < F.col("b_nid"))
    tile = F.struct(F.floor(F.col("a_xmin") / TILE).alias("i"), F.floor(F.col("a_ymin") / TILE).alias("j"))
    cand = cand.withColumn("tile", tile)
    # boxes farther apart than eps cannot hold a pair; if the box around both
    # shapes has a diagonal of at most eps, every point pair is within eps
    e2 = float(eps) * float(eps)
    cand = cand.where(f"pow(greatest(0D, b_xmin - a_xmax, a_xmin - b_xmax), 2) + "
                      f"pow(greatest(0D, b_ymin - a_ymax, a_ymin - b_ymax), 2) <= {e2!r}D")
    diag2 = ("pow(greatest(a_xmax, b_xmax) - least(a_xmin, b_xmin), 2) + "
             "pow(greatest(a_ymax, b_ymax) - least(a_ymin, b_ymin), 2)")
    sure = cand.where(f"{diag2} <= {e2!r}D").select("a_nid", "b_nid", "tile")
    keep = ["a_nid", "b_nid", "tile"]
    unsure = cand.where(f"{diag2} > {e2!r}D").select(*keep, "a_geom", "b_geom", "a_is_area", "b_is_area")
    d = sj.with_distance(unsure, keep=keep).where(F.col("distance") <= eps).select("a_nid", "b_nid", "tile")
    return sure.unionByName(d)


def dbscan_shapes(shapes: DataFrame, eps: float, min_pts, group: str | None = None,
                  pairs: DataFrame | None = None) -> DataFrame:
    """Cluster shapes.

    ``shapes``: ``nid`` (unique id), ``weight`` (rows sharing the shape),
    ``label`` (the value whose minimum over a cluster's core rows becomes
    its id), ``geom``, ``is_area``, box columns, optional ``group`` column
    and, when ``min_pts`` is a column name, that column.  Returns ``nid,
    cid, is_core`` for every shape; ``cid`` is NULL for noise.  ``pairs`` are
    the neighbour pairs if they are known already; then ``geom`` isn't needed.
    """
    pairs = neighbour_pairs(shapes, eps, group).persist() if pairs is None else pairs
    mp: Column = F.col(min_pts) if isinstance(min_pts, str) else F.lit(int(min_pts))
    base = shapes.select("nid", "weight", "label", mp.alias("min_pts"))
    sym = pairs.select(F.col("a_nid").alias("nid"), F.col("b_nid").alias("other")).unionByName(
        pairs.select(F.col("b_nid").alias("nid"), F.col("a_nid").alias("other")))
    w_other = base.select(F.col("nid").alias("other"), F.col("weight").alias("w_other"))
    # Callers may run many settings at once on pairs stored once.  Spark judges such pairs by their
    # small files, so without these hints it would send all of them to the driver.
    counts = sym.join(w_other.hint("merge"), "other").groupBy("nid").agg(F.sum("w_other").alias("n_near"))
    # Stored, as five of the joins below read it and would each count all pairs again.
    core = cut_lineage(
        base.join(counts.hint("merge"), "nid", "left")
        .select("nid", "label",
                ((F.col("weight") + F.coalesce(F.col("n_near"), F.lit(0))) >= F.col("min_pts")).alias("is_core")))
    core_ids = core.filter("is_core").select("nid", "label")
    cc_edges = (pairs.join(core_ids.select(F.col("nid").alias("a_nid")).hint("merge"), "a_nid", "left_semi")
                .join(core_ids.select(F.col("nid").alias("b_nid")).hint("merge"), "b_nid", "left_semi")
                .select(F.col("a_nid").alias("src"), F.col("b_nid").alias("dst"), "tile"))
    comp = connected_components(cc_edges, locality="tile")
    labelled = (core_ids.join(comp.withColumnRenamed("vertex", "nid").hint("merge"), "nid", "left")
                .withColumn("component", F.coalesce("component", "nid")))
    cluster_id = labelled.groupBy("component").agg(F.min("label").alias("cid"))
    core_cid = labelled.join(cluster_id.hint("merge"), "component").select("nid", "cid")
    border = (sym.join(core_cid.withColumnRenamed("nid", "other").hint("merge"), "other")
              .groupBy("nid").agg(F.min("cid").alias("border_cid")))
    return (core.join(core_cid.hint("merge"), "nid", "left").join(border.hint("merge"), "nid", "left")
            .select("nid", F.when(F.col("is_core"), F.col("cid")).otherwise(F.col("border_cid")).alias("cid"),
                    "is_core"))
