"""Points of interest, preclusters and the density clusterings built on them.

POIs come from tagged points snapped to the buildings that strictly contain
them (one POI per building) or, outside every building, a diamond of radius
10; tagged polygons are POIs with their own shape.  POIs are a bag: a
building holding three shops appears three times.

Clustering works on *shapes* (distinct footprints) with weights.  A shape is
identified without a surrogate id: polygon footprints by their polygon
``osm_id`` and diamonds by their node id, folded into one long as
``2 * id`` and ``2 * id + 1``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiez.functions import geometry as G
from kiez.functions import tags as tg
from kiez.operators import spatial_join as sj
from kiez.operators.dbscan import dbscan_shapes
from kiez.operators.hulls import convex_hull_by

POI_KEY = ["source_kind", "source_id", "building_id"]
# Non-null columns that identify a POI row, for joins (building_id may be NULL).
POI_JOIN = ["source_kind", "source_id", "shape_id"]
DIAMOND_RADIUS = 10.0

# Adaptive min_pts of a precluster: max(2, round(A * area + B * count + C)),
# rounded half to even, from a regression over hand-tuned towns.
MIN_PTS_AREA = -5.342775355e-7
MIN_PTS_COUNT = 5.738819175e-3
MIN_PTS_CONST = 2.912834423


def candidate_points(layers: DataFrame, profile=tg.DEFAULT_PROFILE) -> DataFrame:
    """Tagged points on the profile whose access is not 'private'."""
    return (layers.filter((F.col("layer") == "point") & tg.in_profile(profile) & tg.not_private())
            .select(F.col("osm_id").alias("node_id"), F.col("geom")[0][0][0][0].alias("x"),
                    F.col("geom")[0][0][0][1].alias("y"), "name"))


def production_buildings(layers: DataFrame) -> DataFrame:
    """Polygons with any building value (even 'no') and access not 'private'."""
    return layers.filter((F.col("layer") == "polygon") & F.col("building").isNotNull() & tg.not_private())


def points_in_polygons(points: DataFrame, polygons: DataFrame, cell: float = 128.0) -> DataFrame:
    """``node_id, polygon_id`` for points strictly inside polygons (an edge,
    a vertex or a hole is not inside)."""
    a = sj.prefixed(points.select("node_id", "x", "y", F.col("x").alias("xmin"), F.col("y").alias("ymin"),
                                  F.col("x").alias("xmax"), F.col("y").alias("ymax")), "a_")
    b = sj.prefixed(polygons.select(F.col("osm_id").alias("polygon_id"), "geom", *G.BBOX), "b_")
    cand = sj.grid_pairs(a, b, cell).select("a_node_id", "b_polygon_id", "a_x", "a_y", "b_geom")
    located = sj.with_point_location(cand, "a_x", "a_y", "b_geom", keep=["a_node_id", "b_polygon_id"])
    return located.filter(F.col("location") == 1).select(
        F.col("a_node_id").alias("node_id"), F.col("b_polygon_id").alias("polygon_id"))


def diamond(x, y, r: float = DIAMOND_RADIUS):
    """The fallback footprint: vertices ``r`` from the point along both axes,
    counter-clockwise from the east (one segment per quarter circle)."""
    def pt(dx, dy):
        return F.array(x + F.lit(dx), y + F.lit(dy))

    return F.array(F.array(F.array(pt(r, 0.0), pt(0.0, r), pt(-r, 0.0), pt(0.0, -r), pt(r, 0.0))))


def poi_table(layers: DataFrame, profile=tg.DEFAULT_PROFILE, fallback: bool = True) -> DataFrame:
    """All POIs with their footprint ``geom``, box, ``area``, ``cx, cy``
    and ``shape_id``.  ``fallback=False`` drops points outside buildings."""
    cands = candidate_points(layers, profile)
    blds = production_buildings(layers).select(F.col("osm_id").alias("polygon_id"), "geom")
    # Joins merge what was found, which may be most places.
    snapped = points_in_polygons(cands, production_buildings(layers)).hint("merge")
    in_bld = (snapped.join(blds, "polygon_id")
              .select(F.lit("node").alias("source_kind"), F.col("node_id").alias("source_id"),
                      F.col("polygon_id").alias("building_id"), F.lit("building").alias("footprint"), "geom",
                      (F.col("polygon_id") * 2).alias("shape_id")))
    rows = in_bld
    if fallback:
        free = (cands.join(snapped.select("node_id").distinct(), "node_id", "left_anti")
                .select(F.lit("node").alias("source_kind"), F.col("node_id").alias("source_id"),
                        F.lit(None).cast("long").alias("building_id"), F.lit("diamond").alias("footprint"),
                        diamond(F.col("x"), F.col("y")).alias("geom"),
                        (F.col("node_id") * 2 + 1).alias("shape_id")))
        rows = rows.unionByName(free)
    polys = (layers.filter((F.col("layer") == "polygon") & tg.in_profile(profile) & tg.not_private())
             .select(F.lit("polygon").alias("source_kind"), F.col("osm_id").alias("source_id"),
                     F.lit(None).cast("long").alias("building_id"), F.lit("polygon").alias("footprint"), "geom",
                     (F.col("osm_id") * 2).alias("shape_id")))
    rows = rows.unionByName(polys)
    rows = rows.select("*", *G.bbox_columns("geom"), G.polygon_area("geom").alias("area"))
    return G.with_centroid(rows)


def poi_rows(pois: DataFrame) -> DataFrame:
    return pois.select(*POI_KEY, "footprint", "area", "cx", "cy",
                       G.wkt(G.polygon_type_sql("geom"), "geom").alias("wkt"))


def z_order(x, y, cell: float = 64.0, bits: int = 20):
    """Morton key of the grid cell holding ``(x, y)``, for spatially
    clustered storage (the grid is offset so keys stay non-negative)."""
    off = 1 << (bits - 1)
    i = (F.floor(x / cell) + off).cast("long")
    j = (F.floor(y / cell) + off).cast("long")
    key = F.lit(0).cast("long")
    for b in range(bits):
        key = key + F.shiftleft(F.shiftright(i, b).bitwiseAND(1), 2 * b) \
                  + F.shiftleft(F.shiftright(j, b).bitwiseAND(1), 2 * b + 1)
    return key


def store_layer(df: DataFrame, path: str, partitions: int | None = None) -> None:
    """Replace a stored layer, range-partitioned and sorted on a Z-order key
    of its box centre so that Parquet statistics on the box columns let a
    box-limited scan skip most files and row groups."""
    z = z_order((F.col("xmin") + F.col("xmax")) / 2, (F.col("ymin") + F.col("ymax")) / 2)
    d = df.withColumn("_z", z)
    d = d.repartitionByRange(partitions, "_z") if partitions else d.repartitionByRange("_z")
    d.sortWithinPartitions("_z").drop("_z").write.mode("overwrite").parquet(path)


def scan_layer(spark: SparkSession, path: str, box=None) -> DataFrame:
    """Read a stored layer, keeping rows whose box meets ``box`` (pushed to
    the Parquet scan as plain comparisons)."""
    df = spark.read.parquet(path)
    if box is not None:
        xmin, ymin, xmax, ymax = box
        df = df.filter((F.col("xmax") >= xmin) & (F.col("xmin") <= xmax)
                       & (F.col("ymax") >= ymin) & (F.col("ymin") <= ymax))
    return df


# ---------------------------------------------------------------- shapes

def shapes_of(pois: DataFrame, group: str | None = None) -> DataFrame:
    """Distinct footprints (per group) with ``weight`` and ``label`` (the
    smallest source_id among the rows sharing it)."""
    keys = ([group] if group else []) + ["shape_id"]
    agg = pois.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("weight"), F.min("source_id").alias("label"),
        F.first("geom").alias("geom"), F.first("xmin").alias("xmin"), F.first("ymin").alias("ymin"),
        F.first("xmax").alias("xmax"), F.first("ymax").alias("ymax"))
    nid = F.struct(F.col(group), F.col("shape_id")) if group else F.col("shape_id")
    return agg.select("*", nid.alias("nid"), F.lit(True).alias("is_area"))


def cluster_pois(pois: DataFrame, eps: float, min_pts: int, pairs: DataFrame | None = None) -> DataFrame:
    """The POI key, ``cid`` and ``is_core`` of a fixed-parameter DBSCAN.
    ``pairs`` are the footprints within ``eps`` if they are known already."""
    shapes = shapes_of(pois)
    lab = dbscan_shapes(shapes, eps, min_pts, pairs=pairs)
    return (pois.select(*POI_KEY, "shape_id", "geom")
            .join(lab.withColumnRenamed("nid", "shape_id"), "shape_id")
            .select(*POI_KEY, "shape_id", "cid", "is_core", "geom"))


def precluster_table(pois: DataFrame, eps: float = 100.0, min_pts: int = 3, pairs: DataFrame | None = None) -> DataFrame:
    """Coarse clusters: ``precluster_id, pois_count, area, min_pts, geom``.

    Members are core and border rows; the hull covers every vertex of their
    footprints; area is rounded half to even before the min_pts formula.
    """
    members = cluster_pois(pois, eps, min_pts, pairs).filter(F.col("cid").isNotNull())
    counts = members.groupBy("cid").agg(F.count(F.lit(1)).alias("pois_count")).hint("merge")
    hull = convex_hull_by(members.select("cid", "geom"), ["cid"])
    return (hull.join(counts, "cid")
            .select(F.col("cid").alias("precluster_id"), "pois_count",
                    F.bround(F.col("area")).cast("long").alias("area"),
                    "geom_type", "geom")
            .withColumn("min_pts", F.greatest(F.lit(2), F.bround(
                F.lit(MIN_PTS_AREA) * F.col("area") + F.lit(MIN_PTS_COUNT) * F.col("pois_count")
                + F.lit(MIN_PTS_CONST)).cast("int")))
            .select("precluster_id", "pois_count", "area", "min_pts", "geom_type", "geom",
                    *G.bbox_columns("geom")))


def precluster_rows(pre: DataFrame) -> DataFrame:
    return pre.select("precluster_id", "pois_count", "area", "min_pts",
                      G.wkt("geom_type", "geom").alias("wkt"))


def pois_within_hulls(pois: DataFrame, hulls: DataFrame, hull_key: str = "precluster_id",
                      cell: float = 128.0) -> DataFrame:
    """``hull_key`` and POI key for every POI whose footprint lies wholly in
    a hull (touching its edge from inside counts), once per hull."""
    a = sj.prefixed(pois.select(*POI_KEY, "shape_id", "geom", *G.BBOX, F.lit(True).alias("is_area")), "a_")
    b = sj.prefixed(hulls.select(hull_key, "geom", *G.BBOX), "b_")
    cand = sj.grid_pairs(a, b, cell)
    keep = ["b_" + hull_key] + ["a_" + k for k in POI_KEY] + ["a_shape_id"]
    w = sj.with_within(cand.select(*keep, "a_geom", "b_geom", "a_is_area"), keep=keep)
    return w.filter("a_within_b").select(F.col("b_" + hull_key).alias(hull_key),
                                         *[F.col("a_" + k).alias(k) for k in POI_KEY],
                                         F.col("a_shape_id").alias("shape_id"))


def adaptive_clusters(pois: DataFrame, pre: DataFrame, eps: float = 35.0, min_pts: int | None = None,
                      members: DataFrame | None = None) -> DataFrame:
    """DBSCAN inside each precluster with that precluster's own min_pts
    (or a fixed one): ``precluster_id``, POI key, ``cid``, ``is_core``.
    ``members`` are the POI-in-hull rows when they are already stored."""
    members = members if members is not None else pois_within_hulls(pois, pre)
    rows = members.join(pois.select(*POI_JOIN, "geom", *G.BBOX), POI_JOIN)
    shapes = shapes_of(rows, "precluster_id")
    if min_pts is None:
        shapes = shapes.join(pre.select("precluster_id", "min_pts"), "precluster_id")
        lab = dbscan_shapes(shapes, eps, "min_pts", group="precluster_id")
    else:
        lab = dbscan_shapes(shapes, eps, int(min_pts), group="precluster_id")
    lab = lab.select(F.col("nid")["precluster_id"].alias("precluster_id"),
                     F.col("nid")["shape_id"].alias("shape_id"), "cid", "is_core")
    return (members.join(lab, ["precluster_id", "shape_id"])
            .select("precluster_id", *POI_KEY, "shape_id", "cid", "is_core"))


def cluster_hulls(clusters: DataFrame, pois: DataFrame) -> DataFrame:
    """Convex hull of each (precluster_id, cid) cluster's member footprints:
    ``precluster_id, cid, n_members, area, n_vertices, geom_type, geom``."""
    members = clusters.filter(F.col("cid").isNotNull())
    counts = members.groupBy("precluster_id", "cid").agg(F.count(F.lit(1)).alias("n_members"))
    geo = members.join(pois.select(*POI_JOIN, "geom"), POI_JOIN)
    hull = convex_hull_by(geo.select("precluster_id", "cid", "geom"), ["precluster_id", "cid"])
    return (hull.join(counts, ["precluster_id", "cid"])
            .select("precluster_id", "cid", "n_members", "area", "n_vertices", "geom_type", "geom",
                    *G.bbox_columns("geom")))
