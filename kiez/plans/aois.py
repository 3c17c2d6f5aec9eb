"""Areas of interest: water removal, dissolving, sanitising, export and
scoring against hand-drawn areas.

Unions never gather a whole layer: shapes that touch or overlap are first
linked with the grid join and grouped into connected components, and each
component is united cell by cell, over many tasks.  Ranks over all areas use
``global_rank``, which numbers rows without a single-partition window.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiez.functions import geometry as G
from kiez.functions import planar
from kiez.operators import spatial_join as sj
from kiez.operators.components import connected_components
from kiez.operators.dbscan import neighbour_pairs
from kiez.operators.ranking import global_rank
from kiez.operators.unions import union_by_cell
from kiez.plans import geodata as GD
from kiez.plans.extract import water_polygons
from kiez.plans.workspace import Workspace
from kiez.session import cut_lineage
from kiez.sources import geojson as GJ

SIMPLIFY_TOLERANCE = 5.0
SURROUNDINGS = 50.0


# ---------------------------------------------------------------- unions

def dissolve(shapes: DataFrame, group: list[str], shape_key: str, counted: bool = False) -> DataFrame:
    """Point-set union per group: ``group..., geom`` with one row per
    polygon of the union.  ``shapes`` holds ``group..., shape_key, geom``
    and box columns.  ``counted`` adds ``n_shapes`` and ``first_key``, the number of
    shapes in the polygon and their smallest ``shape_key``, which then is a number."""
    g = shapes.select(*group, shape_key, "geom", *G.BBOX).dropDuplicates(group + [shape_key])
    gcol = F.struct(*[F.col(c) for c in group]) if group else F.lit(0)
    s = g.withColumn("_grp", gcol).withColumn("nid", F.struct("_grp", F.col(shape_key).alias("k"))) \
        .withColumn("is_area", F.lit(True)).persist()
    pairs = neighbour_pairs(s, 0.0, group="_grp")
    comp = connected_components(pairs.select(F.col("a_nid").alias("src"), F.col("b_nid").alias("dst"), "tile"),
                                locality="tile")
    labelled = (s.join(comp.withColumnRenamed("vertex", "nid"), "nid", "left")
                .withColumn("_comp", F.coalesce("component", "nid")))
    found = union_by_cell(labelled, group + ["_comp"], shape_key if counted else None)
    return found.select(*group, "geom", *(["n_shapes", "first_key"] if counted else []))


def _part_measures(df: DataFrame) -> DataFrame:
    d = df.select("*", G.polygon_area("geom").alias("area"), F.expr("size(geom[0]) - 1").cast("int").alias("n_holes"),
                  *G.bbox_columns("geom"))
    return G.with_centroid(d)


# ----------------------------------------------------------- water removal

def _difference_batch(batch):
    hulls = G.shapes_from_arrow(batch.column(batch.schema.get_field_index("geom")))
    waters = batch.column(batch.schema.get_field_index("waters")).to_pylist()
    out = []
    for h, ws in zip(hulls, waters):
        if not ws:
            out.append(h)
            continue
        cut = [[np.asarray(r, float) for r in part] for w in ws for part in w]
        out.append(planar.difference(h, cut))
    return {"free": G.shapes_to_arrow(out)}


def water_free_hulls(ws: Workspace, hulls: DataFrame | None = None, name: str = "water_free_hulls") -> DataFrame:
    """Per hull: ``precluster_id, cid, n_water, hull_area, geom`` (the hull
    minus the union of the water it meets; may be empty or multi-part).
    ``hulls`` defaults to the convex cluster hulls."""
    source = hulls

    def build():
        src = ws.hulls() if source is None else source
        hulls = src.where("geom_type = 'Polygon'").select("precluster_id", "cid", "geom", "area", *G.BBOX)
        water = water_polygons(ws).select("osm_id", "geom", *G.BBOX)
        a = sj.prefixed(hulls.select("precluster_id", "cid", "geom", *G.BBOX, F.lit(True).alias("is_area")), "a_")
        b = sj.prefixed(water.withColumn("is_area", F.lit(True)), "b_")
        cand = sj.shape_pairs(a, b, ["a_precluster_id", "a_cid"], ["b_osm_id"], 256.0)
        keep = ["a_precluster_id", "a_cid", "b_geom"]
        met = sj.with_distance(cand, keep=keep + ["a_geom", "a_is_area", "b_is_area"]).where("distance = 0")
        per_hull = met.groupBy("a_precluster_id", "a_cid").agg(
            F.count(F.lit(1)).alias("n_water"), F.collect_list("b_geom").alias("waters")) \
            .withColumnRenamed("a_precluster_id", "precluster_id").withColumnRenamed("a_cid", "cid")
        j = hulls.join(per_hull, ["precluster_id", "cid"], "left").select(
            "precluster_id", "cid", F.coalesce("n_water", F.lit(0)).cast("int").alias("n_water"),
            F.col("area").alias("hull_area"), "geom", "waters")
        d = G.map_batches(j, _difference_batch, [T.StructField("free", G.GEOM)],
                          keep=["precluster_id", "cid", "n_water", "hull_area"])
        return d.withColumnRenamed("free", "geom")
    return ws.stored(name, build)


def subtract_water(spark: SparkSession, root: str) -> DataFrame:
    """Each cluster hull minus the union of the water polygons it meets."""
    w = water_free_hulls(Workspace(spark, root))
    return w.select("precluster_id", "cid", "n_water", G.polygon_area("geom").alias("area"),
                    F.size("geom").cast("int").alias("n_parts")) \
        .join(w.select("precluster_id", "cid", "hull_area"), ["precluster_id", "cid"]) \
        .select("precluster_id", "cid", "n_water", "area", "n_parts",
                (F.col("hull_area") - F.col("area")).alias("water_area"))


def water_free_parts(ws: Workspace, hulls: DataFrame | None = None, name: str = "water_free_hulls") -> DataFrame:
    """One row per polygon part of the water-free hulls."""
    w = water_free_hulls(ws, hulls, name)
    parts = w.selectExpr("precluster_id", "cid", "posexplode(geom) AS (k, part)")
    return _part_measures(parts.selectExpr("precluster_id", "cid", "k", "array(part) AS geom"))


def explode_parts(spark: SparkSession, root: str) -> DataFrame:
    """Polygon parts of the water-free hulls, ranked within each hull."""
    p = water_free_parts(Workspace(spark, root))
    w = Window.partitionBy("precluster_id", "cid").orderBy("cx", "cy")
    return p.select("precluster_id", "cid", F.row_number().over(w).cast("int").alias("part_index"),
                    "area", "cx", "cy", "n_holes")


# ------------------------------------------------------------- dissolving

def dissolve_by(spark: SparkSession, root: str) -> DataFrame:
    """Union of the member footprints of each precluster."""
    ws = Workspace(spark, root)
    members = ws.fixed_clusters(100.0, 3).where("cid IS NOT NULL")
    rows = members.join(ws.pois().select("source_kind", "source_id", "shape_id", "geom", *G.BBOX),
                        ["source_kind", "source_id", "shape_id"])
    counts = rows.groupBy(F.col("cid").alias("precluster_id")).agg(F.count(F.lit(1)).alias("n_members"))
    parts = _part_measures(dissolve(rows.withColumnRenamed("cid", "precluster_id"), ["precluster_id"], "shape_id"))
    agg = parts.groupBy("precluster_id").agg(
        F.sum("area").alias("area"), F.count(F.lit(1)).cast("int").alias("n_parts"),
        F.flatten(F.collect_list("geom")).alias("geom"))
    return counts.join(agg, "precluster_id").select(
        "precluster_id", "n_members", "area", "n_parts", G.wkt(G.polygon_type_sql("geom"), "geom").alias("wkt"))


def merge_overlapping(spark: SparkSession, root: str) -> DataFrame:
    """Union of all cluster hulls, one row per resulting polygon."""
    ws = Workspace(spark, root)
    hulls = ws.hulls().where("geom_type = 'Polygon'").withColumn(
        "hull_key", F.struct("precluster_id", "cid"))
    # Stored with a key of their own: a ring and an island in it can have the same centroid.
    parts = cut_lineage(_part_measures(dissolve(hulls, [], "hull_key")).withColumn("part_key", F.monotonically_increasing_id()))
    hc = G.with_centroid(hulls.select("hull_key", "geom"), cx="hx", cy="hy")
    pts = hc.selectExpr("hull_key", "hx AS x", "hy AS y", "hx AS xmin", "hy AS ymin", "hx AS xmax", "hy AS ymax")
    cand = sj.grid_pairs(sj.prefixed(pts, "a_"), sj.prefixed(parts.select("part_key", "geom", *G.BBOX), "b_"), 256.0)
    loc = sj.with_point_location(cand, "a_x", "a_y", "b_geom", keep=["b_part_key"]).where("location = 1")
    n_hulls = loc.groupBy(F.col("b_part_key").alias("part_key")).agg(F.count(F.lit(1)).cast("int").alias("n_hulls"))
    out = parts.join(n_hulls, "part_key", "left").withColumn("n_hulls", F.coalesce("n_hulls", F.lit(0)))
    ranked = global_rank(out, ["cx", "cy"], "part_id")
    return ranked.select("part_id", "area", "n_holes", "cx", "cy", "n_hulls",
                         G.wkt(G.polygon_type_sql("geom"), "geom").alias("wkt"))


# ------------------------------------------------------------- sanitising

def _simplify_batch(batch):
    shapes = G.shapes_from_arrow(batch.column(batch.schema.get_field_index("geom")))
    out = []
    for s in shapes:
        part = s[0]
        rings = [planar.simplify_ring(r, SIMPLIFY_TOLERANCE) for r in part]
        shell = rings[0]
        if len(shell) < 4:
            out.append(None)
            continue
        kept = [shell] + [r for r in rings[1:] if len(r) >= 4]
        kept = planar.orient_parts([kept])
        out.append(kept if planar.is_valid(kept) else None)
    return {"simple": G.shapes_to_arrow(out)}


def sanitize(parts: DataFrame, group: list[str]) -> DataFrame:
    """Union all shapes of each group and tidy the polygons as :func:`simplified` does."""
    keyed = parts.withColumn("_pk", F.struct(*[F.col(c) for c in ["precluster_id", "cid", "k"]]))
    return simplified(dissolve(keyed, group, "_pk"), group)


def simplified(unioned: DataFrame, group: list[str]) -> DataFrame:
    """Simplify every ring at tolerance 5 and keep the valid polygons:
    ``group..., geom, area, n_holes, cx, cy`` and box."""
    simple = G.map_batches(unioned, _simplify_batch, [T.StructField("simple", G.GEOM)], keep=group)
    simple = simple.where("simple IS NOT NULL").withColumnRenamed("simple", "geom")
    return _part_measures(simple)


def export_table(ws: Workspace) -> DataFrame:
    """The stored areas of interest of the whole extract, ranked by centroid."""
    def build():
        s = sanitize(water_free_parts(ws), [])
        return global_rank(s, ["cx", "cy"], "aoi_id")
    return ws.stored("aois", build)


def export_aois(spark: SparkSession, root: str) -> DataFrame:
    """Convex hulls of the adaptive clusters, minus water, merged,
    simplified and kept valid; stored and written as one GeoJSON
    FeatureCollection."""
    ws = Workspace(spark, root)
    aois = export_table(ws)
    GJ.write_one_collection(aois.withColumn("geom_type", G.polygon_type("geom")), ws.path("aois_geojson"),
                            "geom_type", "geom", "aoi_id")
    lonlat = aois.select("*", G.unproject_geom("geom").alias("_lonlat"))
    return lonlat.select("aoi_id", "area", "cx", "cy", "n_holes",
                         G.geojson_geometry(G.polygon_type_sql("geom"), "_lonlat").alias("geojson"))


def _grow_batch(batch):
    shapes = G.shapes_from_arrow(batch.column(batch.schema.get_field_index("geom")))
    return {"grown": G.shapes_to_arrow([planar.grown(s, SURROUNDINGS) for s in shapes])}


def grow_aois(spark: SparkSession, root: str) -> DataFrame:
    """Each area of interest with everything up to 50 map units around it."""
    areas = export_table(Workspace(spark, root)).select("aoi_id", "area", "geom")
    grown = G.map_batches(areas, _grow_batch, [T.StructField("grown", G.GEOM)], keep=["aoi_id", "area"])
    return grown.select("aoi_id", "area", G.polygon_area("grown").alias("grown_area"),
                        G.wkt(G.polygon_type_sql("grown"), "grown").alias("wkt"))


def boundary_aois(ws: Workspace) -> DataFrame:
    """Areas per accepted boundary file: its preclusters' water-free hulls,
    sanitised per file and ranked within it."""
    def build():
        chosen = GD.boundary_preclusters(ws).select("file_name", "precluster_id")
        parts = water_free_parts(ws).join(chosen, "precluster_id")
        s = sanitize(parts, ["file_name"])
        w = Window.partitionBy("file_name").orderBy("cx", "cy")
        return s.withColumn("aoi_id", F.row_number().over(w).cast("long"))
    return ws.stored("boundary_aois", build)


def export_aois_in_boundaries(spark: SparkSession, root: str) -> DataFrame:
    """The export limited to each accepted boundary file (whole preclusters
    meeting it); one GeoJSON file per boundary; rejected files reported."""
    ws = Workspace(spark, root)
    a = boundary_aois(ws)
    GD.boundaries(ws).where("NOT accepted").select("file_name", "n_features") \
        .write.mode("overwrite").parquet(ws.path("rejected_boundaries"))
    GJ.write_feature_collection(a.withColumn("geom_type", G.polygon_type("geom")), ws.path("boundary_aois_geojson"),
                                "geom_type", "geom", ["file_name", "aoi_id"], by=["file_name"])
    return a.select("file_name", "aoi_id", "area", "cx", "cy", "n_holes")


# ----------------------------------------------------------------- scores

def _intersection_batch(batch):
    a = G.shapes_from_arrow(batch.column(batch.schema.get_field_index("a_geom")))
    b = G.shapes_from_arrow(batch.column(batch.schema.get_field_index("b_geom")))
    return {"shared": [planar.shared_area(x, y) if x and y else 0.0 for x, y in zip(a, b)]}


def shared_areas(pairs: DataFrame, keep: list[str]) -> DataFrame:
    """``keep...`` and the area ``shared`` by the polygons ``a_geom`` and ``b_geom`` of each pair."""
    return G.map_batches(pairs.select(*keep, "a_geom", "b_geom"), _intersection_batch,
                         [T.StructField("shared", T.DoubleType())], keep=keep)


def overlap_areas(left: DataFrame, right: DataFrame, keys_left: list[str], keys_right: list[str],
                  extra_keys=None) -> DataFrame:
    """Shared area of every intersecting pair (``a_*`` from left, ``b_*``)."""
    cand = sj.grid_pairs(sj.prefixed(left, "a_"), sj.prefixed(right, "b_"), 256.0, extra_keys=extra_keys)
    keep = ["a_" + k for k in keys_left] + ["b_" + k for k in keys_right]
    return shared_areas(cand, keep)


def overlap_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Shared area of every hand-drawn and exported area pair that intersect."""
    ws = Workspace(spark, root)
    truth = GD.truth_aois(ws).select("country", "state", "city", "feature_index", "area", "geom", *G.BBOX)
    aois = export_table(ws).select("aoi_id", "area", "geom", *G.BBOX)
    o = overlap_areas(truth, aois, ["country", "state", "city", "feature_index", "area"], ["aoi_id", "area"])
    o = o.where("shared > 0")
    return o.select(F.col("a_country").alias("country"), F.col("a_state").alias("state"),
                    F.col("a_city").alias("city"), F.col("a_feature_index").alias("feature_index"),
                    F.col("b_aoi_id").alias("aoi_id"), "shared",
                    (F.col("shared") / F.col("a_area")).alias("share_manual"),
                    (F.col("shared") / F.col("b_area")).alias("share_calculated"))


def town_files(ws: Workspace) -> DataFrame:
    """Truth towns matched to accepted boundary files by city name."""
    t = GD.truth_aois(ws).select("country", "state", "city").distinct()
    b = GD.boundaries(ws).where("accepted").select(
        "file_name", F.regexp_extract(F.lower("file_name"), r"^(.*)_al8", 1).alias("city_key"))
    return t.join(b, F.lower(t["city"]) == b["city_key"]).select("country", "state", "city", "file_name")


def score_against_truth(truth: DataFrame, calc: DataFrame, town: list[str]) -> DataFrame:
    """Hit rates and intersection over union per ``town`` group.

    ``truth``: ``town..., m_id, area, geom`` and box; ``calc``: ``town...,
    c_id, area, geom`` and box.  A pair hits when the shared area exceeds
    30% of the manual and 60% of the computed area (both strict).
    """
    o = overlap_areas(truth, calc, town + ["m_id", "area"], ["c_id", "area"],
                      extra_keys=[("a_" + k, "b_" + k) for k in town])
    o = o.withColumn("hit", (F.col("shared") / F.col("a_area") > 0.3) & (F.col("shared") / F.col("b_area") > 0.6))
    o = o.select(*[F.col("a_" + k).alias(k) for k in town], "a_m_id", "b_c_id", "shared", "hit")
    inter = o.groupBy(*town).agg(
        F.sum("shared").alias("I"),
        F.countDistinct(F.when(F.col("hit"), F.col("a_m_id"))).alias("m_hits"),
        F.countDistinct(F.when(F.col("hit"), F.col("b_c_id"))).alias("c_hits"))
    m = truth.groupBy(*town).agg(F.count(F.lit(1)).alias("n_manual"), F.sum("area").alias("m_area"))
    c = calc.groupBy(*town).agg(F.count(F.lit(1)).alias("n_calculated"), F.sum("area").alias("c_area"))
    s = m.join(c, town, "left").join(inter, town, "left").fillna(0, ["n_calculated", "I", "m_hits", "c_hits"])
    none = F.col("n_calculated") == 0
    return s.select(
        *town, "n_manual", F.col("n_calculated").cast("long").alias("n_calculated"),
        F.when(none, -1.0).otherwise(F.round(100.0 * F.col("m_hits") / F.col("n_manual"), 3)).alias("hit_rate_manual"),
        F.when(none, -1.0).otherwise(F.round(100.0 * F.col("c_hits") / F.col("n_calculated"), 3)).alias("hit_rate_calculated"),
        F.when(none, -1.0).otherwise(F.round(100.0 * F.col("I") / (F.col("c_area") + F.col("m_area") - F.col("I")), 3))
        .alias("intersection"))


def score_aois(spark: SparkSession, root: str) -> DataFrame:
    """Exported areas of each town scored against its hand-drawn ones."""
    ws = Workspace(spark, root)
    towns = town_files(ws)
    town = ["country", "state", "city"]
    truth = GD.truth_aois(ws).join(towns.select(*town), town).select(
        *town, F.col("feature_index").alias("m_id"), "area", "geom", *G.BBOX)
    calc = boundary_aois(ws).join(towns, "file_name").select(
        *town, F.col("aoi_id").alias("c_id"), "area", "geom", *G.BBOX)
    return score_against_truth(truth, calc, town)
