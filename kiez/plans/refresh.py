"""Keep stored areas of interest up to date as the map changes.

A state holds every table between the raw elements and the areas.  When element rows
arrive, each table is brought up to date from what changed in the one before: elements,
then shapes, points of interest, preclusters, cluster hulls, hulls without water, and
areas.  What no change reaches is taken over as it is.  To tell what a change reaches, a state also
knows which points are linked by steps of at most 100, since a precluster never leaves
such a group, and which hulls touch each other, since an area never leaves those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiez.functions import geometry as G
from kiez.functions import planar
from kiez.functions import tags as tg
from kiez.operators import spatial_join as sj
from kiez.operators.components import connected_components
from kiez.operators.dbscan import neighbour_pairs
from kiez.operators.groups import group_map
from kiez.operators.ranking import global_rank
from kiez.operators.unions import union_by_cell
from kiez.plans import aois as A
from kiez.plans import pois as P
from kiez.plans.workspace import _STORED, Workspace
from kiez.sources import osm
from kiez.sources.layers import build_layers

CUTOFF = "2026-12-01T00:00:00Z"
LINK = 100.0
SAME = 0.01  # differences in area up to this many square map units count as none
HULL = ["precluster_id", "cid"]
SOURCE = ["source_kind", "source_id"]


class State(Workspace):
    """The extract's tables as of the element rows before a time, or of all rows."""

    def __init__(self, spark: SparkSession, root: str, name: str, before: str | None = None):
        super().__init__(spark, root)
        self.before = before
        self.base = f"{self.base}/state-{name}"
        self._done = _STORED.setdefault(self.base, set())

    def raw(self, table: str) -> DataFrame:
        rows = super().raw(table)
        return rows.where(F.col("ts") < F.lit(self.before).cast("timestamp")) if self.before else rows

    def point_links(self) -> DataFrame:
        """Footprints within 100 of each other, which preclusters and groups of points both follow."""
        return self.stored("point_links", lambda: _point_links(self.pois()))

    def preclusters(self) -> DataFrame:
        return self.stored("preclusters", lambda: P.precluster_table(self.pois(), LINK, pairs=self.point_links()))


def _boxes(df: DataFrame, *columns: str) -> DataFrame:
    return df.select(*columns, *G.BBOX)


def _near(df: DataFrame, keys: list[str], boxes: DataFrame, distance: float = 0.0) -> DataFrame:
    """Distinct ``keys`` of the rows of ``df`` whose box lies within ``distance`` of any of ``boxes``."""
    pairs = sj.grid_pairs(sj.prefixed(_boxes(df, *keys), "a_"), sj.prefixed(_boxes(boxes), "b_"), 512.0, distance=distance)
    return pairs.select(*[F.col("a_" + k).alias(k) for k in keys]).distinct()


def _difference(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows that only one of the two tables holds."""
    return a.exceptAll(b).unionByName(b.exceptAll(a))


def _grouped(shapes: DataFrame, pairs: DataFrame) -> DataFrame:
    """``nid, grp``: groups of shapes linked by ``pairs``; ``grp`` is the smallest member."""
    found = connected_components(pairs.select(F.col("a_nid").alias("src"), F.col("b_nid").alias("dst"), "tile"), locality="tile")
    return shapes.select("nid").join(found.withColumnRenamed("vertex", "nid"), "nid", "left").select("nid", F.coalesce("component", "nid").alias("grp"))


def _point_links(pois: DataFrame) -> DataFrame:
    return neighbour_pairs(P.shapes_of(pois), LINK)


def _point_groups(pois: DataFrame, links: DataFrame) -> DataFrame:
    return _grouped(pois.select(F.col("shape_id").alias("nid")).distinct(), links).withColumnRenamed("nid", "shape_id")


def _parts(free: DataFrame) -> DataFrame:
    """One row per polygon of the hulls without water, with its own key ``nid``."""
    parts = free.selectExpr(*HULL, "posexplode(geom) AS (k, part)").selectExpr(*HULL, "k", "array(part) AS geom")
    return parts.select("*", F.struct(*HULL, "k").alias("nid"), *G.bbox_columns("geom"))


def _part_groups(parts: DataFrame) -> DataFrame:
    """``nid, grp``: groups of parts that touch each other."""
    return _grouped(parts, neighbour_pairs(parts.withColumn("is_area", F.lit(True)), 0.0))


def _areas(parts: DataFrame, groups: DataFrame) -> DataFrame:
    """Areas of interest of each group of touching parts."""
    united = union_by_cell(parts.join(groups, "nid"), ["grp"])
    return A.simplified(united.select("grp", "geom"), ["grp"])


def first_state(ws: State) -> State:
    """Store all tables of a state from scratch."""
    ws.hulls()
    free = A.water_free_hulls(ws)
    ws.stored("point_groups", lambda: _point_groups(ws.pois(), ws.point_links()))
    groups = ws.stored("part_groups", lambda: _part_groups(_parts(free)))
    ws.stored("areas", lambda: _areas(_parts(free), groups))
    return ws


# ------------------------------------------------------------------ updates

def _update_layers(new: State, old: State) -> DataFrame:
    """Shapes that differ; the new state's elements and layers are stored on the way."""
    cur = {kind: new.stored(f"current_{kind}", lambda kind=kind: osm.current_versions(
        old.current(kind).unionByName(new.raw(osm.TABLES[kind]).where(F.col("ts") >= F.lit(old.before).cast("timestamp")))))
        for kind in osm.KINDS}
    changed = {kind: cur[kind].join(old.current(kind).select("id", "version"), ["id", "version"], "left_anti").select("id") for kind in osm.KINDS}

    def affected():
        ways = cur["way"].select("id", F.explode("nodes").alias("ref")).join(changed["node"].withColumnRenamed("id", "ref"), "ref", "left_semi")
        ways = changed["way"].unionByName(ways.select("id")).distinct()
        members = cur["relation"].select("id", F.explode("member_ids").alias("ref"))
        rels = members.join(ways.withColumnRenamed("id", "ref"), "ref", "left_semi").select("id").unionByName(changed["relation"]).distinct()
        return (changed["node"].select(F.lit(True).alias("is_point"), F.col("id").alias("osm_id"))
                .unionByName(ways.select(F.lit(False).alias("is_point"), F.col("id").alias("osm_id")))
                .unionByName(rels.select(F.lit(False).alias("is_point"), (-F.col("id")).alias("osm_id"))))
    keys = new.stored("affected", affected)

    def rebuilt():
        rels = cur["relation"].join(keys.where("osm_id < 0 AND NOT is_point").select((-F.col("osm_id")).alias("id")), "id", "left_semi")
        ways = keys.where("osm_id >= 0 AND NOT is_point").select(F.col("osm_id").alias("id")).unionByName(
            rels.select(F.explode("member_ids").alias("id"))).distinct()
        ways = cur["way"].join(ways, "id", "left_semi")
        nodes = ways.select(F.explode("nodes").alias("id")).unionByName(changed["node"]).distinct()
        return with_kind(build_layers({"node": cur["node"].join(nodes, "id", "left_semi"), "way": ways, "relation": rels})).join(
            keys, ["is_point", "osm_id"], "left_semi").select(old.layers().columns)

    with_kind = lambda layers: layers.withColumn("is_point", F.col("layer") == "point")
    after = new.stored("rebuilt_layers", rebuilt)
    before = with_kind(old.layers()).join(keys, ["is_point", "osm_id"], "left_semi").select(after.columns)
    new.stored("layers", lambda: with_kind(old.layers()).join(keys, ["is_point", "osm_id"], "left_anti").select(after.columns).unionByName(after))
    return new.stored("moved_shapes", lambda: _difference(before, after))


def _update_pois(new: State, old: State, moved: DataFrame) -> DataFrame:
    """Boxes of the points of interest that came, went or changed."""
    buildings = moved.where("layer = 'polygon' AND building IS NOT NULL")

    def touched():
        points = old.layer("point").unionByName(new.layer("point")).where(tg.in_profile())
        inside = _near(points, ["osm_id"], buildings)
        ids = moved.where("layer = 'point'").select("osm_id").unionByName(inside).distinct()
        return ids.select(F.lit("node").alias("source_kind"), F.col("osm_id").alias("source_id")).unionByName(
            moved.where("layer = 'polygon'").select(F.lit("polygon").alias("source_kind"), F.col("osm_id").alias("source_id")).distinct())
    keys = new.stored("touched_pois", touched)

    def rebuilt():
        points = new.layer("point").join(keys.where("source_kind = 'node'").select(F.col("source_id").alias("osm_id")), "osm_id", "left_semi")
        polygons = new.layer("polygon")
        around = _near(polygons.where("building IS NOT NULL"), ["osm_id"], points).unionByName(
            keys.where("source_kind = 'polygon'").select(F.col("source_id").alias("osm_id"))).distinct()
        found = P.poi_table(points.unionByName(polygons.join(around, "osm_id", "left_semi").select(points.columns)))
        return found.join(keys, SOURCE, "left_semi").select(old.pois().columns)
    after = new.stored("rebuilt_pois", rebuilt)
    before = old.pois().join(keys, SOURCE, "left_semi").select(after.columns)
    new.stored("pois", lambda: old.pois().join(keys, SOURCE, "left_anti").select(after.columns).unionByName(after), writer=P.store_layer)
    return new.stored("moved_pois", lambda: _difference(before, after))


def _update_preclusters(new: State, old: State, moved: DataFrame) -> DataFrame:
    """``precluster_id`` of all whose points changed, old and new ones."""
    groups = old.stored("point_groups", lambda: _point_groups(old.pois(), old.point_links()))
    grouped = old.pois().join(groups, "shape_id")
    reached = new.stored("reached_points", lambda: _near(grouped, ["grp"], moved, LINK))
    gone = new.stored("gone_preclusters", lambda: old.preclusters().select("precluster_id").join(
        grouped.join(reached, "grp", "left_semi").select(F.col("source_id").alias("precluster_id")), "precluster_id", "left_semi"))
    kept = groups.join(reached, "grp", "left_anti")
    some = new.stored("regrouped_pois", lambda: new.pois().join(kept.select("shape_id"), "shape_id", "left_anti"))
    links = new.stored("found_links", lambda: _point_links(some))
    found = new.stored("found_preclusters", lambda: P.precluster_table(some, LINK, pairs=links))
    new.stored("point_groups", lambda: kept.unionByName(_point_groups(some, links)))
    new.stored("preclusters", lambda: old.preclusters().join(gone, "precluster_id", "left_anti").select(found.columns).unionByName(found))
    within = _near(new.preclusters(), ["precluster_id"], moved)
    return new.stored("redone_preclusters", lambda: gone.unionByName(found.select("precluster_id")).unionByName(within).distinct())


def _update_hulls(new: State, old: State, redone: DataFrame, water: DataFrame) -> DataFrame:
    """``precluster_id, cid`` of hulls whose dry part may differ, old and new ones."""
    some = new.preclusters().join(redone, "precluster_id", "left_semi")
    found = new.stored("found_hulls", lambda: P.cluster_hulls(P.adaptive_clusters(new.pois(), some), new.pois()))
    kept = old.hulls().join(redone, "precluster_id", "left_anti").select(found.columns)
    new.stored("hulls", lambda: kept.unionByName(found))
    keys = new.stored("redone_hulls", lambda: old.hulls().join(redone, "precluster_id", "left_semi").select(HULL)
                      .unionByName(found.select(HULL)).unionByName(_near(kept, HULL, water)).distinct())
    found = A.water_free_hulls(new, new.hulls().join(keys, HULL, "left_semi"), "found_water_free_hulls")
    new.stored("water_free_hulls", lambda: A.water_free_hulls(old).join(keys, HULL, "left_anti").select(found.columns).unionByName(found))
    return keys


def _update_areas(new: State, old: State, redone: DataFrame) -> None:
    before, after = _parts(A.water_free_hulls(old)), _parts(A.water_free_hulls(new))
    old_groups = old.stored("part_groups", lambda: _part_groups(before))
    moved = new.stored("moved_parts", lambda: before.join(redone, HULL, "left_semi").unionByName(after.join(redone, HULL, "left_semi")))
    reached = new.stored("reached_parts", lambda: _near(before.join(old_groups, "nid"), ["grp"], moved))
    kept = old_groups.join(reached, "grp", "left_anti")
    some = after.join(kept.select("nid"), "nid", "left_anti")
    found = new.stored("found_groups", lambda: _part_groups(some))
    new.stored("part_groups", lambda: kept.unionByName(found))
    areas = new.stored("found_areas", lambda: _areas(some, found))
    new.stored("areas", lambda: old.stored("areas", lambda: _areas(before, old_groups)).join(reached, "grp", "left_anti").select(areas.columns).unionByName(areas))


def next_state(new: State, old: State) -> State:
    """Store all tables of ``new`` from those of ``old`` and the element rows that came since."""
    moved = _update_layers(new, old)
    places = _update_pois(new, old, moved)
    redone = _update_preclusters(new, old, places)
    wet = moved.where("layer = 'polygon' AND (water IS NOT NULL OR waterway IS NOT NULL)")
    _update_areas(new, old, _update_hulls(new, old, redone, wet))
    return new


# --------------------------------------------------------------- comparison

def numbered_areas(ws: State) -> DataFrame:
    """``aoi_id, area, geom`` and box, numbered by centroid."""
    return ws.stored("numbered_areas", lambda: global_rank(ws.stored("areas", None), ["cx", "cy"], "aoi_id")
                     .select("aoi_id", "area", "geom", *G.BBOX))


def _covered(key, table):
    """How much of an area the others cover together."""
    own, *_ = G.shapes_from_arrow(table.column("a_geom").slice(0, 1))
    others = planar.union(G.shapes_from_arrow(table.column("b_geom")))
    return [{"covered": planar.polygon_area(planar.intersection(own, others))}]


def compare_areas(old: DataFrame, new: DataFrame) -> DataFrame:
    """``status, aoi_id, area, shared`` of each new area and of old ones that overlap none."""
    pairs = A.overlap_areas(new, old, ["aoi_id", "area"], ["aoi_id", "area"]).where(F.col("shared") > SAME)
    pairs = pairs.select("a_aoi_id", "b_aoi_id", (F.col("a_area") + F.col("b_area") - 2 * F.col("shared") <= SAME).alias("same"), "shared")
    partners = pairs.groupBy(F.col("a_aoi_id").alias("aoi_id")).agg(F.max("same").alias("same"), F.count(F.lit(1)).alias("n"), F.sum("shared").alias("one"))
    # Old areas may overlap each other a little, so several are united before they are measured.
    several = pairs.join(partners.where("n > 1").select(F.col("aoi_id").alias("a_aoi_id")), "a_aoi_id", "left_semi")
    several = several.join(new.select(F.col("aoi_id").alias("a_aoi_id"), F.col("geom").alias("a_geom")), "a_aoi_id").join(
        old.select(F.col("aoi_id").alias("b_aoi_id"), F.col("geom").alias("b_geom")), "b_aoi_id")
    covered = group_map(several.select(F.col("a_aoi_id").alias("aoi_id"), "a_geom", "b_geom"), ["aoi_id"], _covered,
                        [T.StructField("covered", T.DoubleType())])
    status = F.when(F.col("same").isNull(), "new").when(F.col("same"), "kept").otherwise("changed")
    present = new.join(partners, "aoi_id", "left").join(covered, "aoi_id", "left").select(
        status.alias("status"), "aoi_id", "area", F.coalesce("covered", "one", F.lit(0.0)).alias("shared"))
    gone = old.join(pairs.select(F.col("b_aoi_id").alias("aoi_id")), "aoi_id", "left_anti")
    return present.unionByName(gone.select(F.lit("gone").alias("status"), "aoi_id", "area", F.lit(0.0).alias("shared")))


def refresh_aois(spark: SparkSession, root: str, cutoff: str = CUTOFF) -> DataFrame:
    """Store the areas as of ``cutoff``, bring them up to date with all later rows, and tell what became of each."""
    old = first_state(State(spark, root, "old", cutoff))
    new = next_state(State(spark, root, "new"), old)
    return compare_areas(numbered_areas(old), numbered_areas(new))
