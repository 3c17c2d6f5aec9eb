"""Jobs on the raw extract and its point, line and polygon layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiez.functions import geometry as G
from kiez.functions import planar
from kiez.functions import tags as tg
from kiez.plans import pois as P
from kiez.plans.workspace import Workspace
from kiez.session import cut_lineage
from kiez.sources import layers as LY
from kiez.sources import osm


def load_osm_extract(spark: SparkSession, root: str) -> DataFrame:
    """Current element tables, history and quarantine, with each element's status."""
    ws = Workspace(spark, root)
    return osm.load_osm_extract(spark, root, ws.path("extract"))


def merge_osm_versions(spark: SparkSession, root: str) -> DataFrame:
    """Current table of pre-2020 rows, upserted with every later row."""
    ws = Workspace(spark, root)
    return osm.merge_osm_versions(spark, root, ws.path("merge"))


def prune_tags(spark: SparkSession, root: str) -> DataFrame:
    """Current elements with only the tag keys later stages read."""
    return osm.pruned_elements(Workspace(spark, root).currents())


def prefilter_osm(spark: SparkSession, root: str) -> DataFrame:
    """Elements kept by the prefilter, with the reason they are kept."""
    ws = Workspace(spark, root)
    cur = ws.currents()
    kept = cut_lineage(osm.prefilter_elements(cur))
    out = ws.path("prefiltered")
    for kind in osm.KINDS:
        cur[kind].join(kept.where(F.col("kind") == kind).select("id"), "id", "left_semi") \
            .write.mode("overwrite").parquet(f"{out}/{osm.TABLES[kind]}")
    return kept


def build_osm_layers(spark: SparkSession, root: str) -> DataFrame:
    """Point, line and polygon layers in map units, as WKT."""
    return LY.layer_rows(Workspace(spark, root).layers())


def reproject(spark: SparkSession, root: str) -> DataFrame:
    """Every current node position to map units and back to degrees."""
    nodes = Workspace(spark, root).current("node").where("lat IS NOT NULL AND lon IS NOT NULL")
    xy = nodes.selectExpr("id AS node_id", f"{G.lon_to_x_sql('lon / 1e7')} AS x",
                          f"{G.lat_to_y_sql('lat / 1e7')} AS y")
    return xy.selectExpr("node_id", "x", "y", f"{G.y_to_lat_sql('y')} AS lat_back",
                         f"{G.x_to_lon_sql('x')} AS lon_back")


def filter_by_tags(spark: SparkSession, root: str) -> DataFrame:
    """Points with a profile key: on their key's own list, and on the pooled list."""
    pts = Workspace(spark, root).layer("point").where(
        "amenity IS NOT NULL OR shop IS NOT NULL OR leisure IS NOT NULL OR landuse IS NOT NULL")
    return pts.select("osm_id", tg.in_profile().alias("in_profile"), tg.in_pooled_profile().alias("in_pooled"))


def exclude_private(spark: SparkSession, root: str) -> DataFrame:
    """Points and polygons whose access is not exactly 'private'."""
    lay = Workspace(spark, root).layers().where("layer IN ('point', 'polygon')")
    return lay.where(tg.not_private()).select("layer", "osm_id", "access")


def select_buildings(spark: SparkSession, root: str) -> DataFrame:
    """Building polygons under two rules: ``production`` (any building value,
    access not 'private') and ``notebook`` (building exactly 'yes', access
    ignored), the stricter rule used for snapping in exploratory runs."""
    b = Workspace(spark, root).layer("polygon").where("building IS NOT NULL")
    return b.select("osm_id", "building", tg.not_private().alias("production"),
                    (F.col("building") == "yes").alias("notebook"), "area")


def water_polygons(ws: Workspace) -> DataFrame:
    """Polygons with a water or waterway tag and no tunnel (or tunnel 'no')."""
    return ws.layer("polygon").where(
        "(water IS NOT NULL OR waterway IS NOT NULL) AND (tunnel IS NULL OR tunnel = 'no')")


def select_water(spark: SparkSession, root: str) -> DataFrame:
    """The water removed from areas of interest."""
    return water_polygons(Workspace(spark, root)).select("osm_id", "water", "waterway", "tunnel", "area")


def join_points_in_polygons(spark: SparkSession, root: str) -> DataFrame:
    """Point and building pairs where the point is strictly inside."""
    ws = Workspace(spark, root)
    pts = ws.layer("point").selectExpr("osm_id AS node_id", "geom[0][0][0][0] AS x", "geom[0][0][0][1] AS y")
    blds = ws.layer("polygon").where("building IS NOT NULL")
    return P.points_in_polygons(pts, blds).select(F.col("node_id").alias("point_id"),
                                                  F.col("polygon_id").alias("building_id"))


def named_pois(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (polygon, name) from tagged polygons and from buildings that
    hold a tagged point (with the point's name)."""
    ws = Workspace(spark, root)
    tagged_polys = ws.layer("polygon").where(P.tg.in_profile()).select("osm_id", "name")
    pts = ws.layer("point").where(P.tg.in_profile()).selectExpr(
        "osm_id AS node_id", "geom[0][0][0][0] AS x", "geom[0][0][0][1] AS y", "name")
    blds = ws.layer("polygon").where("building IS NOT NULL")
    inside = P.points_in_polygons(pts, blds).join(pts.select("node_id", "name"), "node_id")
    return tagged_polys.unionByName(inside.select(F.col("polygon_id").alias("osm_id"), "name")).distinct()


# ------------------------------------------------------- per-shape measures

def _measure_batch(batch):
    shapes = G.shapes_from_arrow(batch.column(batch.schema.get_field_index("geom")))
    ix, iy = [], []
    for s in shapes:
        x, y = planar.interior_point(s)
        ix.append(x)
        iy.append(y)
    return {"ix": ix, "iy": iy}


def measure_layer(spark: SparkSession, root: str) -> DataFrame:
    """Area, area centroid and an interior point of every polygon."""
    polys = Workspace(spark, root).layer("polygon").select("osm_id", "geom", "area")
    polys = G.with_centroid(polys)
    out = G.map_batches(polys, _measure_batch, [T.StructField("ix", T.DoubleType()),
                                                T.StructField("iy", T.DoubleType())],
                        keep=["osm_id", "area", "cx", "cy"])
    return out


def _simplify_batch(batch):
    shapes = G.shapes_from_arrow(batch.column(batch.schema.get_field_index("geom")))
    nb, na, ln = [], [], []
    for s in shapes:
        path = s[0][0]
        simp = planar.douglas_peucker(path, 5.0)
        nb.append(len(path))
        na.append(len(simp))
        ln.append(planar.path_length(simp))
    return {"n_before": nb, "n_after": na, "length_after": ln}


def simplify_layer(spark: SparkSession, root: str) -> DataFrame:
    """Douglas-Peucker at tolerance 5 of every line."""
    lines = Workspace(spark, root).layer("line").select("osm_id", "geom")
    return G.map_batches(lines, _simplify_batch, [T.StructField("n_before", T.IntegerType()),
                                                  T.StructField("n_after", T.IntegerType()),
                                                  T.StructField("length_after", T.DoubleType())],
                         keep=["osm_id"])


def _valid_batch(batch):
    shapes = G.shapes_from_arrow(batch.column(batch.schema.get_field_index("geom")))
    return {"valid": [bool(s) and planar.is_valid(s) for s in shapes]}


def valid_polygons(polygons: DataFrame) -> DataFrame:
    """The rows whose ``geom`` is a valid polygon."""
    return G.map_batches(polygons, _valid_batch, [T.StructField("valid", T.BooleanType())]).where("valid").drop("valid")


def keep_valid(spark: SparkSession, root: str) -> DataFrame:
    """OGC validity of every polygon of the extract."""
    polys = Workspace(spark, root).layer("polygon").select("osm_id", "geom")
    return G.map_batches(polys, _valid_batch, [T.StructField("valid", T.BooleanType())], keep=["osm_id"])


def buffer_layer(spark: SparkSession, root: str) -> DataFrame:
    """Candidate points grown into the fallback diamond (d 10, one segment
    per quarter) and a 32-gon (d 10, eight per quarter), JVM side."""
    c = P.candidate_points(Workspace(spark, root).layers())
    d = c.select("node_id", "x", "y", P.diamond(F.col("x"), F.col("y")).alias("geom"))
    n32 = 32
    ring = (f"transform(sequence(0, {n32}), k -> array(x + 10D * cos(k * 2 * pi() / {n32}), "
            f"y + 10D * sin(k * 2 * pi() / {n32})))")
    d = d.selectExpr("node_id", "x", "y", "geom", f"array(array({ring})) AS round")
    return d.select("node_id", "x", "y", G.polygon_area("geom").alias("diamond_area"),
                    G.polygon_area("round").alias("round_area"),
                    G.wkt(G.polygon_type_sql("geom"), "geom").alias("diamond_wkt"))


# Plain SQL statements of some results above, over the raw tables registered
# as views under their own names (used to test the Spark jobs).

_CURRENT_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY version DESC) AS rn FROM {table}
) WHERE rn = 1
"""

REPROJECTED_NODES_SQL = f"""
WITH cur AS ({_CURRENT_SQL.format(table="osm_node")}),
xy AS (
  SELECT id AS node_id,
         6378137.0 * radians(lon / 1e7) AS x,
         6378137.0 * ln(tan(pi() / 4 + radians(lat / 1e7) / 2)) AS y
  FROM cur WHERE lat IS NOT NULL AND lon IS NOT NULL
)
SELECT node_id, x, y,
       degrees(2 * atan(exp(y / 6378137.0)) - pi() / 2) AS lat_back,
       degrees(x / 6378137.0) AS lon_back
FROM xy
"""

_KEPT = ", ".join(f"'{k}'" for k in tg.KEPT_KEYS)

PRUNED_TAGS_SQL = " UNION ALL ".join(
    f"""SELECT '{kind}' AS kind, id,
       flatten(list_transform(range(0, len(tags) // 2),
               lambda i: CASE WHEN tags[2 * i + 1] IN ({_KEPT}) THEN [tags[2 * i + 1], tags[2 * i + 2]]
                         ELSE []::VARCHAR[] END)) AS tags
FROM ({_CURRENT_SQL.format(table=table)})"""
    for kind, table in osm.TABLES.items())


def upsert_osm_changes_stream(spark: SparkSession, root: str) -> DataFrame:
    """Node rows read as a stream; the newest version per node id is kept
    in checkpointed state and merged into a stored table."""
    from kiez.streaming.node_upsert import upsert_node_stream

    ws = Workspace(spark, root)
    # Streams take a single file only as a match of a pattern; this one also matches a folder of part files.
    return upsert_node_stream(spark, root, "osm_node.parque[t]", ws.path("node_stream"))


ELEMENT_STATUS_SQL = f"""
WITH n AS ({_CURRENT_SQL.format(table="osm_node")}),
w AS ({_CURRENT_SQL.format(table="osm_way")}),
r AS ({_CURRENT_SQL.format(table="osm_relation")}),
way_missing AS (
  SELECT w.id, count(*) FILTER (WHERE n.id IS NULL OR n.lat IS NULL OR n.lon IS NULL) AS n_missing
  FROM (SELECT id, unnest(nodes) AS ref FROM w) w LEFT JOIN n ON n.id = w.ref
  GROUP BY w.id
),
members AS (
  SELECT id, unnest(member_types) AS mtype, unnest(member_ids) AS ref FROM r
),
rel_missing AS (
  SELECT m.id, count(*) FILTER (WHERE
      (m.mtype = 'node' AND n.id IS NULL) OR (m.mtype = 'way' AND w.id IS NULL)) AS n_missing
  FROM members m
  LEFT JOIN n ON m.mtype = 'node' AND n.id = m.ref
  LEFT JOIN w ON m.mtype = 'way' AND w.id = m.ref
  WHERE m.mtype IN ('node', 'way')
  GROUP BY m.id
)
SELECT 'node' AS kind, id, version, CAST(len(tags) // 2 AS INTEGER) AS n_tags,
       CASE WHEN lat IS NULL OR lon IS NULL THEN 'no_position' ELSE 'ok' END AS status
FROM n
UNION ALL
SELECT 'way', w.id, w.version, CAST(len(w.tags) // 2 AS INTEGER),
       CASE WHEN coalesce(m.n_missing, 0) > 0 THEN 'missing_node'
            WHEN len(w.nodes) < 2 THEN 'too_short' ELSE 'ok' END
FROM w LEFT JOIN way_missing m ON m.id = w.id
UNION ALL
SELECT 'relation', r.id, r.version, CAST(len(r.tags) // 2 AS INTEGER),
       CASE WHEN coalesce(m.n_missing, 0) > 0 THEN 'missing_member' ELSE 'ok' END
FROM r LEFT JOIN rel_missing m ON m.id = r.id
"""


def _tag_sql(key: str) -> str:
    """DuckDB: value after the first occurrence of ``key`` in key position."""
    return (f"tags[2 * list_filter(range(0, len(tags) // 2), lambda i: tags[2 * i + 1] = '{key}')[1] + 2]")


_PROFILE_SQL = " OR ".join(
    f"coalesce({k} IN ({', '.join(repr(v) for v in vals)}), false)" for k, vals in tg.DEFAULT_PROFILE.items())
_POOLED = ", ".join(repr(v) for v in sorted({v for vals in tg.DEFAULT_PROFILE.values() for v in vals}))
_POOLED_SQL = " OR ".join(f"coalesce({k} IN ({_POOLED}), false)" for k in tg.DEFAULT_PROFILE)

PROFILE_MARKS_SQL = f"""
WITH cur AS ({_CURRENT_SQL.format(table="osm_node")}),
p AS (
  SELECT id, {", ".join(f"{_tag_sql(k)} AS {k}" for k in tg.DEFAULT_PROFILE)}
  FROM cur WHERE lat IS NOT NULL AND lon IS NOT NULL AND len(tags) > 0
)
SELECT id AS osm_id, {_PROFILE_SQL} AS in_profile, {_POOLED_SQL} AS in_pooled
FROM p WHERE amenity IS NOT NULL OR shop IS NOT NULL OR leisure IS NOT NULL OR landuse IS NOT NULL
"""
