"""Polygons of relations whose outline is drawn as several ways."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiez.functions import geometry as G
from kiez.functions import planar
from kiez.functions import tags as tg
from kiez.plans.workspace import Workspace
from kiez.sources.layers import node_positions

ROLES = ("outer", "inner")


def _paths(column) -> list[list[np.ndarray]]:
    return [[np.array(p, float) for p in paths or () if len(p) > 1] for paths in column.to_pylist()]


def _outline_batch(batch):
    outers, inners = (_paths(batch.column(batch.schema.get_field_index(role))) for role in ROLES)
    return {"geom": G.shapes_to_arrow([planar.enclosed(o, i) for o, i in zip(outers, inners, strict=True)])}


def outlines(nodes: DataFrame, ways: DataFrame, relations: DataFrame) -> DataFrame:
    """``osm_id, status, name, admin_level, geom`` of every multipolygon or boundary relation.

    Member ways may stand in any order and run either way; they join where they share an
    end node.  ``status`` is ``missing`` if a way or a node's position is unknown, ``open`` if the ways
    don't close, else ``ok``; only then there is a shape.  Repeated rows and members count once.
    """
    rels = tg.with_tag_columns(relations.dropDuplicates(["id"]), keys=["type", "name", "admin_level"])
    rels = rels.where("type IN ('multipolygon', 'boundary')")
    members = rels.selectExpr("id AS rel_id", "explode(arrays_zip(member_types, member_ids, member_roles)) AS m").selectExpr(
        "rel_id", "m.member_types AS kind", "m.member_ids AS way_id", "lower(m.member_roles) AS role")
    members = members.where(F.col("role").isin(*ROLES) & (F.col("kind") == "way")).select("rel_id", "role", "way_id").distinct()

    # Each way is put together once, however many relations share it.
    used = ways.dropDuplicates(["id"]).join(members.select(F.col("way_id").alias("id")), "id", "left_semi")
    refs = used.selectExpr("id AS way_id", "posexplode(nodes) AS (pos, ref)")
    places = node_positions(nodes.dropDuplicates(["id"])).withColumnRenamed("id", "ref")
    paths = refs.join(places, "ref", "left").groupBy("way_id").agg(
        F.array_sort(F.collect_list(F.struct("pos", "ref", "x", "y"))).alias("p"), F.max(F.col("x").isNull()).alias("broken"))
    paths = paths.selectExpr("way_id", "broken", "p[0].ref AS first", "element_at(p, -1).ref AS last", "transform(p, q -> array(q.x, q.y)) AS path")
    drawn = members.join(paths, "way_id", "left").withColumn("broken", F.coalesce("broken", F.lit(True)))

    ends = drawn.where("first != last").select("rel_id", "role", F.explode(F.array("first", "last")).alias("node"))
    loose = ends.groupBy("rel_id", "role", "node").count().where("count % 2 = 1").select("rel_id").distinct()
    sides = drawn.groupBy("rel_id").agg(
        F.max("broken").alias("broken"), *[F.collect_list(F.when(F.col("role") == r, F.col("path"))).alias(r) for r in ROLES])
    rows = (rels.selectExpr("id AS rel_id", "name", "admin_level").join(sides, "rel_id", "left")
            .join(loose.withColumn("loose", F.lit(True)), "rel_id", "left"))
    status = F.when(F.col("broken"), "missing").when(F.col("loose") | (F.coalesce(F.size("outer"), F.lit(0)) < 1), "open").otherwise("ok")
    rows = rows.select((-F.col("rel_id")).alias("osm_id"), status.alias("status"), "name", "admin_level", *ROLES)
    keep = ["osm_id", "status", "name", "admin_level"]
    closed = G.map_batches(rows.where("status = 'ok'"), _outline_batch, [T.StructField("geom", G.GEOM)], keep=keep)
    return closed.unionByName(rows.where("status != 'ok'").select(*keep, F.lit(None).cast(G.GEOM).alias("geom")))


def district_outlines(ws: Workspace) -> DataFrame:
    """The stored outlines of the district extract."""
    return ws.stored("outlines", lambda: outlines(*[ws.raw(f"district_{k}") for k in ("node", "way", "relation")]))


def assemble_outlines(spark: SparkSession, root: str) -> DataFrame:
    """Districts, counties and lakes of the district extract, whose outlines consist of open ways."""
    found = district_outlines(Workspace(spark, root))
    ok = F.col("status") == "ok"
    holes = F.expr("aggregate(geom, 0, (n, p) -> n + size(p) - 1)")
    return found.select("osm_id", "status", "name", "admin_level", F.when(ok, G.polygon_area("geom")).alias("area"),
                        F.when(ok, F.size("geom")).alias("n_parts"), F.when(ok, holes).alias("n_holes"),
                        F.when(ok, G.wkt(G.polygon_type_sql("geom"), "geom")).alias("wkt"))
