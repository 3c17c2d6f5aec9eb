"""Point, line and polygon layers from current OSM elements, in EPSG:3857.

This is what an OSM importer's point, line and polygon tables hold: tagged
nodes become points, tagged ways lines or (closed, with an area tag)
polygons, and multipolygon or boundary relations polygons with negative ids.
Way geometry is resolved with an explode of the node refs, an equi-join to
node positions and an ordered ``collect_list`` per way.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiez.functions import geometry as G
from kiez.functions import planar
from kiez.functions import tags as tg

AREA_KEYS = ["building", "landuse", "amenity", "shop", "leisure", "natural", "water"]


def node_positions(nodes: DataFrame) -> DataFrame:
    """``id, x, y`` of current nodes that have a position."""
    return nodes.where("lat IS NOT NULL AND lon IS NOT NULL").selectExpr(
        "id", f"{G.lon_to_x_sql('lon / 1e7')} AS x", f"{G.lat_to_y_sql('lat / 1e7')} AS y")


def way_paths(ways: DataFrame, positions: DataFrame) -> DataFrame:
    """``id, path`` with the positions of each way's nodes in order; nodes
    without a current position are skipped."""
    refs = ways.selectExpr("id AS way_id", "posexplode(nodes) AS (pos, ref)")
    joined = refs.join(positions.withColumnRenamed("id", "ref").hint("merge"), "ref")
    return (joined.groupBy("way_id")
            .agg(F.expr("array_sort(collect_list(struct(pos, x, y))) AS pts"))
            .selectExpr("way_id AS id", "transform(pts, p -> array(p.x, p.y)) AS path"))


CLOSED_SQL = ("CASE WHEN path[0][0] = element_at(path, -1)[0] AND path[0][1] = element_at(path, -1)[1] "
              "THEN path ELSE concat(path, array(path[0])) END")
CCW_SQL = f"CASE WHEN {G.ring_area_sql('ring')} < 0 THEN reverse(ring) ELSE ring END"


def _assemble_relations(batch):
    outers = batch.column(batch.schema.get_field_index("outers")).to_pylist()
    inners = batch.column(batch.schema.get_field_index("inners")).to_pylist()
    out = []
    for os_, is_ in zip(outers, inners):
        shells = [planar.orient_ring(planar.close_ring(np.asarray(r, float)), True)
                  for r in (os_ or []) if r and len(r) >= 4]
        parts = [[s] for s in shells]
        segs = [planar.segments_of([[s]]) for s in shells]
        for r in (is_ or []):
            if not r or len(r) < 4:
                continue
            h = planar.orient_ring(planar.close_ring(np.asarray(r, float)), False)
            for k, sg in enumerate(segs):
                if planar.locate_points(h[:, 0], h[:, 1], sg).min() >= 0:
                    parts[k].append(h)
                    break
        out.append(parts if parts else None)
    return {"geom": G.shapes_to_arrow(out)}


def build_layers(cur: dict[str, DataFrame]) -> DataFrame:
    """All three layers in one DataFrame.

    Columns: ``layer`` ('point', 'line', 'polygon'), ``osm_id``,
    ``geom_type``, ``geom``, the bounding box, ``area`` (polygons only) and
    one column per tag key in ``tags.LAYER_KEYS``.
    """
    nodes, ways, rels = cur["node"], cur["way"], cur["relation"]
    pos = node_positions(nodes)
    tag_cols = list(tg.LAYER_KEYS)

    points = tg.with_tag_columns(
        nodes.where("size(tags) > 0 AND lat IS NOT NULL AND lon IS NOT NULL").selectExpr(
            "'point' AS layer", "id AS osm_id", "'Point' AS geom_type",
            f"array(array(array(array({G.lon_to_x_sql('lon / 1e7')}, {G.lat_to_y_sql('lat / 1e7')})))) AS geom",
            "tags")).drop("tags")

    rel = tg.with_tag_columns(rels.select("id", "member_types", "member_ids", "member_roles", "tags")).drop("tags")
    rel = rel.where("type IN ('multipolygon', 'boundary')")
    members = (rel.selectExpr("id AS rel_id",
                              "posexplode(arrays_zip(member_types, member_ids, member_roles)) AS (mpos, m)")
               .selectExpr("rel_id", "mpos", "m.member_types AS mtype", "m.member_ids AS way_id",
                           "lower(m.member_roles) AS role")
               .where("mtype = 'way' AND role IN ('outer', 'inner')"))
    closed = "size(nodes) >= 4 AND nodes[0] = element_at(nodes, -1)"

    # every way that a layer needs (tagged, or a closed member of an area
    # relation) is resolved to positions once; both way branches and the
    # relation rings read the same persisted paths
    needed = (ways.where("size(tags) > 0").select("id")
              .unionByName(ways.where(closed).join(members.select(F.col("way_id").alias("id")), "id", "left_semi")
                           .select("id"))
              .distinct())
    paths = way_paths(ways.join(needed, "id", "left_semi").select("id", "nodes"), pos).persist().hint("merge")

    tagged_ways = tg.with_tag_columns(ways.where("size(tags) > 0").select("id", "nodes", "tags")).drop("tags")
    area_tag = " OR ".join([f"{k} IS NOT NULL" for k in AREA_KEYS] + ["coalesce(waterway = 'riverbank', false)"])
    w = tagged_ways.selectExpr("*", f"({closed}) AND ({area_tag}) AS is_area").join(paths, "id")
    way_polys = (w.where("is_area AND size(path) >= 4").selectExpr("id", f"{CLOSED_SQL} AS ring", *tag_cols)
                 .selectExpr("'polygon' AS layer", "id AS osm_id", "'Polygon' AS geom_type",
                             f"array(array({CCW_SQL})) AS geom", *tag_cols))
    lines = (w.where("NOT is_area AND size(path) >= 2")
             .selectExpr("'line' AS layer", "id AS osm_id", "'LineString' AS geom_type",
                         "array(array(path)) AS geom", *tag_cols))

    member_paths = paths.join(ways.where(closed).select("id"), "id", "left_semi").withColumnRenamed("id", "way_id")
    rings = (members.join(member_paths, "way_id")
             .groupBy("rel_id")
             .agg(F.expr("array_sort(collect_list(struct(mpos, role, path))) AS ms"))
             .selectExpr("rel_id", "transform(filter(ms, m -> m.role = 'outer'), m -> m.path) AS outers",
                         "transform(filter(ms, m -> m.role = 'inner'), m -> m.path) AS inners"))
    assembled = G.map_batches(rings, _assemble_relations, [T.StructField("geom", G.GEOM)], keep=["rel_id"])
    rel_polys = (assembled.where("geom IS NOT NULL")
                 .join(rel.withColumnRenamed("id", "rel_id"), "rel_id")
                 .selectExpr("'polygon' AS layer", "-rel_id AS osm_id", f"{G.polygon_type_sql('geom')} AS geom_type",
                             "geom", *tag_cols))

    allv = points.unionByName(lines).unionByName(way_polys).unionByName(rel_polys)
    allv = allv.select("*", *G.bbox_columns("geom"))
    return allv.selectExpr("*", f"CASE WHEN layer = 'polygon' THEN {G.polygon_area_sql('geom')} END AS area")


def layer_rows(layers: DataFrame) -> DataFrame:
    """``layer, osm_id, geom_type, area, wkt`` as the importer's tables list them."""
    return layers.select("layer", "osm_id", "geom_type", "area",
                         G.wkt("geom_type", "geom").alias("wkt"))
