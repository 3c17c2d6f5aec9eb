"""Jobs over POIs and their density clusterings.

Every function takes a Spark session and the folder holding the extract's
tables and returns a DataFrame; shared stages come from the session's
stored workspace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiez.functions import geometry as G
from kiez.operators.hulls import convex_hull_by
from kiez.operators.ranking import global_rank
from kiez.operators.components import connected_components
from kiez.plans import pois as P
from kiez.plans.workspace import Workspace


def setup_pois(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the POI table (Z-ordered for box-limited scans)."""
    return P.poi_rows(Workspace(spark, root).pois())


def setup_preclusters(spark: SparkSession, root: str) -> DataFrame:
    """Coarse DBSCAN(100, 3) clusters with hull, rounded area, member count
    and their locally adapted min_pts."""
    return P.precluster_rows(Workspace(spark, root).preclusters())


def dbscan(spark: SparkSession, root: str) -> DataFrame:
    """Fixed DBSCAN(35, 3) of POI footprints by shape-to-shape distance."""
    return Workspace(spark, root).fixed_clusters().select(*P.POI_KEY, "cid", "is_core")


def drop_noise(spark: SparkSession, root: str) -> DataFrame:
    """The clustered rows of the fixed DBSCAN."""
    return Workspace(spark, root).fixed_clusters().where("cid IS NOT NULL").select(*P.POI_KEY, "cid")


def adaptive_dbscan(spark: SparkSession, root: str) -> DataFrame:
    """DBSCAN(35) inside each precluster hull with that precluster's min_pts."""
    return Workspace(spark, root).adaptive().select("precluster_id", *P.POI_KEY, "cid", "is_core")


def count_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Cluster counts of the fixed and the adaptive clustering."""
    ws = Workspace(spark, root)
    fixed = ws.fixed_clusters().agg(
        F.countDistinct("cid").alias("n_fixed"),
        F.sum(F.when(F.col("cid").isNull(), 1).otherwise(0)).cast("long").alias("n_noise_fixed"))
    adaptive = ws.adaptive().where("cid IS NOT NULL").select("precluster_id", "cid").distinct() \
        .agg(F.count(F.lit(1)).alias("n_adaptive"))
    pre = ws.preclusters().agg(F.count(F.lit(1)).alias("n_preclusters"))
    one = [d.withColumn("_one", F.lit(1)) for d in (fixed, adaptive, pre)]
    return one[0].join(one[1], "_one").join(one[2], "_one").select(
        "n_fixed", "n_adaptive", "n_preclusters", F.coalesce("n_noise_fixed", F.lit(0)).alias("n_noise_fixed"))


def color_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Display colour from each cluster's rank among the fixed clusters.

    ``t = 2 * index / n``; ``b = int(max(0, 255 * (1 - t)))``,
    ``r = int(max(0, 255 * (t - 1)))``, ``g = 255 - b - r``; noise is '#red'.
    Distinct cluster ids are ranked with ``global_rank`` (no
    single-partition window) and joined back.
    """
    rows = Workspace(spark, root).fixed_clusters()
    ids = rows.where("cid IS NOT NULL").select("cid").distinct()
    n = ids.agg(F.count(F.lit(1)).alias("n")).withColumn("_one", F.lit(1))
    ranked = (global_rank(ids, ["cid"], "rank").withColumn("_one", F.lit(1))
              .join(F.broadcast(n), "_one").select("cid", (F.col("rank") - 1).alias("idx"), "n"))
    t = F.lit(2.0) * F.col("idx") / F.col("n")
    b = F.floor(F.greatest(F.lit(0.0), F.lit(255.0) * (1 - t))).cast("int")
    r = F.floor(F.greatest(F.lit(0.0), F.lit(255.0) * (t - 1))).cast("int")
    colours = ranked.select("cid", F.format_string("rgb(%d, %d, %d)", r, F.lit(255) - b - r, b).alias("color"))
    return (rows.join(colours, "cid", "left")
            .select(*P.POI_KEY, "cid", F.coalesce("color", F.lit("#red")).alias("color")))


def convex_hulls(spark: SparkSession, root: str) -> DataFrame:
    """Convex hull of each adaptive cluster with member count and area."""
    h = Workspace(spark, root).hulls()
    return h.select("precluster_id", "cid", "n_members", "area", "n_vertices",
                    G.wkt("geom_type", "geom").alias("wkt"))


def largest_hulls(spark: SparkSession, root: str) -> DataFrame:
    """The largest hull of each precluster; ties go to the smaller cid."""
    h = Workspace(spark, root).hulls()
    best = h.groupBy("precluster_id").agg(F.min_by(F.struct("cid", "area"),
                                                   F.struct((-F.col("area")).alias("na"), F.col("cid"))).alias("b"))
    return best.select("precluster_id", F.col("b.cid").alias("cid"), F.col("b.area").alias("area"))


def members_and_hulls(spark: SparkSession, root: str) -> DataFrame:
    """Members, noise and hulls in one display table; nothing deduplicated."""
    ws = Workspace(spark, root)
    pois = ws.pois().select(*P.POI_JOIN, "area")
    rows = (ws.adaptive().join(pois, P.POI_JOIN)
            .select(F.when(F.col("cid").isNull(), "noise").otherwise("member").alias("kind"),
                    "precluster_id", "cid", *P.POI_KEY, "area"))
    hulls = ws.hulls().select(F.lit("hull").alias("kind"), "precluster_id", "cid",
                              F.lit(None).cast("string").alias("source_kind"),
                              F.lit(None).cast("long").alias("source_id"),
                              F.lit(None).cast("long").alias("building_id"), "area")
    return rows.unionByName(hulls)


def join_within(spark: SparkSession, root: str) -> DataFrame:
    """POIs wholly inside each precluster hull, once per hull."""
    return Workspace(spark, root).members_within().select("precluster_id", *P.POI_KEY)


def cluster_within(spark: SparkSession, root: str, distance: float = 100.0) -> DataFrame:
    """Single-linkage groups of POIs at most ``distance`` apart, no noise."""
    ws = Workspace(spark, root)
    pois = ws.pois()
    groups = ws.stored(f"linkage_{int(distance)}", lambda: _linkage(pois, distance))
    g = pois.select(*P.POI_JOIN, "geom").join(groups, "shape_id")
    counts = g.groupBy("group_id").agg(F.count(F.lit(1)).alias("n_members"))
    hull = convex_hull_by(g.select("group_id", "geom"), ["group_id"])
    return counts.join(hull, "group_id").select("group_id", "n_members", F.col("area").alias("hull_area"))


def _linkage(pois: DataFrame, distance: float) -> DataFrame:
    """``shape_id, group_id``: connected components of the within-distance
    graph of footprints, labelled by the smallest source_id."""
    from kiez.operators.dbscan import neighbour_pairs

    shapes = P.shapes_of(pois)
    pairs = neighbour_pairs(shapes, distance)
    comp = connected_components(pairs.select(F.col("a_nid").alias("src"), F.col("b_nid").alias("dst"), "tile"),
                                locality="tile")
    labelled = (shapes.select(F.col("nid").alias("shape_id"), "label")
                .join(comp.withColumnRenamed("vertex", "shape_id"), "shape_id", "left")
                .withColumn("component", F.coalesce("component", "shape_id")))
    gid = labelled.groupBy("component").agg(F.min("label").alias("group_id"))
    return labelled.join(gid, "component").select("shape_id", "group_id")
