"""Jobs on GeoJSON files (boundaries, hand-drawn areas) and on the web
form's request log, and the selections of preclusters they drive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiez.functions import geometry as G
from kiez.functions import planar
from kiez.operators import spatial_join as sj
from kiez.plans import pois as P
from kiez.plans.workspace import Workspace
from kiez.sources import geojson as GJ

SEARCH_RADIUS = 2000.0
DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


# --------------------------------------------------------------- GeoJSON

def _measured(df: DataFrame) -> DataFrame:
    d = GJ.projected(df)
    return d.selectExpr(
        "*",
        "CASE WHEN geom_type IS NULL THEN 0 ELSE size(geom) END AS n_parts",
        "CASE WHEN geom_type IS NULL THEN 0 ELSE aggregate(geom, 0, (s, p) -> s + size(p)) END AS n_rings",
        f"CASE WHEN geom_type IS NULL THEN 0 ELSE size({G.vertices_sql('geom')}) END AS n_positions",
        f"CASE WHEN geom_type IS NULL THEN NULL ELSE {G.polygon_area_sql('geom')} END AS area")


def read_geojson(spark: SparkSession, root: str) -> DataFrame:
    """Every feature of the truth and boundary files, measured in map units."""
    ws = Workspace(spark, root)
    truth = GJ.features(ws.raw("manual_aoi_files")).withColumn("source", F.lit("truth"))
    bnd = GJ.features(ws.raw("boundary_files")).withColumn("source", F.lit("boundary"))
    m = _measured(truth.unionByName(bnd))
    return m.select("source", "file_name", F.col("feature_index").cast("int"), "geom_type",
                    F.col("n_parts").cast("int"), F.col("n_rings").cast("int"),
                    F.col("n_positions").cast("int"), "area")


def boundaries(ws: Workspace) -> DataFrame:
    """One row per boundary file: ``file_name, n_features, accepted, name,
    geom_type, geom`` (map units; NULL when not accepted)."""
    def build():
        f = GJ.projected(GJ.features(ws.raw("boundary_files")))
        files = ws.raw("boundary_files").select("file_name")
        one = f.where("n_features = 1").select(
            "file_name", F.col("properties")["name"].alias("name"), "geom_type", "geom")
        # Merged: each file may hold a whole country's border.
        counts = (files.join(f.select("file_name", "n_features").distinct().hint("merge"), "file_name", "left")
                  .select("file_name", F.coalesce("n_features", F.lit(0)).alias("n_features")))
        return (counts.join(one.hint("merge"), "file_name", "left")
                .select("file_name", F.col("n_features").cast("int"),
                        (F.col("n_features") == 1).alias("accepted"), "name", "geom_type", "geom")
                .select("*", *G.bbox_columns("geom")))
    return ws.stored("boundaries", build)


def read_boundary(spark: SparkSession, root: str) -> DataFrame:
    """Each boundary file as exactly one geometry; files with another number
    of features are rejected and reported."""
    ws = Workspace(spark, root)
    b = boundaries(ws)
    b.where("NOT accepted").select("file_name", "n_features").write.mode("overwrite") \
        .parquet(ws.path("rejected_boundaries"))
    return b.selectExpr("file_name", "n_features", "accepted", "name", "geom_type",
                        f"CASE WHEN accepted THEN {G.polygon_area_sql('geom')} END AS area")


def truth_aois(ws: Workspace) -> DataFrame:
    """Hand-drawn areas per town: ``country, state, city, feature_index,
    geom`` (map units), area, centroid and box."""
    def build():
        f = GJ.features(ws.raw("manual_aoi_files")).where("geom_type IS NOT NULL")
        f = GJ.projected(f)
        name = F.regexp_replace(F.col("file_name"), r"\.geojson$", "")
        f = f.select(F.split(name, "_", 3).alias("parts"), "feature_index", "geom")
        f = f.select(F.col("parts")[0].alias("country"), F.col("parts")[1].alias("state"),
                     F.col("parts")[2].alias("city"), F.col("feature_index").cast("int"), "geom")
        f = f.select("*", G.polygon_area("geom").alias("area"), *G.bbox_columns("geom"))
        return G.with_centroid(f)
    return ws.stored("truth_aois", build)


def read_truth_aois(spark: SparkSession, root: str) -> DataFrame:
    """Hand-drawn areas of interest with country, state and city from the file name."""
    t = truth_aois(Workspace(spark, root))
    return t.select("country", "state", "city", "feature_index", "area", "cx", "cy",
                    G.wkt(G.polygon_type_sql("geom"), "geom").alias("wkt"))


def total_area(spark: SparkSession, root: str) -> DataFrame:
    """Sum of hand-drawn area per town; overlaps and repeats count each time."""
    t = truth_aois(Workspace(spark, root))
    return t.groupBy("country", "state", "city").agg(F.count(F.lit(1)).alias("n_features"),
                                                      F.sum("area").alias("total_area"))


def _mended(shape):
    """The shape on a 0.0001 grid without repeated vertices, rebuilt if that isn't valid."""
    snapped = []
    for part in shape:
        rings = [q for q in (planar.snap_ring(r, 1e-4) for r in part) if len(q) >= 2]
        if rings:
            snapped.append(rings)
    return snapped if snapped and planar.is_valid(snapped) else planar.make_valid(snapped)


def _repair_batch(batch):
    shapes = G.shapes_from_arrow(batch.column(batch.schema.get_field_index("geom")))
    fixed = [_mended(s) for s in shapes]
    return {"valid_before": [bool(s) and planar.is_valid(s) for s in shapes], "n_parts_after": [len(f) for f in fixed],
            "area_after": [planar.polygon_area(f) for f in fixed], "mended": G.shapes_to_arrow(fixed)}


def mended_truth(ws: Workspace) -> DataFrame:
    """Hand-drawn areas with their ``mended`` shape and what mending changed."""
    t = truth_aois(ws).select("country", "state", "city", "feature_index", "geom")
    return G.map_batches(t, _repair_batch, [T.StructField("valid_before", T.BooleanType()), T.StructField("n_parts_after", T.IntegerType()),
                                            T.StructField("area_after", T.DoubleType()), T.StructField("mended", G.GEOM)],
                         keep=["country", "state", "city", "feature_index"])


def repair_layer(spark: SparkSession, root: str) -> DataFrame:
    """Hand-drawn polygons snapped to a 0.0001 grid, repeats dropped and
    invalid ones rebuilt as valid polygons keeping every enclosed region."""
    return mended_truth(Workspace(spark, root)).drop("mended")


def write_geojson(spark: SparkSession, root: str) -> DataFrame:
    """Write the preclusters as GeoJSON in degrees and read them back."""
    ws = Workspace(spark, root)
    pre = ws.preclusters()
    out = ws.path("preclusters_geojson")
    GJ.write_feature_collection(pre, out, "geom_type", "geom", ["precluster_id"])
    back = GJ.features(GJ.read_feature_files(spark, out))
    v = back.select(F.col("properties")["precluster_id"].cast("long").alias("precluster_id"), "geom_type",
                    G.n_positions("lonlat").cast("int").alias("n_positions"),
                    *[c.alias(n) for c, n in zip(G.bbox_columns("lonlat"), ["lon_min", "lat_min", "lon_max", "lat_max"])])
    return v


# -------------------------------------------------------------- requests

def requests(ws: Workspace) -> DataFrame:
    """Validated submissions, one row per request id (log repeats collapse)."""
    def build():
        r = ws.raw("aoi_requests").dropDuplicates(["request_id"])
        text = F.when(F.length(F.trim(F.coalesce("custom_location", F.lit("")))) > 0,
                      F.col("custom_location")).otherwise(F.col("location"))
        r = r.withColumn("text", text).withColumn("parts", F.split(F.col("text"), ","))
        p0 = F.trim(F.col("parts")[0])
        p1 = F.trim(F.try_element_at(F.col("parts"), F.lit(2)))
        ok = (F.size("parts") == 2) & p0.rlike(DECIMAL) & F.coalesce(p1.rlike(DECIMAL), F.lit(False))
        lat = F.when(ok, p0.cast("double"))
        lon = F.when(ok, p1.cast("double"))
        valid = ok & (lat >= -90) & (lat <= 90) & (lon >= -180) & (lon <= 180)
        r = r.select("request_id", "text", F.coalesce(valid, F.lit(False)).alias("valid"),
                     F.when(valid, lat).alias("lat"), F.when(valid, lon).alias("lon"),
                     F.coalesce(F.lower(F.trim("hull_algorithm")), F.lit("concave")).alias("hull"),
                     F.col("extend_network_centrality").alias("centrality"), "explain", "submitted_at")
        return r.selectExpr("*", f"{G.lon_to_x_sql('lon')} AS x", f"{G.lat_to_y_sql('lat')} AS y")
    return ws.stored("requests", build)


def parse_request_locations(spark: SparkSession, root: str) -> DataFrame:
    """Valid flag, point and normalised choices of every submission;
    invalid ones are quarantined with their text."""
    ws = Workspace(spark, root)
    r = requests(ws)
    r.where("NOT valid").select("request_id", "text").write.mode("overwrite").parquet(ws.path("invalid_requests"))
    return r.select("request_id", "valid", "lat", "lon", "x", "y", "hull", "centrality", "explain", "submitted_at")


def request_preclusters(ws: Workspace, radius: float = SEARCH_RADIUS) -> DataFrame:
    """``request_id, precluster_id, within``: preclusters whose hull meets
    the disc around a valid request; ``within`` when the whole hull is in it."""
    def build():
        pts = requests(ws).where("valid").selectExpr(
            "request_id", "x", "y", "x AS xmin", "y AS ymin", "x AS xmax", "y AS ymax",
            "array(array(array(array(x, y)))) AS geom", "false AS is_area")
        pre = ws.preclusters().select("precluster_id", "geom", *G.BBOX, F.lit(True).alias("is_area"))
        cand = sj.grid_pairs(sj.prefixed(pts, "a_"), sj.prefixed(pre, "b_"), 1024.0, distance=radius)
        keep = ["a_request_id", "b_precluster_id", "a_x", "a_y", "b_geom"]
        d = sj.with_distance(cand.select(*keep, "a_geom", "a_is_area", "b_is_area"), keep=keep)
        far = f"array_max(transform({G.vertices_sql('b_geom')}, v -> hypot(v[0] - a_x, v[1] - a_y)))"
        return d.where(F.col("distance") <= radius).selectExpr(
            "a_request_id AS request_id", "b_precluster_id AS precluster_id", f"{far} <= {radius} AS within")
    return ws.stored("request_preclusters", build)


def filter_by_radius(spark: SparkSession, root: str) -> DataFrame:
    """Preclusters meeting, or lying within, the 2000-unit disc of each request."""
    return request_preclusters(Workspace(spark, root))


def has_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Whether any POI lies in a precluster chosen by each request."""
    ws = Workspace(spark, root)
    chosen = request_preclusters(ws)
    per_hull = ws.members_within().groupBy("precluster_id").agg(F.count(F.lit(1)).alias("n"))
    agg = (chosen.join(per_hull, "precluster_id", "left").groupBy("request_id")
           .agg(F.count(F.lit(1)).alias("n_preclusters"), F.sum(F.coalesce("n", F.lit(0))).alias("n_pois")))
    r = requests(ws).select("request_id")
    return (r.join(agg, "request_id", "left")
            .select("request_id", F.coalesce("n_preclusters", F.lit(0)).cast("long").alias("n_preclusters"),
                    F.coalesce("n_pois", F.lit(0)).cast("long").alias("n_pois"))
            .withColumn("has_candidates", F.col("n_pois") > 0))


# ----------------------------------------------------- boundary selections

def boundary_preclusters(ws: Workspace) -> DataFrame:
    """``file_name, precluster_id, inside`` for accepted boundaries whose
    geometry shares a point with a precluster hull."""
    def build():
        b = boundaries(ws).where("accepted").select("file_name", "geom", *G.BBOX, F.lit(True).alias("is_area"))
        pre = ws.preclusters().select("precluster_id", "geom", *G.BBOX, F.lit(True).alias("is_area"))
        cand = sj.shape_pairs(sj.prefixed(pre, "a_"), sj.prefixed(b, "b_"), ["a_precluster_id"], ["b_file_name"], 1024.0)
        keep = ["a_precluster_id", "b_file_name"]
        d = sj.with_distance(cand, keep=keep + ["a_geom", "b_geom", "a_is_area"])
        d = d.where("distance = 0")
        w = sj.with_within(d, keep=keep)
        return w.select(F.col("b_file_name").alias("file_name"), F.col("a_precluster_id").alias("precluster_id"),
                        F.col("a_within_b").alias("inside"))
    return ws.stored("boundary_preclusters", build)


def filter_by_boundary(spark: SparkSession, root: str) -> DataFrame:
    """Whole preclusters whose hull meets each accepted boundary."""
    return boundary_preclusters(Workspace(spark, root))


def regions(ws: Workspace) -> DataFrame:
    """Administrative level-8 region polygons of the extract."""
    return ws.layer("polygon").where("boundary = 'administrative' AND admin_level = '8'") \
        .select(F.col("osm_id").alias("region_id"), F.col("name").alias("region_name"), "geom", *G.BBOX)


def region_pois(ws: Workspace) -> DataFrame:
    """``region_id, region_name``, POI key and ``within`` for POIs sharing a
    point with a region."""
    def build():
        reg = regions(ws).withColumn("is_area", F.lit(True))
        pois = ws.pois().select(*P.POI_JOIN, "building_id", "geom", *G.BBOX, F.lit(True).alias("is_area"))
        cand = sj.shape_pairs(sj.prefixed(pois, "a_"), sj.prefixed(reg, "b_"), ["a_" + k for k in P.POI_JOIN], ["b_region_id"],
                              512.0)
        keep = ["b_region_id", "b_region_name"] + ["a_" + k for k in P.POI_JOIN] + ["a_building_id"]
        d = sj.with_distance(cand, keep=keep + ["a_geom", "b_geom", "a_is_area"]).where("distance = 0")
        w = sj.with_within(d, keep=keep)
        return w.select(F.col("b_region_id").alias("region_id"), F.col("b_region_name").alias("region_name"),
                        *[F.col("a_" + k).alias(k) for k in P.POI_JOIN], F.col("a_building_id").alias("building_id"),
                        F.col("a_within_b").alias("within"))
    return ws.stored("region_pois", build)


def filter_by_region(spark: SparkSession, root: str) -> DataFrame:
    """POIs assigned to the administrative regions they lie in or touch."""
    return region_pois(Workspace(spark, root)).select("region_id", "region_name", *P.POI_KEY, "within")


def filter_at_points(spark: SparkSession, root: str) -> DataFrame:
    """Preclusters whose hull contains a named place node, boundary included."""
    ws = Workspace(spark, root)
    places = ws.layer("point").where("place IS NOT NULL").selectExpr(
        "osm_id AS place_id", "name AS place_name", "geom[0][0][0][0] AS x", "geom[0][0][0][1] AS y",
        "xmin", "ymin", "xmax", "ymax")
    pre = ws.preclusters().select("precluster_id", "geom", *G.BBOX)
    cand = sj.grid_pairs(sj.prefixed(places, "a_"), sj.prefixed(pre, "b_"), 512.0)
    loc = sj.with_point_location(cand, "a_x", "a_y", "b_geom", keep=["a_place_id", "a_place_name", "b_precluster_id"])
    return loc.where("location >= 0").select(F.col("a_place_id").alias("place_id"),
                                             F.col("a_place_name").alias("place_name"),
                                             F.col("b_precluster_id").alias("precluster_id"))


def scan_layer(spark: SparkSession, root: str) -> DataFrame:
    """Stored POIs whose footprint box meets an accepted boundary's box.

    The overall box of the accepted boundaries (one aggregate row) becomes a
    literal filter that Spark pushes into the Parquet scan of the Z-ordered
    POI table, so files and row groups outside it are skipped; the grid join
    then pairs each POI box with each boundary box exactly."""
    ws = Workspace(spark, root)
    ws.pois()
    b = boundaries(ws).where("accepted").select("file_name", *G.BBOX)
    extent = b.agg(F.min("xmin"), F.min("ymin"), F.max("xmax"), F.max("ymax")).collect()[0]
    if extent[0] is None:
        return spark.createDataFrame([], "file_name string, source_kind string, source_id bigint, building_id bigint")
    stored = P.scan_layer(spark, ws.path("pois"), tuple(extent)).select(*P.POI_KEY, *G.BBOX)
    cand = sj.grid_pairs(sj.prefixed(stored, "a_"), sj.prefixed(b, "b_"), 1024.0)
    return cand.select(F.col("b_file_name").alias("file_name"), *[F.col("a_" + k).alias(k) for k in P.POI_KEY])


# Plain SQL statement of the request validation above (the raw log
# registered as a view under its own name), used to test the Spark job.
_DEC = "'[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'"
REQUEST_LOCATIONS_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM aoi_requests),
t AS (
  SELECT *, CASE WHEN length(trim(coalesce(custom_location, ''))) > 0 THEN custom_location ELSE location END AS text
  FROM r
),
s AS (SELECT *, string_split(text, ',') AS parts FROM t),
v AS (
  SELECT *, len(parts) = 2 AND regexp_full_match(trim(parts[1]), {_DEC})
            AND regexp_full_match(trim(parts[2]), {_DEC}) AS ok
  FROM s
),
w AS (
  SELECT *, CASE WHEN ok THEN CAST(trim(parts[1]) AS DOUBLE) END AS lat0,
            CASE WHEN ok THEN CAST(trim(parts[2]) AS DOUBLE) END AS lon0
  FROM v
),
f AS (
  SELECT *, coalesce(ok AND lat0 BETWEEN -90 AND 90 AND lon0 BETWEEN -180 AND 180, false) AS valid FROM w
)
SELECT request_id, valid,
       CASE WHEN valid THEN lat0 END AS lat, CASE WHEN valid THEN lon0 END AS lon,
       CASE WHEN valid THEN 6378137.0 * radians(lon0) END AS x,
       CASE WHEN valid THEN 6378137.0 * ln(tan(pi() / 4 + radians(lat0) / 2)) END AS y,
       coalesce(lower(trim(hull_algorithm)), 'concave') AS hull,
       extend_network_centrality AS centrality, explain, submitted_at
FROM f
"""
