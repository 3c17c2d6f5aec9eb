"""How busy each area of interest is, from location tracks.

One device may send a large share of all fixes.  Tracks are therefore cut into
hours: each hour is reduced to its stays, and only these are strung together over the whole track.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiez.functions import geometry as G
from kiez.operators import spatial_join as sj
from kiez.plans.aois import export_table
from kiez.plans.workspace import Workspace

MINUTE = 60_000_000  # times are in microseconds
HOUR = 60 * MINUTE
LONGEST_GAP = 10 * MINUTE
SHORTEST_VISIT = 5 * MINUTE


def successive_fixes(tracks: DataFrame) -> DataFrame:
    """``track_id, t, before, hour, x, y`` of every fix with a position, repeats once;
    ``before`` is the time of the track's fix before it, if that was at most ten minutes ago."""
    fixes = tracks.where("lat IS NOT NULL AND lon IS NOT NULL").select(
        "track_id", F.unix_micros("ts").alias("t"), G.lon_to_x("lon / 1e7").alias("x"), G.lat_to_y("lat / 1e7").alias("y"))
    hour = F.floor(F.col("t") / HOUR)
    # The last minutes of an hour are also where the next one looks for the fix before its first.
    hours = F.array_distinct(F.array(hour, F.floor((F.col("t") + LONGEST_GAP) / HOUR)))
    dealt = fixes.select("*", F.explode(hours).alias("hour")).repartition("track_id", "hour").dropDuplicates(["track_id", "hour", "t"])
    before = F.lag("t").over(Window.partitionBy("track_id", "hour").orderBy("t"))
    linked = dealt.withColumn("before", before).where(F.col("hour") == hour)
    return linked.withColumn("before", F.when(F.col("t") - F.col("before") <= LONGEST_GAP, F.col("before")))


def _runs(stays: DataFrame, by: list[str]) -> DataFrame:
    """Join stays (``first, last, before``) that follow one another without a fix between them."""
    w = Window.partitionBy(*by).orderBy("first")
    begins = ~F.lag("last").over(w).eqNullSafe(F.col("before")) | F.col("before").isNull()
    runs = stays.withColumn("_begins", begins.cast("int")).withColumn("_run", F.sum("_begins").over(w))
    return runs.groupBy(*by, "_run").agg(F.min("first").alias("first"), F.max("last").alias("last"),
                                         F.min_by("before", "first").alias("before")).drop("_run")


def visits(tracks: DataFrame, areas: DataFrame) -> DataFrame:
    """``aoi_id, track_id, first, last`` of every visit: successive fixes in one area or on its edge, at
    most ten minutes apart, over five minutes or more.  ``areas`` holds ``aoi_id, geom`` and box columns."""
    fixes = successive_fixes(tracks).selectExpr("*", "x AS xmin", "y AS ymin", "x AS xmax", "y AS ymax")
    near = sj.grid_pairs(sj.prefixed(fixes, "a_"), sj.prefixed(areas.select("aoi_id", "geom", *G.BBOX), "b_"), 256.0)
    keep = ["b_aoi_id", "a_track_id", "a_hour", "a_t", "a_before"]
    inside = sj.with_point_location(near, "a_x", "a_y", keep=keep).where("location >= 0").selectExpr(
        "b_aoi_id AS aoi_id", "a_track_id AS track_id", "a_hour AS hour", "a_t AS first", "a_t AS last", "a_before AS before")
    hourly = _runs(inside, ["aoi_id", "track_id", "hour"]).drop("hour")
    return _runs(hourly, ["aoi_id", "track_id"]).where(F.col("last") - F.col("first") >= SHORTEST_VISIT).drop("before")


def busyness(areas: DataFrame, found: DataFrame) -> DataFrame:
    """Visits, visitors, time spent and busiest hour (UTC) of every area, also of those without visits."""
    hours = found.groupBy("aoi_id", F.pmod(F.floor(F.col("first") / HOUR), F.lit(24)).cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("last") - F.col("first")).alias("spent"))
    totals = hours.groupBy("aoi_id").agg(F.sum("n").alias("n_visits"), (F.sum("spent") / MINUTE).alias("minutes"),
                                         F.max_by("hour", F.struct("n", -F.col("hour"))).alias("busiest_hour"))
    people = found.select("aoi_id", "track_id").distinct().groupBy("aoi_id").agg(F.count(F.lit(1)).alias("n_tracks"))
    rows = areas.select("aoi_id").join(totals.join(people, "aoi_id"), "aoi_id", "left")
    return rows.select("aoi_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_visits", "n_tracks")],
                       F.coalesce("minutes", F.lit(0.0)).alias("minutes"), "busiest_hour")


def count_visits(spark: SparkSession, root: str) -> DataFrame:
    """How busy each exported area of interest is."""
    ws = Workspace(spark, root)
    areas = export_table(ws)
    return busyness(areas, ws.stored("visits", lambda: visits(ws.raw("track_point"), areas)))
