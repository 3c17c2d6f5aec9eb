import itertools
import random
import re

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiez.functions import geometry as G
from kiez.operators import spatial_join as sj
from kiez.operators.components import connected_components
from kiez.operators.dbscan import dbscan_shapes
from kiez.operators.groups import group_map
from kiez.operators.ranking import global_rank
from kiez.plans import aois as A
from kiez.plans import pois as P


def square(x, y, w):
    x, y, w = float(x), float(y), float(w)
    return [[[[x, y], [x + w, y], [x + w, y + w], [x, y + w], [x, y]]]]


def rect(w, h):
    return [[[[0.0, 0.0], [w, 0.0], [w, h], [0.0, h], [0.0, 0.0]]]]


def shapes_frame(spark, rows):
    df = spark.createDataFrame([(i, 1, i, g) for i, g in rows], "nid long, weight long, label long, geom " +
                               G.GEOM.simpleString())
    return df.select("*", *G.bbox_columns("geom"), F.lit(True).alias("is_area"))


def test_three_squares_gap_35_form_one_cluster_with_middle_core(spark):
    s = shapes_frame(spark, [(1, square(0, 0, 10)), (2, square(45, 0, 10)), (3, square(90, 0, 10))])
    out = {r.nid: (r.cid, r.is_core) for r in dbscan_shapes(s, 35, 3).collect()}
    assert out == {1: (2, False), 2: (2, True), 3: (2, False)}


def test_three_squares_gap_36_are_noise(spark):
    s = shapes_frame(spark, [(1, square(0, 0, 10)), (2, square(46, 0, 10)), (3, square(92, 0, 10))])
    assert all(r.cid is None for r in dbscan_shapes(s, 35, 3).collect())


def test_repeated_footprint_counts_by_weight(spark):
    df = spark.createDataFrame([(7, 3, 7, square(0, 0, 10))], "nid long, weight long, label long, geom " +
                               G.GEOM.simpleString())
    s = df.select("*", *G.bbox_columns("geom"), F.lit(True).alias("is_area"))
    r = dbscan_shapes(s, 35, 3).collect()[0]
    assert r.cid == 7 and r.is_core


def test_pairs_of_many_settings_are_not_sent_to_the_driver(spark, tmp_path, capsys):
    spark.range(3000).selectExpr("id AS a", "id + 1 AS b").write.parquet(str(tmp_path / "pairs"))
    run = F.explode(F.sequence(F.lit(2), F.lit(19)))
    pairs = spark.read.parquet(str(tmp_path / "pairs")).withColumn("m", run).select(
        F.struct("m", F.col("a").alias("shape")).alias("a_nid"), F.struct("m", F.col("b").alias("shape")).alias("b_nid"), F.lit(0).alias("tile"))
    shapes = spark.range(3001).withColumn("min_pts", run).selectExpr(
        "struct(min_pts AS m, id AS shape) AS nid", "1L AS weight", "id AS label", "min_pts")
    found = dbscan_shapes(shapes, 35, "min_pts", pairs=pairs)
    rows = found.collect()
    assert len(rows) == 18 * 3001 and {r.nid.m for r in rows if r.cid is not None} == {2, 3}
    found.explain()
    plan = capsys.readouterr().out.split("Initial Plan")[0]
    # Spark casts a key whose parts may be null on one side only.
    assert re.search(r"SortMergeJoin \[(cast\()?other", plan) and not re.search(r"BroadcastHashJoin \[(cast\()?other", plan)


def test_boxes_spread_over_cells_are_not_sent_to_the_driver(spark, capsys):
    box = spark.range(100).selectExpr("id", "CAST(id AS double) AS xmin", "id + 5D AS xmax", "0D AS ymin", "5D AS ymax")
    pairs = sj.grid_pairs(sj.prefixed(box, "a_"), sj.prefixed(box, "b_"), 1.0)
    assert len(pairs.collect()) == 1070
    pairs.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_components_match_union_find(spark):
    rng = random.Random(5)
    edges = [(a, b) for a, b in ((rng.randrange(60), rng.randrange(60)) for _ in range(70)) if a != b]
    got = {r.vertex: r.component for r in connected_components(
        spark.createDataFrame(edges, "src long, dst long")).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    want = {v: find(v) for e in edges for v in e}
    assert got == want


def test_grid_join_equals_brute_force(spark):
    rng = random.Random(1)
    boxes = []
    for i in range(40):
        x, y = rng.uniform(0, 300), rng.uniform(0, 300)
        boxes.append((i, x, y, x + rng.uniform(0, 40), y + rng.uniform(0, 40)))
    df = spark.createDataFrame(boxes, "id long, xmin double, ymin double, xmax double, ymax double")
    for cell, d in [(25.0, 0.0), (64.0, 10.0), (7.0, 3.0)]:
        got = {(r.a_id, r.b_id) for r in sj.grid_pairs(sj.prefixed(df, "a_"), sj.prefixed(df, "b_"), cell, d)
               .select("a_id", "b_id").collect()}
        want = {(a[0], b[0]) for a, b in itertools.product(boxes, boxes)
                if a[1] - d <= b[3] and b[1] <= a[3] + d and a[2] - d <= b[4] and b[2] <= a[4] + d}
        assert got == want


def test_adaptive_min_pts_formula(spark):
    rows = [(1e4, 3), (1e5, 120), (1e6, 500), (5e6, 2000), (5e6, 10)]
    df = spark.createDataFrame(rows, "area double, pois_count long")
    v = (F.lit(P.MIN_PTS_AREA) * F.col("area") + F.lit(P.MIN_PTS_COUNT) * F.col("pois_count")
         + F.lit(P.MIN_PTS_CONST))
    got = [r[0] for r in df.select(F.greatest(F.lit(2), F.bround(v).cast("int"))).collect()]
    assert got == [3, 4, 5, 12, 2]


def test_area_and_centroid_expressions(spark):
    hole = [[4.0, 4.0], [4.0, 6.0], [6.0, 6.0], [6.0, 4.0], [4.0, 4.0]]
    g = [[rect(10.0, 10.0)[0][0], hole]]
    df = spark.createDataFrame([(g,)], "geom " + G.GEOM.simpleString())
    r = G.with_centroid(df.select("geom", G.polygon_area("geom").alias("area"))).collect()[0]
    assert abs(r.area - 96) < 1e-9 and abs(r.cx - 5) < 1e-9 and abs(r.cy - 5) < 1e-9


def test_scores_follow_the_hit_rule(spark):
    town = ["city"]
    truth = spark.createDataFrame([("t", 1, square(0, 0, 10))], "city string, m_id long, geom " + G.GEOM.simpleString())
    calc5 = spark.createDataFrame([("t", 1, rect(10.0, 5.0))],
                                  "city string, c_id long, geom " + G.GEOM.simpleString())
    calc3 = spark.createDataFrame([("t", 1, rect(10.0, 3.0))],
                                  "city string, c_id long, geom " + G.GEOM.simpleString())

    def prep(df):
        return df.select("*", G.polygon_area("geom").alias("area"), *G.bbox_columns("geom"))

    r5 = A.score_against_truth(prep(truth), prep(calc5), town).collect()[0]
    assert (r5.hit_rate_manual, r5.hit_rate_calculated, r5.intersection) == (100.0, 100.0, 50.0)
    r3 = A.score_against_truth(prep(truth), prep(calc3), town).collect()[0]
    assert (r3.hit_rate_manual, r3.hit_rate_calculated, r3.intersection) == (0.0, 0.0, 30.0)


def test_points_from_columns_and_text(spark):
    df = spark.createDataFrame([(473720000, 85410000, "POINT (8.541 47.372)"), (None, 1, "POINT(bad)")],
                               "lat long, lon long, wkt string")
    a = G.points_from_columns(df, "lon", "lat", scale=1e7).collect()
    assert a[0].geom == [[[[8.541, 47.372]]]] and a[1].geom is None
    b = G.points_from_columns(df, text="wkt").collect()
    assert b[0].geom == [[[[8.541, 47.372]]]] and b[1].geom is None


def _shapes(spark, rows, key="k"):
    df = spark.createDataFrame(rows, f"grp string, {key} long, geom " + G.GEOM.simpleString())
    return df.select("*", *G.bbox_columns("geom"))


def test_dissolve_merges_overlaps_and_keeps_corner_touches_apart(spark):
    rows = [("a", 1, square(0, 0, 10)), ("a", 2, square(5, 5, 10)),
            ("b", 3, square(0, 0, 10)), ("b", 4, square(10, 10, 10)),
            ("b", 5, square(0, 0, 10))]
    out = A.dissolve(_shapes(spark, rows), ["grp"], "k").select("grp", G.polygon_area("geom").alias("area"))
    got = sorted((r.grp, round(r.area, 6)) for r in out.collect())
    assert got == [("a", 175.0), ("b", 100.0), ("b", 100.0)]


def test_sanitize_unions_simplifies_and_ranks_parts(spark):
    parts = spark.createDataFrame(
        [(1, 1, 0, square(0, 0, 100)), (1, 2, 0, square(50, 0, 100)), (2, 3, 0, square(500, 500, 20))],
        "precluster_id long, cid long, k int, geom " + G.GEOM.simpleString())
    parts = parts.select("*", *G.bbox_columns("geom"))
    out = A.sanitize(parts, []).collect()
    assert sorted(round(r.area, 6) for r in out) == [400.0, 15000.0]
    assert all(r.n_holes == 0 for r in out)


def test_global_rank_keeps_every_row(spark):
    """Wide rows spread over many partitions, with and without merging of small ones."""
    from pyspark.sql import functions as F

    wide = spark.range(20_000).select(F.xxhash64("id").alias("key"), "id", F.repeat(F.sha2(F.col("id").cast("string"), 256), F.lit(40)).alias("body"))
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merging)
    try:
        for value in ("true", "false"):
            spark.conf.set(merging, value)
            ranked = global_rank(wide, ["key", "id"], "place").select("place", "key").orderBy("place").collect()
            assert [r["place"] for r in ranked] == list(range(1, 20_001))
            assert all(a["key"] <= b["key"] for a, b in zip(ranked, ranked[1:]))
    finally:
        spark.conf.set(merging, before)


def test_boxes_of_all_sizes_meet_once(spark):
    rng = random.Random(5)

    def boxes(n, p):
        rows = []
        for i in range(n):
            x, y, size = rng.uniform(-9e4, 9e4), rng.uniform(-9e4, 9e4), 10 ** rng.uniform(0, 5)
            flat = i % 7 == 0
            rows.append((i, x, y, x + (0.0 if flat else size), y + (0.0 if i % 14 == 0 else size * rng.random())))
        rows.append((n, 0.0, 0.0, 0.0, 0.0))
        rows.append((n + 1, -256.0, 0.0, 0.0, 1024.0))
        return rows, spark.createDataFrame(rows, f"{p}id long, {p}xmin double, {p}ymin double, {p}xmax double, {p}ymax double")

    (left, a), (right, b) = boxes(150, "a_"), boxes(200, "b_")
    for d in (0.0, 300.0):
        expected = sorted((i[0], j[0]) for i in left for j in right if i[1] - d <= j[3] and j[1] <= i[3] + d
                          and i[2] - d <= j[4] and j[2] <= i[4] + d)
        assert sorted(map(tuple, sj.box_pairs(a, b, 256.0, d).select("a_id", "b_id").collect())) == expected
    assert sj.box_pairs(a, b.limit(0), 256.0).count() == 0


def test_a_long_lake_takes_few_rows(spark):
    lake = spark.createDataFrame([(1, 0.0, 0.0, 70000.0, 9000.0, 5)], "a_id long, a_xmin double, a_ymin double, a_xmax double, a_ymax double, _own int")
    assert sj._deal(lake, "a_", 256.0, 0.0, [0], True).count() <= 4 * 2 ** 5


def test_groups_are_spread_over_tasks_and_stay_whole_across_batches(spark):
    def summed(key, tbl):
        return pa.table({"n": [tbl.num_rows], "total": [sum(tbl.column("id").to_pylist())]})

    rows = spark.range(30_000).selectExpr("id", "named_struct('a', IF(id % 3 = 0, NULL, id % 3), 'b', 'x') AS k",
                                          "IF(id < 15000, id % 20, NULL) AS m")
    fields = [T.StructField("n", T.LongType()), T.StructField("total", T.LongType())]
    found = group_map(rows, ["k", "m"], summed, fields)
    direct = rows.groupBy("k", "m").agg(F.count("id").alias("n"), F.sum("id").alias("total"))
    assert sorted(map(str, found.collect())) == sorted(map(str, direct.collect()))
    # Few bytes are no reason to work on all groups in one task.
    assert found.select(F.spark_partition_id()).distinct().count() > 1


def test_ranks_and_components_are_not_sent_to_the_driver(spark, capsys):
    ranked = global_rank(spark.range(50), ["id"], "place").select("id", "place")
    found = connected_components(spark.range(49).selectExpr("id AS src", "id + 1 AS dst")).withColumnRenamed("vertex", "id")
    for side in (ranked, found):
        joined = spark.range(50).join(side, "id")
        assert len(joined.collect()) == 50
        joined.explain()
        assert "BroadcastHashJoin [id" not in capsys.readouterr().out
