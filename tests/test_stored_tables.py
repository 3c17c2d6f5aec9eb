import json

import pytest
from pyspark.sql import functions as F

from kiez.plans import extract
from kiez.plans.workspace import Workspace
from kiez.session import cut_lineage

# Made-up nodes: id, lat, lon, tags, version, changeset, ts, uid, user.
NODES = "id long, lat long, lon long, tags array<string>, version int, changeset long, ts timestamp, uid long, user string"
WAYS = "id long, nodes array<long>, tags array<string>, version int, changeset long, ts timestamp, uid long, user string"
RELATIONS = ("id long, member_types array<string>, member_ids array<long>, member_roles array<string>, tags array<string>, "
             "version int, changeset long, ts timestamp, uid long, user string")


def node(i, version, name):
    return (i, 525000000, 134000000 + i, ["name", name], version, 1, None, 1, "someone")


@pytest.fixture
def folder(spark, tmp_path):
    for table, schema in (("osm_way", WAYS), ("osm_relation", RELATIONS)):
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{table}.parquet")
    return str(tmp_path)


def put_nodes(spark, folder, rows, mode="error"):
    spark.createDataFrame(rows, NODES).write.mode(mode).parquet(f"{folder}/osm_node.parquet")


def test_changed_input_gives_new_results_in_the_same_session(spark, folder):
    put_nodes(spark, folder, [node(1, 1, "a")])
    assert extract.reproject(spark, folder).count() == 1
    put_nodes(spark, folder, [node(2, 1, "b"), node(3, 1, "c")], "append")
    assert sorted(r.node_id for r in extract.reproject(spark, folder).collect()) == [1, 2, 3]


def test_history_keeps_whole_rows(spark, folder):
    put_nodes(spark, folder, [node(1, 1, "old"), node(1, 2, "new")])
    assert [r.status for r in extract.load_osm_extract(spark, folder).collect()] == ["ok"]
    (old,) = spark.read.parquet(Workspace(spark, folder).path("extract/history")).collect()
    assert (old.kind, old.version, old.tags, old.lat) == ("node", 1, ["name", "old"], 525000000)


def test_node_stream_reads_a_table_of_part_files(spark, folder):
    put_nodes(spark, folder, [node(i % 50, i // 50, "a") for i in range(200)])
    assert {(r.id, r.version) for r in extract.upsert_osm_changes_stream(spark, folder).collect()} == {(i, 3) for i in range(50)}


def test_joins_do_not_send_stored_tables_to_the_driver(spark, folder):
    put_nodes(spark, folder, [node(i, 1, "a") for i in range(9)])
    ws = Workspace(spark, folder)
    named = ws.stored("named", lambda: ws.raw("osm_node").select("id", F.lit("a").alias("name")))
    counts = cut_lineage(ws.raw("osm_node").groupBy("id").count())
    for side in (named, counts, named.where("id > 2").groupBy("id").count()):
        joined = spark.range(9).join(side, "id")
        assert joined.count() == side.count()
        assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()
