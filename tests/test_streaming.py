from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq

from kiez.streaming.node_upsert import upsert_node_stream


def _file(path, rows):
    cols = list(zip(*rows))
    pq.write_table(pa.table({"id": pa.array(cols[0], pa.int64()), "version": pa.array(cols[1], pa.int32()),
                             "lat": pa.array(cols[2], pa.int64()), "lon": pa.array(cols[3], pa.int64()),
                             "ts": pa.array([datetime(2020, 1, d, tzinfo=timezone.utc) for d in cols[4]],
                                            pa.timestamp("us", tz="UTC"))}), path)


def test_stream_keeps_newest_version_across_batches_and_reruns(spark, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    # made-up node versions: later files repeat rows and carry older versions
    _file(src / "osm_node_1.parquet", [(1, 2, 10, 20, 2), (2, 1, 30, 40, 1)])
    _file(src / "osm_node_2.parquet", [(1, 1, 11, 21, 1), (2, 3, None, None, 3), (3, 1, 50, 60, 4)])
    _file(src / "osm_node_3.parquet", [(1, 2, 10, 20, 2), (2, 2, 31, 41, 2)])
    out = str(tmp_path / "out")
    first = {r.id: (r.version, r.lat, r.lon) for r in
             upsert_node_stream(spark, str(src), "osm_node_*.parquet", out, files_per_trigger=1).collect()}
    assert first == {1: (2, 10, 20), 2: (3, None, None), 3: (1, 50, 60)}
    again = {r.id: (r.version, r.lat, r.lon) for r in
             upsert_node_stream(spark, str(src), "osm_node_*.parquet", out, files_per_trigger=1).collect()}
    assert again == first
