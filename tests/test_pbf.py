from datetime import datetime, timezone

from kiez.sources import pbf


def _ts(s):
    return datetime(2020, 1, 1, tzinfo=timezone.utc).replace(second=s)


def test_pbf_round_trip(spark, tmp_path):
    # made-up elements for the test: two tagged nodes, an untagged one, a way and a relation
    nodes = [
        {"id": 10, "lat": 473720000, "lon": 85410000, "tags": ["amenity", "cafe", "name", "Zürich Café"],
         "version": 2, "changeset": 5, "ts": _ts(1), "uid": 7, "user": "ana"},
        {"id": 11, "lat": -335000000, "lon": -705000000, "tags": [], "version": 1, "changeset": 6,
         "ts": _ts(2), "uid": 8, "user": "bo"},
        {"id": 15, "lat": 473721000, "lon": 85411000, "tags": ["shop", "bakery"], "version": 3,
         "changeset": 4, "ts": _ts(3), "uid": 7, "user": "ana"},
    ]
    ways = [{"id": 100, "nodes": [10, 11, 15, 10], "tags": ["building", "yes"], "version": 1, "changeset": 9,
             "ts": _ts(4), "uid": 8, "user": "bo"}]
    rels = [{"id": 1000, "member_types": ["way", "node"], "member_ids": [100, 15],
             "member_roles": ["outer", "admin_centre"], "tags": ["type", "multipolygon"], "version": 4,
             "changeset": 10, "ts": _ts(5), "uid": 9, "user": "cy"}]
    path = tmp_path / "extract.osm.pbf"
    path.write_bytes(pbf.encode_extract(nodes, ways, rels, block_size=2))
    got = pbf.read_osm(spark, str(path))
    n = {r.id: r.asDict() for r in got["node"].collect()}
    assert set(n) == {10, 11, 15}
    for r in nodes:
        g = n[r["id"]]
        assert (g["lat"], g["lon"], g["tags"], g["version"], g["changeset"], g["uid"], g["user"]) == \
            (r["lat"], r["lon"], r["tags"], r["version"], r["changeset"], r["uid"], r["user"])
    w = got["way"].collect()[0]
    assert (w.id, w.nodes, w.tags, w.version) == (100, [10, 11, 15, 10], ["building", "yes"], 1)
    rel = got["relation"].collect()[0]
    assert (rel.member_types, rel.member_ids, rel.member_roles) == (["way", "node"], [100, 15],
                                                                   ["outer", "admin_centre"])
    assert got["node"].rdd.getNumPartitions() >= 1
