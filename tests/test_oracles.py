import os

import duckdb
import pytest

from kiez.plans import extract


@pytest.fixture(scope="module")
def extract_dir(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def con(extract_dir):
    c = duckdb.connect()
    for t in ("osm_node", "osm_way", "osm_relation"):
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM '{extract_dir}/{t}.parquet'")
    return c


def test_element_status_matches_sql(spark, con, extract_dir):
    got = {tuple(r) for r in extract.load_osm_extract(spark, extract_dir)
           .select("kind", "id", "version", "n_tags", "status").collect()}
    want = set(con.execute(extract.ELEMENT_STATUS_SQL).fetchall())
    assert got == want


def test_pruned_tags_match_sql(spark, con, extract_dir):
    got = {(r.kind, r.id, tuple(r.tags)) for r in extract.prune_tags(spark, extract_dir).collect()}
    want = {(k, i, tuple(t)) for k, i, t in con.execute(extract.PRUNED_TAGS_SQL).fetchall()}
    assert got == want


def test_reprojection_matches_sql(spark, con, extract_dir):
    got = {r.node_id: (r.x, r.y, r.lat_back, r.lon_back) for r in extract.reproject(spark, extract_dir).collect()}
    want = {r[0]: r[1:] for r in con.execute(extract.REPROJECTED_NODES_SQL).fetchall()}
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert got[k] == pytest.approx(v, abs=1e-6)


def test_profile_marks_match_sql(spark, con, extract_dir):
    got = {tuple(r) for r in extract.filter_by_tags(spark, extract_dir).collect()}
    want = set(con.execute(extract.PROFILE_MARKS_SQL).fetchall())
    assert got == want


def test_request_locations_match_sql(spark, extract_dir):
    from kiez.plans import geodata

    c = duckdb.connect()
    c.execute(f"CREATE VIEW aoi_requests AS SELECT * FROM '{extract_dir}/aoi_requests.parquet'")
    cols = ["request_id", "valid", "lat", "lon", "x", "y", "hull", "centrality", "explain"]
    got = {r.request_id: tuple(r[c] for c in cols)
           for r in geodata.parse_request_locations(spark, extract_dir).collect()}
    want = {r[0]: r[:9] for r in c.execute(geodata.REQUEST_LOCATIONS_SQL).fetchall()}
    assert got.keys() == want.keys()
    for k, w in want.items():
        g = got[k]
        assert g[1] == w[1] and g[6:] == w[6:], k
        for a, b in zip(g[2:6], w[2:6]):
            assert (a is None and b is None) or abs(a - b) < 1e-6, k


def test_merged_versions_equal_a_full_load(spark, con, extract_dir):
    got = {(r.kind, r.id, r.version) for r in extract.merge_osm_versions(spark, extract_dir).collect()}
    want = {(k, i, v) for k, i, v, _, _ in con.execute(extract.ELEMENT_STATUS_SQL).fetchall()}
    assert got == want
