"""Physical plans: no Cartesian or nested-loop joins in the pipeline, and
box filters reach the Parquet scan of stored layers."""

import os

from kiez.plans import aois, clustering, geodata


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_pipeline_plans_have_no_cartesian_joins(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    for job in (clustering.dbscan, clustering.adaptive_dbscan, clustering.convex_hulls, aois.export_aois,
                aois.score_aois, geodata.filter_by_radius):
        plan = _plan(job(spark, root))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, job.__name__


def test_box_limited_scan_pushes_filters(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    plan = _plan(geodata.scan_layer(spark, root))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "source_kind" in line]
    assert scans and all("GreaterThanOrEqual(xmax" in s for s in scans)
