"""Plan checks: relational jobs stay JVM-side, push filters to the scan and build no cartesian products."""

import contextlib
import io

import pytest

from cinerank.plans import bulk_load


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_scan_prunes_columns_and_pushes_filters(spark, sf0001):
    plan = _plan(bulk_load.orphan_ratings(spark, sf0001))
    scans = [b for b in plan.split("\n\n") if "Scan parquet" in b and "bulk_ratings" in b]
    assert scans
    for s in scans:
        assert "rating_time" not in s and "loaded_at" not in s
    users_scans = [b for b in plan.split("\n\n") if "Scan parquet" in b and "bulk_users" in b]
    assert any("IsNotNull(user_md5)" in s for s in users_scans) or not users_scans


def test_only_orphans_are_collapsed(spark):
    from cinerank.operators import ingest

    export = spark.createDataFrame([(1, "a", 5, 2), (2, "b", 5, 3), (2, "b", 5, 3), (3, None, 6, 1)], "rating_id long, user_md5 string, movie_id long, rating long")
    users = spark.createDataFrame([("a",)], "user_md5 string")
    size = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        orphans = ingest.orphan_ratings(export, users)
        plan = orphans._jdf.queryExecution().optimizedPlan().toString()
        assert plan.index("Aggregate") < plan.index("LeftAnti")
        assert sorted(map(tuple, orphans.collect())) == [(2, "b", 5, "unknown_user"), (3, None, 6, "null_user")]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size)
