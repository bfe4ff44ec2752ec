"""Table management jobs: constraint report, schema migration, estimates, JDBC, merges."""

import os

import pytest

from cinerank.operators import merge, quality


def test_more_rows_are_checked_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(quality, "KEYS_PER_TASK", 20, raising=False)
    ratings = spark.range(600).selectExpr("id % 590 AS rating_id", "CAST(id % 7 AS STRING) AS user_md5", "id % 5 AS movie_id")
    users = spark.range(7).selectExpr("CAST(id AS STRING) AS user_md5", "'n' AS user_nickname")
    movies = spark.range(5).selectExpr("id AS movie_id", "'t' AS name")
    report = quality.check_constraints(users, ratings, movies)
    assert "hashpartitioning(rating_id" in (plan := report._jdf.queryExecution().executedPlan().toString())
    assert ", 30), REPARTITION_BY_NUM" in plan
    assert {tuple(r) for r in report.collect()} == {("duplicate_key", "bulk_ratings", str(i), 2) for i in range(10)}


def test_merge_uses_the_recorded_ranges(spark, out_dir):
    path = f"{out_dir}/t"
    df = spark.createDataFrame([(i, i % 5) for i in range(50)], "rating_id bigint, rating int")
    merge.write_keyed_table(df, path, "rating_id", 8)
    assert merge.table_width(spark, path) == 8
    batch = spark.createDataFrame([(3, 9), (70, 1)], "rating_id bigint, rating int")
    merged = merge.upsert_by_key(batch, path, "rating_id")  # width taken from the table
    assert merged.count() == 51 and merged.where("rating_id = 3").first().rating == 9
    df.write.parquet(f"{out_dir}/plain")
    with pytest.raises(ValueError):
        merge.upsert_by_key(batch, f"{out_dir}/plain", "rating_id")


def test_a_late_batch_rewrites_only_the_ranges_it_touches(spark, out_dir):
    path = f"{out_dir}/ranges"
    df = spark.createDataFrame([(i, 1) for i in range(-20, 100)], "id long, rating int")
    merge.write_keyed_table(df, path, "id", 10)

    def files():
        return {d: sorted(os.listdir(f"{path}/{d}")) for d in os.listdir(path) if d.startswith("id_range=")}

    before = files()
    merged = merge.upsert_by_key(spark.createDataFrame([(95, 2), (104, 2), (-11, 2)], "id long, rating int"), path, "id")
    after = files()
    assert {d for d in after if after[d] != before.get(d)} == {"id_range=9", "id_range=10", "id_range=-2"}
    assert merged.count() == 121 and {r.id for r in merged.where("rating = 2").collect()} == {95, 104, -11}


def test_merge_stores_a_repeated_key_once(spark, out_dir):
    path = f"{out_dir}/repeated_keys"
    merge.write_keyed_table(spark.createDataFrame([(1, "old"), (2, "kept")], "id long, name string"), path, "id", 4)
    batch = spark.createDataFrame([(1, "new"), (1, "new"), (3, "b"), (3, "a"), (None, "x"), (None, "y")], "id long, name string")
    merged = merge.upsert_by_key(batch, path, "id")
    assert {tuple(r) for r in merged.collect()} == {(1, "new"), (2, "kept"), (3, "a"), (None, "x"), (None, "y")}
    assert merged.count() == 5


def test_a_merge_computes_its_batch_once(spark, out_dir):
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for rows in batches:
            seen.add(rows.num_rows)
            yield rows

    columns = "id long, rating int"
    merge.write_keyed_table(spark.createDataFrame([(7, 1), (95, 1)], columns), f"{out_dir}/t", "id", 100)
    batch = spark.createDataFrame([(95, 2), (104, 2), (None, 3)], columns).mapInArrow(count, columns)
    merged = merge.upsert_by_key(batch, f"{out_dir}/t", "id")
    assert {tuple(r) for r in merged.collect()} == {(7, 1), (95, 2), (104, 2), (None, 3)}
    assert seen.value == 3
