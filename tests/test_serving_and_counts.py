"""Published factor tables, length-bounded scoring, trials side by side and counts taken on the way."""

import json
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinerank import storage
from cinerank.models import recommend
from cinerank.operators import screening
from cinerank.plans import bulk_load
from cinerank.plans import recommend as serving
from cinerank.sources import catalog_tables

FACTORS = "id int, features array<float>"


def _factors(rng, ids, rank=4):
    # Invented factors on a 1/16 grid, with lengths that differ widely.
    return [(i, [float(x) for x in rng.integers(-4, 5, rank) * (1 + 15 * (i % 17 == 0)) / 16]) for i in ids]


@pytest.mark.parametrize("first", [1, 3, 1000])
def test_longest_first_equals_scoring_all_pairs(first):
    rng = np.random.default_rng(5)
    users, items = _factors(rng, range(40)), _factors(rng, range(100, 400))
    users.append((40, [0.0] * 4))  # all scores tie
    U, V = (np.array([f for _, f in side]) for side in (users, items))
    ids, item_ids = (np.array([i for i, _ in side]) for side in (users, items))
    scored = []

    def counted(a, u, b, v):
        scored.append(len(u) * len(v))
        return recommend.dot_scores(a, u, b, v)

    got = list(zip(*(x.tolist() for x in recommend.longest_first(ids, U, item_ids, V, 5, counted, first))))
    r, c, s, rank = recommend.top_n_rows(recommend.dot_scores(ids, U, item_ids, V), 5)
    assert got == list(zip(r.tolist(), item_ids[c].tolist(), s.tolist(), rank.tolist()))
    assert first == 1000 or sum(scored) < len(U) * len(V) / 2


@pytest.mark.parametrize("scores", [recommend.dot_scores, recommend.exact_dot_scores])
def test_few_pairs_get_an_exact_score_when_all_items_are_equally_long(scores):
    rng = np.random.default_rng(8)
    U, V = (recommend.directions(rng.normal(size=(n, 6))) for n in (10, 8000))
    ids, item_ids, scored = np.arange(10), np.arange(8000), []

    def counted(a, u, b, v):
        scored.append(len(u) * len(v))
        return scores(a, u, b, v)

    got = recommend.longest_first(ids, U, item_ids, V, 5, counted)
    want = recommend.top_n_rows(scores(ids, U, item_ids, V), 5)
    assert all(np.allclose(a, b, rtol=0, atol=1e-12) for a, b in zip(got, want))
    assert sum(scored) < len(U) * len(V) / 4


def test_few_pairs_get_an_exact_cosine(monkeypatch):
    rng = np.random.default_rng(9)
    V, ids, scored, cosines = rng.normal(size=(8000, 6)), np.arange(8000), [], recommend.cosine_scores

    def counted(a, u, b, v):
        scored.append(len(u) * len(v))
        return cosines(a, u, b, v)

    monkeypatch.setattr(recommend, "cosine_scores", counted)
    got = recommend.longest_first(ids[:10], V[:10], ids, V, 5, counted)
    want = recommend.top_n_rows(cosines(ids[:10], V[:10], ids, V), 5)
    assert all((a == b).all() for a, b in zip(got, want))
    assert sum(scored) < 10 * len(V) / 4


def test_longest_first_with_fewer_items_than_asked_for():
    one = np.array([[1.0, 0.0]])
    r, ids, s, rank = recommend.longest_first(np.array([7]), one, np.array([3, 4]), np.array([[-1.0, 0.0], [2.0, 0.0]]), 10)
    assert list(zip(r, ids, s, rank)) == [(0, 4, 2.0, 1), (0, 3, -1.0, 2)]


def test_lists_stay_right_when_users_and_found_pairs_are_taken_in_parts(monkeypatch):
    monkeypatch.setattr(recommend, "_CHUNK_CELLS", 2000)
    monkeypatch.setattr(recommend, "_MERGE_PAIRS", 10)
    rng = np.random.default_rng(11)
    U, V = (rng.integers(-12, 13, (n, 5)) / 16 for n in (90, 3000))  # many scores tie
    ids, item_ids = np.arange(90), rng.permutation(3000)
    r, c, s, rank = recommend.top_n_rows(recommend.dot_scores(ids, U, None, V[np.argsort(item_ids)]), 5)
    for got in (recommend.longest_first(ids, U, item_ids, V, 5, first=20), recommend._all_pairs(ids, U, item_ids, V, 5, recommend.dot_scores)):
        assert all((a == b).all() for a, b in zip(got, (r, c, s, rank)))


def test_every_block_of_users_gets_a_task_of_its_own(spark):
    users, items = (spark.createDataFrame(_factors(np.random.default_rng(7), ids), FACTORS) for ids in (range(400), range(30)))
    found = recommend.recommend_top_n(users, items, 3, user_block=50)
    tasks = found.groupBy(F.spark_partition_id()).agg(F.countDistinct("user_id").alias("users")).collect()
    assert len(tasks) == 8 and sum(t.users for t in tasks) == 400


def test_a_page_request_reads_the_buckets_of_its_users(spark, out_dir):
    rng = np.random.default_rng(6)
    users, items = (spark.createDataFrame(_factors(rng, ids), FACTORS) for ids in (range(200), range(30)))
    name = "factors_" + out_dir.rsplit("-", 1)[-1].lower().replace("_", "x")
    serving.publish_factors(users, items, name, buckets=8, location=out_dir)
    # The plan only tells the buckets of a scan that keeps them apart; they are skipped either way.
    spark.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")
    plan = spark.table(f"{name}_users").where(F.col("id").isin(7))._jdf.queryExecution().toString()
    spark.conf.unset("spark.sql.sources.bucketing.autoBucketedScan.enabled")
    assert re.search(r"SelectedBucketsCount: 1 out of 8", plan)
    got = {r.user_id: r.item_ids for r in serving.item_ids_for(spark, name, [7, 9, 7, 999], 3).collect()}
    want = {r.user_id: r.item_ids for r in recommend.ranked_item_ids(recommend.recommend_top_n(users, items, 3)).collect()}
    assert got == {7: want[7], 9: want[9], 999: []}
    # A later model replaces the factors; rows read before stay readable.
    before = spark.table(f"{name}_users")
    serving.publish_factors(users.where("id < 8"), items, name, buckets=8, location=out_dir)
    assert spark.table(f"{name}_users").count() == 8 and before.count() == 200
    assert serving.item_ids_for(spark, name, [9]).first().item_ids == []
    with pytest.raises(ValueError, match="bucketing"):
        catalog_tables.publish_bucketed(users, f"{name}_users", "id", 4, out_dir)
    assert spark.table(f"{name}_users").count() == 8


def test_screening_counts_are_the_sizes_of_the_screened_tables(spark):
    # Invented ratings: a few active users, one without a key, and movies of every popularity.
    rows = [(n, None if u == 5 else u, m, 3) for n, (u, m) in enumerate((u, m) for u in range(8) for m in range(u * 2))]
    ratings = spark.createDataFrame(rows, "rating_id long, user_id int, m_id long, rating int")
    got = {r.stage: r.n for r in screening.screening_counts(ratings, 6, 3).collect()}
    active = screening.ratings_of_active_users(ratings, 6)
    assert got == {"all": len(rows), "users": active.count(), "items": screening.ratings_of_popular_movies(active, 3).count()}
    assert 0 < got["items"] < got["users"] < got["all"]
    assert {r.stage: r.n for r in screening.screening_counts(ratings.where("false")).collect()} == {"all": 0, "users": 0, "items": 0}


def test_load_report_counts_rows_while_they_are_written(spark, odd, out_dir):
    table = bulk_load.load_bulk_ratings(spark, odd, out_dir=out_dir)
    report = json.loads(spark.read.text(f"{out_dir}/reports/ratings_load").first()[0])
    assert report == {"rows": table.count(), "rows_without_user": table.where("user_id IS NULL").count()}
    counts = storage.RowCounts()
    counts.watch(table.where("false")).write.parquet(f"{out_dir}/none")
    assert counts.get() == {"rows": 0}
