"""Bulk load and ratings reports against expected-result SQL over the same tables."""

import pytest

from cinerank.plans import bulk_load as bl
from tests.conftest import assert_same_rows, duck

CASES = [
    (bl.load_bulk_users, bl.LOADED_USERS_SQL, True),
    (bl.load_bulk_ratings, bl.LOADED_RATINGS_SQL, True),
    (bl.load_bulk_movies, bl.LOADED_MOVIES_SQL, True),
    (bl.load_bulk_exports, bl.EXPORT_ROW_COUNTS_SQL, True),
    (bl.orphan_ratings, bl.ORPHAN_RATINGS_SQL, False),
    (bl.ratings_per_user, bl.RATINGS_PER_USER_SQL, False),
    (bl.ratings_per_movie, bl.RATINGS_PER_MOVIE_SQL, False),
    (bl.active_users, bl.ACTIVE_USERS_SQL, False),
    (bl.popular_movies, bl.POPULAR_MOVIES_SQL, False),
    (bl.ratings_of_active_users, bl.ACTIVE_RATINGS_SQL, False),
    (bl.screen_ratings, bl.TRAINING_INTERACTIONS_SQL, True),
    (bl.screening_counts, bl.SCREENING_COUNTS_SQL, False),
    (bl.movies_of_users, bl.MOVIES_OF_USERS_SQL, False),
    (bl.users_of_movies, bl.USERS_OF_MOVIES_SQL, False),
]


@pytest.mark.parametrize("job,sql,writes", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, which, job, sql, writes, out_dir):
    data_dir = request.getfixturevalue(which)
    df = job(spark, data_dir, out_dir=out_dir) if writes else job(spark, data_dir)
    assert_same_rows(df, data_dir, sql)


def test_bulk_load_rerun_replaces(spark, sf0001, out_dir):
    first = {r.table_name: r.rows for r in bl.load_bulk_exports(spark, sf0001, out_dir=out_dir).collect()}
    again = {r.table_name: r.rows for r in bl.load_bulk_exports(spark, sf0001, out_dir=out_dir).collect()}
    assert first == again
    assert spark.read.parquet(f"{out_dir}/ratings").count() == first["ratings"]


def test_user_ids_dense_in_file_order(spark, odd, out_dir):
    users = bl.load_bulk_users(spark, odd, out_dir=out_dir)
    ids = [r.user_id for r in users.orderBy("user_id").collect()]
    assert ids == list(range(1, len(ids) + 1))
    # ids rise with the export's file position
    want = [r[0] for r in duck(odd, "WITH " + bl.USERS_TABLE_SQL + " SELECT user_md5 FROM users ORDER BY user_id")]
    got = [r.user_md5 for r in users.orderBy("user_id").collect()]
    assert got == want


def test_fill_id_gives_orphans_one_id(spark, sf0001, out_dir):
    df = bl.load_bulk_ratings(spark, sf0001, fill_id=-1, out_dir=out_dir)
    assert df.where("user_id IS NULL").count() == 0
    orphans = bl.orphan_ratings(spark, sf0001).count()
    assert df.where("user_id = -1").count() == orphans


def test_raising_threshold_never_adds_rows(spark, sf0001):
    sizes = [bl.active_users(spark, sf0001, k).count() for k in (1, 5, 20, 40)]
    assert sizes == sorted(sizes, reverse=True)


@pytest.mark.parametrize("buckets", [1, 3, 16])
def test_dense_ids_any_bucket_count(spark, buckets):
    from cinerank.operators.keys import assign_dense_ids
    # Invented sparse, unordered keys with a big gap.
    keys = [7, 3, 1000, 42, 5, 999999, 11, 12, 13, 2]
    df = spark.createDataFrame([(k,) for k in keys], "row_no bigint").repartition(4)
    got = sorted((r.row_no, r.k) for r in assign_dense_ids(df, "row_no", "k", start=10, num_buckets=buckets).collect())
    assert got == [(k, 10 + i) for i, k in enumerate(sorted(keys))]


def test_csv_exports_load_like_the_parquet_exports(spark, sf001, out_dir):
    from cinerank.sources import files
    from cinerank.sources.tables import read_input

    users = read_input(spark, sf001, "bulk_users")
    # Three part files in row_no order: file order continues across files.
    files.write_csv(users.repartitionByRange(3, "row_no").sortWithinPartitions("row_no")
                    .select(users.user_md5.alias("USER_MD5"), users.user_nickname.alias("USER_NICKNAME")),
                    f"{out_dir}/users_csv")
    ratings = read_input(spark, sf001, "bulk_ratings")
    files.write_csv(ratings.selectExpr("rating_id AS RATING_ID", "user_md5 AS USER_MD5", "movie_id AS MOVIE_ID",
                                       "rating AS RATING", "CAST(rating_time AS STRING) AS RATING_TIME"),
                    f"{out_dir}/ratings_csv")
    movies = read_input(spark, sf001, "bulk_movies")
    files.write_csv(movies.selectExpr("movie_id AS MOVIE_ID", "alias AS ALIAS", "name AS NAME"), f"{out_dir}/movies_csv")
    counts = bl.load_bulk_csv_exports(spark, f"{out_dir}/users_csv", f"{out_dir}/ratings_csv", f"{out_dir}/movies_csv",
                                      f"{out_dir}/from_csv")
    assert sorted(map(tuple, counts.collect())) == sorted(map(tuple, bl.load_bulk_exports(
        spark, sf001, out_dir=f"{out_dir}/from_parquet").collect()))
    for table in ("users", "ratings", "movies_bulk"):
        a = spark.read.parquet(f"{out_dir}/from_csv/{table}").drop("id_range")
        b = spark.read.parquet(f"{out_dir}/from_parquet/{table}").drop("id_range")
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, table
