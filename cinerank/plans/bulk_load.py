"""Bulk load: the users, ratings and movies exports into the three catalog tables.

Also the ratings reports that only need the loaded tables: counts per user and
per movie, active users, popular movies, screening and who-rated-what.
"""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank import storage
from cinerank.operators import catalog, ingest, merge, screening
from cinerank.operators.keys import assign_dense_ids
from cinerank.sources import files
from cinerank.sources.tables import read_input

log = logging.getLogger(__name__)

# --- Expected results as DuckDB SQL (input tables as views under their own names) ----------

USERS_TABLE_SQL = """
users AS (
  SELECT CAST(row_number() OVER (ORDER BY row_no) AS INTEGER) AS user_id,
         user_nickname AS nickname, user_md5
  FROM (SELECT row_no, user_md5, user_nickname,
               row_number() OVER (PARTITION BY user_md5 ORDER BY row_no) AS k
        FROM bulk_users WHERE user_md5 IS NOT NULL) f
  WHERE k = 1 AND user_nickname IS NOT NULL)"""

RATINGS_TABLE_SQL = USERS_TABLE_SQL + """,
ratings AS (
  SELECT r.rating_id, u.user_id, r.movie_id AS m_id, CAST(r.rating AS INTEGER) AS rating
  FROM (SELECT DISTINCT rating_id, user_md5, movie_id, rating FROM bulk_ratings) r
  LEFT JOIN users u ON r.user_md5 = u.user_md5)"""

MOVIES_TABLE_SQL = """
movies AS (
  SELECT movie_id AS m_id, min(name) AS m_title,
         'https://movies.example.test/subject/' || CAST(movie_id AS VARCHAR) || '/' AS m_img,
         'https://movies.example.test/subject/' || CAST(movie_id AS VARCHAR) || '/' AS m_url
  FROM bulk_movies GROUP BY movie_id)"""

LOADED_USERS_SQL = "WITH " + USERS_TABLE_SQL + " SELECT * FROM users"
LOADED_RATINGS_SQL = "WITH " + RATINGS_TABLE_SQL + " SELECT * FROM ratings"
LOADED_MOVIES_SQL = "WITH " + MOVIES_TABLE_SQL + " SELECT * FROM movies"

EXPORT_ROW_COUNTS_SQL = "WITH " + RATINGS_TABLE_SQL + "," + MOVIES_TABLE_SQL + """
SELECT 'users' AS table_name, count(*) AS rows FROM users
UNION ALL SELECT 'ratings', count(*) FROM ratings
UNION ALL SELECT 'movies', count(*) FROM movies"""

ORPHAN_RATINGS_SQL = "WITH " + USERS_TABLE_SQL + """
SELECT r.rating_id, r.user_md5, r.movie_id,
       CASE WHEN r.user_md5 IS NULL THEN 'null_user' ELSE 'unknown_user' END AS reason
FROM (SELECT DISTINCT rating_id, user_md5, movie_id FROM bulk_ratings) r
WHERE r.user_md5 IS NULL OR r.user_md5 NOT IN (SELECT user_md5 FROM users)"""

RATINGS_PER_USER_SQL = "WITH " + RATINGS_TABLE_SQL + """
SELECT user_id, count(*) AS n FROM ratings WHERE user_id IS NOT NULL GROUP BY user_id"""

RATINGS_PER_MOVIE_SQL = "WITH " + RATINGS_TABLE_SQL + """
SELECT m_id, count(*) AS n FROM ratings GROUP BY m_id"""

ACTIVE_USERS_SQL = "WITH " + RATINGS_TABLE_SQL + """
SELECT user_id, count(*) AS n FROM ratings WHERE user_id IS NOT NULL
GROUP BY user_id HAVING count(*) >= 20"""

POPULAR_MOVIES_SQL = "WITH " + RATINGS_TABLE_SQL + """
SELECT m_id, count(*) AS n FROM ratings GROUP BY m_id HAVING count(*) >= 50"""

ACTIVE_RATINGS_SQL = "WITH " + RATINGS_TABLE_SQL + """
SELECT * FROM ratings WHERE user_id IN
  (SELECT user_id FROM ratings WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) >= 20)"""

SCREENED_SQL_TEMPLATE = "WITH " + RATINGS_TABLE_SQL + """,
a AS (SELECT * FROM ratings WHERE user_id IN
  (SELECT user_id FROM ratings WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) >= {min_user})),
s AS (SELECT * FROM a WHERE m_id IN (SELECT m_id FROM a GROUP BY m_id HAVING count(*) >= {min_item}))"""

TRAINING_INTERACTIONS_SQL = SCREENED_SQL_TEMPLATE.format(min_user=20, min_item=50) + """
SELECT rating_id, user_id AS "user", m_id AS item, rating FROM s"""

SCREENING_COUNTS_SQL = SCREENED_SQL_TEMPLATE.format(min_user=20, min_item=50) + """
SELECT 'all' AS stage, count(*) AS n FROM ratings
UNION ALL SELECT 'users', count(*) FROM a
UNION ALL SELECT 'items', count(*) FROM s"""

MOVIES_OF_USERS_SQL = "WITH " + RATINGS_TABLE_SQL + "," + MOVIES_TABLE_SQL + """
SELECT user_id, list_sort(list(DISTINCT m_id)) AS m_ids
FROM ratings WHERE user_id IS NOT NULL AND m_id IN (SELECT m_id FROM movies)
GROUP BY user_id"""

USERS_OF_MOVIES_SQL = "WITH " + RATINGS_TABLE_SQL + "," + MOVIES_TABLE_SQL + """
SELECT DISTINCT m_id, user_id FROM ratings
WHERE user_id IS NOT NULL AND m_id IN (SELECT m_id FROM movies)"""


# --- Building blocks over a data folder --------------------------------------------

def users_from_exports(spark: SparkSession, data_dir: str, materialize: bool = True) -> DataFrame:
    """The users table computed from the users export.

    Materialised once (parquet in the shared folder) by default: the table is a
    dimension that later plans join several times, and its dense ids cost a
    quantile pass plus a window that should not be repeated for every use.
    """
    users = ingest.build_users(read_input(spark, data_dir, "bulk_users", ["row_no", "user_md5", "user_nickname"]))
    return storage.materialize(users, "users") if materialize else users


def ratings_from_exports(spark: SparkSession, data_dir: str, fill_id: int | None = None,
                         materialize: bool = False) -> DataFrame:
    """The ratings table computed from the exports, user keys resolved.

    With ``materialize`` the result is written once as parquet in the shared
    folder, for plans that read it more than once (screening reads it three times).
    """
    export = read_input(spark, data_dir, "bulk_ratings", ["rating_id", "user_md5", "movie_id", "rating"])
    ratings = ingest.build_ratings(export, users_from_exports(spark, data_dir), fill_id)
    return storage.materialize(ratings, "ratings") if materialize else ratings


def movies_from_exports(spark: SparkSession, data_dir: str,
                        base_url: str = ingest.DEFAULT_MOVIE_BASE_URL) -> DataFrame:
    """The bulk movies table computed from the movies export, reading only id and name."""
    return ingest.build_movies(read_input(spark, data_dir, "bulk_movies", ["movie_id", "name"]), base_url)


# --- Jobs ----------------------------------------------------------------------------

def load_bulk_users(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the users table: first row per user key, unnamed users dropped, dense ids."""
    root = storage.dataset_root(spark, data_dir, out_dir)
    return storage.write_table(users_from_exports(spark, data_dir, materialize=False), f"{root}/users")


def load_bulk_ratings(spark: SparkSession, data_dir: str, fill_id: int | None = None,
                      out_dir: str | None = None) -> DataFrame:
    """Write the ratings table (one row per rating_id, user keys resolved).

    The table is partitioned by ranges of rating_id, so later batches can be merged
    by rewriting only the ranges they touch.

    Logs and writes a one-line report with the number of rows left without a user.
    """
    root = storage.dataset_root(spark, data_dir, out_dir)
    counts = storage.RowCounts(rows_without_user=F.col("user_id").isNull())
    table = merge.write_keyed_table(
        ratings_from_exports(spark, data_dir, fill_id), f"{root}/ratings", "rating_id", counts=counts
    )
    report = json.dumps(counts.get())
    spark.createDataFrame([(report,)], "value string").write.mode("overwrite").text(f"{root}/reports/ratings_load")
    log.info("ratings load: %s", report)
    return table


def load_bulk_movies(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     base_url: str = ingest.DEFAULT_MOVIE_BASE_URL) -> DataFrame:
    """Write the bulk movies table with page and image links built from the id."""
    root = storage.dataset_root(spark, data_dir, out_dir)
    return storage.write_table(movies_from_exports(spark, data_dir, base_url), f"{root}/movies_bulk")


def load_bulk_exports(spark: SparkSession, data_dir: str, fill_id: int | None = None,
                      out_dir: str | None = None) -> DataFrame:
    """Run the whole bulk load (users, then ratings against them, then movies).

    Each table is overwritten, so a rerun leaves the same three tables.  Returns
    one row per table with the number of rows written.
    """
    root = storage.dataset_root(spark, data_dir, out_dir)
    users = storage.write_table(users_from_exports(spark, data_dir, materialize=False), f"{root}/users")
    export = read_input(spark, data_dir, "bulk_ratings", ["rating_id", "user_md5", "movie_id", "rating"])
    ratings = merge.write_keyed_table(ingest.build_ratings(export, users, fill_id), f"{root}/ratings", "rating_id")
    movies = storage.write_table(movies_from_exports(spark, data_dir), f"{root}/movies_bulk")

    def counted(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")

    return counted(users, "users").unionByName(counted(ratings, "ratings")).unionByName(counted(movies, "movies"))


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export ratings whose user key is null or matches no loaded user."""
    export = read_input(spark, data_dir, "bulk_ratings", ["rating_id", "user_md5", "movie_id", "rating"])
    return ingest.orphan_ratings(export, users_from_exports(spark, data_dir))


def ratings_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating rows per user of the loaded ratings."""
    return screening.ratings_per_user(ratings_from_exports(spark, data_dir))


def ratings_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating rows per movie of the loaded ratings.

    Resolving user keys keeps rows one to one (keys are unique in the users
    table), so the count needs only the deduplicated export, not the user join.
    """
    export = read_input(spark, data_dir, "bulk_ratings", ["rating_id", "user_md5", "movie_id", "rating"])
    return screening.ratings_per_movie(ingest.unique_ratings(export).withColumnRenamed("movie_id", "m_id"))


def active_users(spark: SparkSession, data_dir: str, min_count: int = screening.DEFAULT_MIN_USER) -> DataFrame:
    """Users with at least ``min_count`` rating rows."""
    return screening.active_users(ratings_from_exports(spark, data_dir), min_count)


def popular_movies(spark: SparkSession, data_dir: str, min_count: int = screening.DEFAULT_MIN_ITEM) -> DataFrame:
    """Movies with at least ``min_count`` rating rows."""
    return screening.popular_movies(ratings_from_exports(spark, data_dir), min_count)


def ratings_of_active_users(spark: SparkSession, data_dir: str,
                            min_count: int = screening.DEFAULT_MIN_USER) -> DataFrame:
    """The rating rows of active users."""
    return screening.ratings_of_active_users(ratings_from_exports(spark, data_dir, materialize=True), min_count)


def training_interactions(spark: SparkSession, data_dir: str, min_user: int = screening.DEFAULT_MIN_USER,
                          min_item: int = screening.DEFAULT_MIN_ITEM) -> DataFrame:
    """Screened interactions (user, item, rating, rating_id), computed, not written."""
    return screening.screen_ratings(ratings_from_exports(spark, data_dir, materialize=True), min_user, min_item)


def screen_ratings(spark: SparkSession, data_dir: str, min_user: int = screening.DEFAULT_MIN_USER,
                   min_item: int = screening.DEFAULT_MIN_ITEM, out_dir: str | None = None) -> DataFrame:
    """Write the training interactions table and return it."""
    root = storage.dataset_root(spark, data_dir, out_dir)
    return storage.write_table(
        training_interactions(spark, data_dir, min_user, min_item), f"{root}/interactions_{min_user}_{min_item}"
    )


def screening_counts(spark: SparkSession, data_dir: str, min_user: int = screening.DEFAULT_MIN_USER,
                     min_item: int = screening.DEFAULT_MIN_ITEM) -> DataFrame:
    """Row counts before screening and after each of its two steps."""
    return screening.screening_counts(ratings_from_exports(spark, data_dir, materialize=True), min_user, min_item)


def movies_of_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bulk-catalog movies each user rated, as a sorted list."""
    return catalog.movies_of_users(ratings_from_exports(spark, data_dir), movies_from_exports(spark, data_dir))


def users_of_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (movie, user) pairs of the loaded ratings over the bulk catalog."""
    return catalog.users_of_movies(ratings_from_exports(spark, data_dir), movies_from_exports(spark, data_dir))


# --- CSV exports ---------------------------------------------------------------------

_FILE_OFFSET_BITS = 40  # split offsets within one file stay below 2**40 bytes (1 TiB)


def users_export_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """A users CSV export (``USER_MD5, USER_NICKNAME``) with ``row_no`` = its position in file order.

    File order is file name, then split offset, then position within the split,
    captured at the scan.  The file list (one row per file) is the only thing
    broadcast; rows are numbered by the same range numbering as user ids.
    """
    raw = files.with_file_position(files.read_csv(spark, path))
    names = sorted(r[0] for r in raw.select("file_name").distinct().collect())
    ranks = spark.createDataFrame(list(enumerate(names)), "file_rank long, file_name string")
    placed = raw.join(F.broadcast(ranks), "file_name").withColumn(
        "_proxy", F.shiftleft(F.col("file_rank"), _FILE_OFFSET_BITS) + F.col("split_start")
    )
    numbered = assign_dense_ids(placed, ["file_rank", "split_start", "split_row"], "row_no", bucket_by="_proxy")
    return numbered.select(
        "row_no", F.col("USER_MD5").alias("user_md5"), F.col("USER_NICKNAME").alias("user_nickname")
    )


def ratings_export_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """A ratings CSV export (``RATING_ID, USER_MD5, MOVIE_ID, RATING, RATING_TIME``) under export names."""
    raw = files.read_csv(spark, path, columns=["RATING_ID", "USER_MD5", "MOVIE_ID", "RATING"])
    return raw.select(
        F.col("RATING_ID").try_cast("bigint").alias("rating_id"), F.col("USER_MD5").alias("user_md5"),
        F.col("MOVIE_ID").try_cast("bigint").alias("movie_id"), F.col("RATING").try_cast("bigint").alias("rating"),
    )


def movies_export_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """A movies CSV export (``MOVIE_ID, NAME`` and other columns, bound by header name)."""
    raw = files.read_csv(spark, path, columns=["MOVIE_ID", "NAME"])
    return raw.select(F.col("MOVIE_ID").try_cast("bigint").alias("movie_id"), F.col("NAME").alias("name"))


def load_bulk_csv_exports(spark: SparkSession, users_csv: str, ratings_csv: str, movies_csv: str, out_dir: str,
                          fill_id: int | None = None,
                          base_url: str = ingest.DEFAULT_MOVIE_BASE_URL) -> DataFrame:
    """The whole bulk load from CSV exports into ``out_dir``: same rules and tables as the parquet load."""
    users = storage.write_table(ingest.build_users(users_export_from_csv(spark, users_csv)), f"{out_dir}/users")
    ratings = merge.write_keyed_table(
        ingest.build_ratings(ratings_export_from_csv(spark, ratings_csv), users, fill_id), f"{out_dir}/ratings",
        "rating_id",
    )
    movies = storage.write_table(ingest.build_movies(movies_export_from_csv(spark, movies_csv), base_url),
                                 f"{out_dir}/movies_bulk")

    def counted(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")

    return counted(users, "users").unionByName(counted(ratings, "ratings")).unionByName(counted(movies, "movies"))
