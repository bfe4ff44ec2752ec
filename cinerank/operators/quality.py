"""Constraint reports and schema migrations for the catalog tables.

Parquet enforces no key, reference or length rule, so the loaders' inputs are
checked with plain aggregates and anti joins instead.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank import schemas

REPORT_COLUMNS = ["rule", "table_name", "key_value", "n_rows"]

#: Rows whose keys one task counts, if hardly any key repeats.
KEYS_PER_TASK = 1_000_000


def _report(df: DataFrame, rule: str, table: str, key: str | None) -> DataFrame:
    key_value = F.col(key).cast("string") if key else F.lit(None).cast("string")
    return df.select(F.lit(rule).alias("rule"), F.lit(table).alias("table_name"), key_value.alias("key_value"),
                     F.col("n_rows").cast("bigint").alias("n_rows"))


def _rows_per_key(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))


def _repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys on more than one row, for a key that should be unique.

    Tasks keep the keys they count in memory, and counting before the shuffle would merge
    hardly any.  So rows are dealt out by key first, to more tasks the more rows there are.
    """
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(df.count() / KEYS_PER_TASK))
    return _rows_per_key(df.select(key).repartition(tasks, key), key).where(F.col("n_rows") > 1)


def check_constraints(users: DataFrame, ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """One row per broken rule, table and offending key, with the rows involved.

    Rules: ``duplicate_key`` (a key on more than one row), ``null_key`` (users
    without a key), ``dangling_user`` / ``dangling_movie`` (rating references that
    resolve to nothing, exact match), ``too_long`` (nickname over 128 or title
    over 255 characters).
    """
    dup_ratings = _repeated_keys(ratings, "rating_id")
    dup_movies = _rows_per_key(movies, "movie_id").where(F.col("n_rows") > 1)
    dup_users = _repeated_keys(users.where(F.col("user_md5").isNotNull()), "user_md5")
    null_users = users.where(F.col("user_md5").isNull()).agg(F.count(F.lit(1)).alias("n_rows")).where(
        F.col("n_rows") > 0
    )
    # One row per key before the joins, so a hot key is no more work than any other.
    dangling_users = _rows_per_key(ratings.where(F.col("user_md5").isNotNull()), "user_md5").join(
        users.select("user_md5"), "user_md5", "left_anti"
    )
    dangling_movies = _rows_per_key(ratings, "movie_id").join(movies.select("movie_id"), "movie_id", "left_anti")
    long_names = _rows_per_key(
        users.where(F.length("user_nickname") > schemas.NICKNAME_MAX_CHARS), "user_md5"
    )
    long_titles = _rows_per_key(movies.where(F.length("name") > schemas.TITLE_MAX_CHARS), "movie_id")
    parts = [
        _report(dup_ratings, "duplicate_key", "bulk_ratings", "rating_id"),
        _report(dup_movies, "duplicate_key", "bulk_movies", "movie_id"),
        _report(dup_users, "duplicate_key", "bulk_users", "user_md5"),
        _report(null_users, "null_key", "bulk_users", None),
        _report(dangling_users, "dangling_user", "bulk_ratings", "user_md5"),
        _report(dangling_movies, "dangling_movie", "bulk_ratings", "movie_id"),
        _report(long_names, "too_long", "bulk_users", "user_md5"),
        _report(long_titles, "too_long", "bulk_movies", "movie_id"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def conform_users(users: DataFrame, direction: str = "drop") -> DataFrame:
    """The users table under the migrated schema.

    ``drop`` keeps ``user_id, nickname``; ``restore`` adds ``user_md5`` back as
    nulls.  Rows and ids never change.
    """
    if direction == "drop":
        return users.select("user_id", "nickname")
    if direction == "restore":
        return users.select("user_id", "nickname", F.lit(None).cast("string").alias("user_md5"))
    raise ValueError(f"direction must be 'drop' or 'restore', not {direction!r}")


def approx_raters_per_movie(ratings_export: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct non-null user keys per movie, from HyperLogLog sketches.

    ``lg_config_k`` 14 gives a relative standard error near 0.8%.  Sketches start
    as exact coupon lists for small movies and merge on the map side, so a movie
    holding a tenth of all rows costs one bounded sketch per task instead of a
    distinct set.
    """
    sketch = F.hll_sketch_agg("user_md5", lg_config_k)
    return ratings_export.groupBy("movie_id").agg(F.hll_sketch_estimate(sketch).cast("bigint").alias("raters"))
