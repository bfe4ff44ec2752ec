"""Loading the bulk exports into the ``users``, ``ratings`` and ``movies`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.operators.keys import assign_dense_ids, first_row_per_key

DEFAULT_MOVIE_BASE_URL = "https://movies.example.test/subject/"


def first_named_rows(users_export: DataFrame) -> DataFrame:
    """The first row (lowest ``row_no``) of every non-null user key, if it carries a nickname.

    Deduplication happens before the nickname check, so a key whose first row has
    no nickname is dropped even if a later row has one.  An empty nickname counts
    as a name.
    """
    firsts = first_row_per_key(
        users_export.where(F.col("user_md5").isNotNull()), "user_md5", "row_no", ["user_nickname"]
    )
    return firsts.where(F.col("user_nickname").isNotNull())


def build_users(users_export: DataFrame, start=1) -> DataFrame:
    """``users`` rows (user_id, nickname, user_md5): ids dense from ``start`` in file order."""
    numbered = assign_dense_ids(first_named_rows(users_export), "row_no", "user_id", start=start,
                                bounds_from=users_export.select("row_no"))
    return numbered.select(
        F.col("user_id").cast("int").alias("user_id"),
        F.col("user_nickname").alias("nickname"),
        "user_md5",
    )


def unique_ratings(ratings_export: DataFrame) -> DataFrame:
    """One export row per ``rating_id``.

    Rows sharing a rating_id are re-sent copies, equal in every column, so a plain
    ``distinct`` over the kept columns collapses them; it runs as a hash
    aggregate with map-side combining, where ``dropDuplicates`` on one key would
    need a sort-based ``first()`` per column.
    """
    return ratings_export.select("rating_id", "user_md5", "movie_id", "rating").distinct()


def resolve_user_ids(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Add ``user_id`` by exact ``user_md5`` match; null keys match nothing.

    Rows with a null key skip the join: left in it they would all hash to one
    shuffle partition.
    """
    keyed = ratings.where(F.col("user_md5").isNotNull()).join(
        users.select("user_md5", "user_id"), "user_md5", "left"
    )
    unkeyed = ratings.where(F.col("user_md5").isNull()).withColumn("user_id", F.lit(None).cast("int"))
    return keyed.unionByName(unkeyed)


def build_ratings(ratings_export: DataFrame, users: DataFrame, fill_id: int | None = None) -> DataFrame:
    """``ratings`` rows (rating_id, user_id, m_id, rating), one per rating_id.

    Unmatched rows get ``fill_id`` when one is given and stay null otherwise.
    Ratings, zeros, nulls and unknown movie ids are copied unchanged.  Copies are
    collapsed once ids have replaced the long user keys, which makes for a smaller shuffle.
    """
    sent = ratings_export.select("rating_id", "user_md5", "movie_id", "rating")
    unknown_key = F.when(F.col("user_id").isNull(), F.col("user_md5")).alias("user_md5")
    resolved = resolve_user_ids(sent, users).select("rating_id", "user_id", unknown_key, "movie_id", "rating").distinct()
    user_id = F.col("user_id")
    if fill_id is not None:
        user_id = F.coalesce(user_id, F.lit(fill_id).cast("int"))
    return resolved.select(
        "rating_id",
        user_id.cast("int").alias("user_id"),
        F.col("movie_id").alias("m_id"),
        F.col("rating").cast("int").alias("rating"),
    )


def orphan_ratings(ratings_export: DataFrame, users: DataFrame) -> DataFrame:
    """Export ratings whose user key is null or equals no loaded user's key exactly.

    Copies are collapsed last, so that only orphans are shuffled for it.
    """
    unknown = ratings_export.where(F.col("user_md5").isNotNull()).select("rating_id", "user_md5", "movie_id", "rating").join(
        users.select("user_md5"), "user_md5", "left_anti"
    )
    null_key = ratings_export.where(F.col("user_md5").isNull())
    reason = F.when(F.col("user_md5").isNull(), "null_user").otherwise("unknown_user").alias("reason")
    return unique_ratings(unknown).unionByName(unique_ratings(null_key)).select("rating_id", "user_md5", "movie_id", reason)


def movie_links(m_id, base_url: str = DEFAULT_MOVIE_BASE_URL):
    """Page link of a movie: base + decimal id + ``/``."""
    return F.concat(F.lit(base_url), m_id.cast("string"), F.lit("/"))


def build_movies(movies_export: DataFrame, base_url: str = DEFAULT_MOVIE_BASE_URL) -> DataFrame:
    """``movies`` rows from the export: one per id, the smallest non-null name as title.

    The export has no image, so ``m_img`` repeats the page link.
    """
    titled = movies_export.select("movie_id", "name").groupBy("movie_id").agg(F.min("name").alias("m_title"))
    url = movie_links(F.col("movie_id"), base_url)
    return titled.select(
        F.col("movie_id").alias("m_id"), "m_title", url.alias("m_img"), url.alias("m_url")
    )
