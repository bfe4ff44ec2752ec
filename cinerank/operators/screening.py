"""Screening the ratings table into training interactions.

One pass each, in a fixed order: keep the ratings of users with at least
``min_user`` rating rows, then, among those, the ratings of movies with at least
``min_item`` rows.  This is not an iterated k-core, so a user may end with fewer
than ``min_user`` rows.  Both bounds are inclusive.

Counts are plain grouped counts (partial aggregation before the shuffle), and the
filters are semi joins against the qualifying keys.  Those are written first: AQE
splits a hot user or movie only in a join whose sides aren't aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.storage import materialize

DEFAULT_MIN_USER = 20
DEFAULT_MIN_ITEM = 50


def ratings_per_user(ratings: DataFrame) -> DataFrame:
    """Rating rows per non-null user_id (repeats, nulls and zeros all count)."""
    return (
        ratings.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def ratings_per_movie(ratings: DataFrame) -> DataFrame:
    """Rating rows per m_id, whatever the user or rating."""
    return ratings.groupBy("m_id").agg(F.count(F.lit(1)).alias("n"))


def active_users(ratings: DataFrame, min_count: int = DEFAULT_MIN_USER) -> DataFrame:
    """Users with at least ``min_count`` rating rows."""
    return ratings_per_user(ratings).where(F.col("n") >= min_count)


def popular_movies(ratings: DataFrame, min_count: int = DEFAULT_MIN_ITEM) -> DataFrame:
    """Movies with at least ``min_count`` rating rows."""
    return ratings_per_movie(ratings).where(F.col("n") >= min_count)


def ratings_of_active_users(ratings: DataFrame, min_count: int = DEFAULT_MIN_USER) -> DataFrame:
    """The rating rows of active users, unchanged; null user ids never pass."""
    keys = materialize(active_users(ratings, min_count).select("user_id"), "active_users")
    return ratings.join(keys, "user_id", "left_semi").select(*ratings.columns)


def ratings_of_popular_movies(ratings: DataFrame, min_count: int = DEFAULT_MIN_ITEM) -> DataFrame:
    """The rating rows of movies with at least ``min_count`` rows in ``ratings``."""
    keys = materialize(popular_movies(ratings, min_count).select("m_id"), "popular_movies")
    return ratings.join(keys, "m_id", "left_semi").select(*ratings.columns)


def to_interactions(ratings: DataFrame) -> DataFrame:
    """Rename to the training columns: user, item, rating (rating_id carried along)."""
    return ratings.select(
        "rating_id",
        F.col("user_id").alias("user"),
        F.col("m_id").alias("item"),
        "rating",
    )


def screen_ratings(ratings: DataFrame, min_user: int = DEFAULT_MIN_USER,
                   min_item: int = DEFAULT_MIN_ITEM) -> DataFrame:
    """Training interactions: active users first, then popular movies among what remains."""
    return to_interactions(ratings_of_popular_movies(ratings_of_active_users(ratings, min_user), min_item))


def screening_counts(ratings: DataFrame, min_user: int = DEFAULT_MIN_USER,
                     min_item: int = DEFAULT_MIN_ITEM) -> DataFrame:
    """Row counts before screening ('all') and after each step ('users', 'items').

    The counts per user and per movie already say how many rows each step keeps, so
    no screened table is built or read to be counted.
    """
    per_user = materialize(ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")), "rows_per_user")
    active = per_user.where(F.col("user_id").isNotNull() & (F.col("n") >= min_user))
    kept = ratings.join(active.select("user_id"), "user_id", "left_semi")
    popular = popular_movies(kept.where(F.col("m_id").isNotNull()), min_item)

    def staged(counts: DataFrame, stage: str) -> DataFrame:
        return counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n")).select(F.lit(stage).alias("stage"), "n")

    return staged(per_user, "all").unionByName(staged(active, "users")).unionByName(staged(popular, "items"))
