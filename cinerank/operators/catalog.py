"""Catalog queries: combining catalogs, home page lists, who rated what."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank.storage import materialize


def combine_catalogs(crawled: DataFrame, bulk: DataFrame) -> DataFrame:
    """One row per m_id of either catalog; a crawled row wins whole (it has a real image)."""
    cols = ["m_id", "m_title", "m_img", "m_url"]
    left = crawled.select(*cols).withColumn("source", F.lit("crawled"))
    rest = bulk.select(*cols).join(crawled.select("m_id"), "m_id", "left_anti").withColumn("source", F.lit("bulk"))
    return left.unionByName(rest)


def movies_with_image(movies: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` movies with an image (empty string counts) and the smallest ids."""
    return (
        movies.where(F.col("m_img").isNotNull())
        .orderBy("m_id")
        .limit(n)
        .select("m_id", "m_title", "m_img", "m_url")
    )


def newest_movies(movies: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` highest ids, rank 1 for the highest (the ranking window sees only ``n`` rows)."""
    top = movies.select("m_id", "m_title").orderBy(F.desc("m_id")).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("m_id"))).cast("int").alias("rank"), "m_id", "m_title"
    )


def movies_by_ids(movies: DataFrame, ids) -> DataFrame:
    """``m_id, m_title`` of the given ids: a list, or a DataFrame with an ``m_id`` column."""
    if isinstance(ids, DataFrame):
        return movies.join(ids.select("m_id"), "m_id", "left_semi").select("m_id", "m_title")
    return movies.where(F.col("m_id").isin(list(ids))).select("m_id", "m_title")


def titles_of_lists(movies: DataFrame, lookups: DataFrame) -> DataFrame:
    """``lookup_id, pos, m_id, m_title`` for lists of ids (lookup_id, pos, movie_id).

    An id named twice in a list counts at its first place; ids that ``movies``
    lacks give no row.
    """
    asked = lookups.where(F.col("movie_id").isNotNull()).groupBy("lookup_id", F.col("movie_id").alias("m_id")).agg(F.min("pos").alias("pos"))
    return asked.join(movies.select("m_id", "m_title"), "m_id").select("lookup_id", "pos", "m_id", "m_title")


def movies_of_users(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per user, the ascending distinct ids of the catalog movies they rated.

    ``collect_set`` deduplicates on the map side; a list is bounded by the catalog.
    """
    rated = users_of_movies(ratings, movies)
    return rated.groupBy("user_id").agg(F.sort_array(F.collect_set("m_id")).alias("m_ids"))


def users_of_movies(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Distinct (m_id, user_id) pairs, kept flat because one movie may have very many raters.

    Both sides are written before the join, so AQE can split a movie that many users rated.
    """
    pairs = materialize(ratings.where(F.col("user_id").isNotNull()).select("m_id", "user_id").distinct(), "rated_pairs")
    return pairs.join(materialize(movies.select("m_id"), "movie_ids"), "m_id", "left_semi")


def preview(df: DataFrame, n: int = 10, order=None) -> DataFrame:
    """The first ``n`` rows by ``order`` (a top-k, so no full sort), for table previews."""
    order = order or df.columns[:1]
    return df.orderBy(*([order] if isinstance(order, str) else order)).limit(n)
