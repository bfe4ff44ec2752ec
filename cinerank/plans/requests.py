"""Answers for the web page: titles of requested ids, and movies for the users who asked."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinerank import storage
from cinerank.models import factors, recommend
from cinerank.operators import catalog
from cinerank.plans import crawl
from cinerank.sources.tables import read_input

DEFAULT_MODEL = "als_model_2020_12_14"

# --- Expected results as DuckDB SQL -------------------------------------------------------------

LOOKED_UP_TITLES_SQL = "WITH " + crawl.COMBINED_CATALOG_SQL + """
SELECT l.lookup_id, min(l.pos) AS pos, c.m_id, any_value(c.m_title) AS m_title
FROM title_lookups l JOIN combined c ON c.m_id = l.movie_id GROUP BY l.lookup_id, c.m_id"""

PAGE_ANSWERS_SQL = "WITH " + crawl.COMBINED_CATALOG_SQL + f""",
uf AS (SELECT user_id, features FROM user_factors WHERE model_name = '{DEFAULT_MODEL}'),
itf AS (SELECT item_id, features FROM item_factors WHERE model_name = '{DEFAULT_MODEL}'),
asked AS (SELECT request_id, user_id, coalesce(num, 10) AS n FROM page_requests),
scores AS (SELECT uf.user_id, itf.item_id,
                  CAST(list_dot_product(CAST(uf.features AS DOUBLE[]), CAST(itf.features AS DOUBLE[])) AS FLOAT) AS score
           FROM uf, itf),
best AS (SELECT user_id, item_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS rank FROM scores),
liked AS (SELECT movie_id, row_number() OVER (ORDER BY count(DISTINCT rating_id) DESC, movie_id) AS rank
          FROM bulk_ratings GROUP BY movie_id),
answers AS (
  SELECT a.request_id, b.rank, b.item_id AS m_id, 'model' AS source
  FROM asked a JOIN best b ON b.user_id = a.user_id AND b.rank <= a.n
  UNION ALL
  SELECT a.request_id, l.rank, l.movie_id, 'popular' FROM asked a JOIN liked l ON l.rank <= a.n
  WHERE a.user_id IS NULL OR a.user_id NOT IN (SELECT user_id FROM uf))
SELECT request_id, CAST(rank AS INTEGER) AS rank, m_id, m_title, answers.source FROM answers JOIN combined USING (m_id)"""


def _titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids and titles of the combined catalog, written once so that joins to them can split hot ids."""
    return storage.materialize(crawl.combined_movies(spark, data_dir).select("m_id", "m_title"), "titles")


def movies_by_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles for every requested list of movie ids; ``pos`` keeps the order of the list."""
    lookups = read_input(spark, data_dir, "title_lookups", ["lookup_id", "pos", "movie_id"])
    return catalog.titles_of_lists(_titles(spark, data_dir), lookups)


def answer_page_requests(spark: SparkSession, data_dir: str, model_name: str = DEFAULT_MODEL,
                         default_n: int = 10) -> DataFrame:
    """The movies shown for every page request: the model's for users it knows, popular ones for others.

    Only users who made a request are scored, each once, for the longest list
    that any request asks for; shorter lists are its beginning.  Movies missing
    from the catalog vanish and leave a gap in the ranks.
    """
    requests = read_input(spark, data_dir, "page_requests", ["request_id", "user_id", "num"]).select(
        "request_id", "user_id", F.coalesce("num", F.lit(default_n)).alias("n")
    ).where(F.col("n") > 0)
    users, items = factors.model_sides(
        read_input(spark, data_dir, "user_factors"), read_input(spark, data_dir, "item_factors"), model_name
    )
    longest = requests.agg(F.max("n")).first()[0] or 0
    asked = storage.materialize(
        users.join(requests.select(F.col("user_id").alias("id")).distinct(), "id", "left_semi"), "asking_users"
    )
    best = storage.materialize(recommend.recommend_top_n(asked, items, longest), "answers")
    known = (
        requests.join(best, "user_id").where(F.col("rank") <= F.col("n"))
        .select("request_id", "rank", F.col("item_id").cast("bigint").alias("m_id"), F.lit("model").alias("source"))
    )

    rated = read_input(spark, data_dir, "bulk_ratings", ["movie_id", "rating_id"]).distinct()
    top = rated.groupBy("movie_id").count().orderBy(F.desc("count"), "movie_id").limit(longest)
    popular = top.select(
        F.row_number().over(Window.orderBy(F.desc("count"), "movie_id")).alias("rank"), F.col("movie_id").alias("m_id")
    )
    unnamed = requests.where(F.col("user_id").isNull())
    unknown = requests.where(F.col("user_id").isNotNull()).join(asked.select(F.col("id").alias("user_id")), "user_id", "left_anti")
    others = (
        unknown.select("request_id", "n").unionByName(unnamed.select("request_id", "n"))
        .select("request_id", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("rank"))
        .join(popular, "rank").select("request_id", "rank", "m_id", F.lit("popular").alias("source"))
    )
    answers = known.unionByName(others).join(_titles(spark, data_dir), "m_id")
    return answers.select("request_id", F.col("rank").cast("int"), "m_id", "m_title", "source")
