"""One ratings table from the export, the crawled comment pages and the scraped CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank import storage
from cinerank.operators.keys import assign_dense_ids
from cinerank.plans import bulk_load, crawl

# Expected result as DuckDB SQL.
ALL_RATINGS_SQL = f"""
WITH loaded AS ({bulk_load.LOADED_RATINGS_SQL}), known AS ({bulk_load.LOADED_USERS_SQL}),
crawled_rows AS ({crawl.CRAWLED_RATINGS_SQL}), csv_rows AS ({crawl.SCRAPED_CSV_ROWS_SQL}),
site AS (
  SELECT 'crawled' AS source, username, m_id, rating FROM crawled_rows
  UNION ALL
  SELECT 'scraped', username, m_id, arg_max(rating, line_id) FROM csv_rows
  WHERE rating IS NOT NULL AND (username, m_id) NOT IN (SELECT (username, m_id) FROM crawled_rows) GROUP BY username, m_id),
accounts AS (
  SELECT username, row_number() OVER (ORDER BY encode(username)) + (SELECT coalesce(max(user_id), 0) FROM known) AS user_id
  FROM (SELECT DISTINCT username FROM site))
SELECT 'bulk' AS source, rating_id, user_id, m_id, CAST(rating AS DOUBLE) AS rating FROM loaded
UNION ALL
SELECT source, NULL, CAST(accounts.user_id AS INTEGER), m_id, rating / 10.0 FROM site JOIN accounts USING (username)"""


def combine_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write all ratings on the export's scale of 1 to 5 into ``combined_ratings``.

    Site accounts can't be matched with the export's users, so they are numbered behind them, in
    order of their names.  An account's rating of a movie counts once: the crawled one if
    there is one, else the last scraped line.  Loading a source again changes nothing.
    """
    root = storage.dataset_root(spark, data_dir, out_dir)
    users = bulk_load.users_from_exports(spark, data_dir)
    last_id = users.agg(F.max("user_id")).first()[0] or 0
    crawled = crawl.load_crawled_ratings(spark, data_dir, out_dir)
    scraped = crawl.read_scraped_ratings(spark, data_dir, out_dir).where("rating IS NOT NULL")
    one = lambda df, source, order: df.select("username", "m_id", F.struct(F.lit(source == "crawled").alias("first"), order.alias("order"), "rating", F.lit(source).alias("source")).alias("r"))
    found = one(crawled, "crawled", F.lit(0).cast("long")).unionByName(one(scraped, "scraped", F.col("line_id")))
    accounts = storage.materialize(found.groupBy("username", "m_id").agg(F.max("r").alias("r")), "account_ratings")
    numbered = storage.materialize(assign_dense_ids(accounts.select("username").distinct(), "username", "user_id", start=last_id + 1), "account_ids")
    site = accounts.join(numbered, "username").select(
        "r.source", F.lit(None).cast("long").alias("rating_id"), F.col("user_id").cast("int").alias("user_id"), "m_id", (F.col("r.rating") / 10.0).cast("double").alias("rating")
    )
    bulk = bulk_load.ratings_from_exports(spark, data_dir).select(F.lit("bulk").alias("source"), "rating_id", "user_id", "m_id", F.col("rating").cast("double").alias("rating"))
    return storage.write_table(bulk.unionByName(site), f"{root}/combined_ratings")
