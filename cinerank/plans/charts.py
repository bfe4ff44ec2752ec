"""Charts of the most rated movies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinerank import storage
from cinerank.plans import crawl
from cinerank.sources.tables import read_input

# Expected result as DuckDB SQL.
WEEKLY_CHARTS_SQL = "WITH " + crawl.COMBINED_CATALOG_SQL + """,
counts AS (
  SELECT CAST(date_trunc('week', rating_time) AS DATE) AS week_start, movie_id AS m_id, count(*) AS n
  FROM (SELECT DISTINCT rating_id, movie_id, rating_time FROM bulk_ratings WHERE rating_time IS NOT NULL) r GROUP BY ALL),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY week_start ORDER BY n DESC, m_id) AS INTEGER) AS rank FROM counts),
top AS (SELECT * FROM ranked WHERE rank <= 10)
SELECT t.week_start, t.rank, t.m_id, combined.m_title, t.n, b.rank AS last_rank
FROM top t LEFT JOIN top b ON b.m_id = t.m_id AND b.week_start = t.week_start - 7 LEFT JOIN combined ON combined.m_id = t.m_id"""


def weekly_charts(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most rated movies of every week (Monday to Sunday), with their place in the week before.

    Re-sent ratings count once.  Counting per week and movie comes before the ranking, so
    each week's window sees at most one row per movie.
    """
    sent = read_input(spark, data_dir, "bulk_ratings", ["rating_id", "movie_id", "rating_time"]).where("rating_time IS NOT NULL")
    week = F.to_date(F.date_trunc("week", "rating_time")).alias("week_start")
    counts = sent.distinct().groupBy(week, F.col("movie_id").alias("m_id")).agg(F.count("*").alias("n"))
    place = F.row_number().over(Window.partitionBy("week_start").orderBy(F.desc("n"), "m_id")).cast("int")
    top = storage.materialize(counts.withColumn("rank", place).where(F.col("rank") <= n), "weekly_top")
    before = top.select(F.date_add("week_start", 7).alias("week_start"), "m_id", F.col("rank").alias("last_rank"))
    titles = crawl.combined_movies(spark, data_dir).select("m_id", "m_title")
    return top.join(before, ["week_start", "m_id"], "left").join(titles, "m_id", "left").select("week_start", "rank", "m_id", "m_title", "n", "last_rank")
