"""What a crawl still has to fetch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators import pages
from cinerank.plans import crawl
from cinerank.sources.tables import read_input

# Expected result as DuckDB SQL.
PAGES_LEFT_SQL = f"""
WITH {crawl.LISTING_SUBJECTS_SQL}, {crawl.COMMENT_RATINGS_CTE},
planned_lists AS ({crawl.LISTING_URLS_SQL}), planned_comments AS ({crawl.COMMENT_URLS_SQL}),
lists AS (SELECT tag, page_start FROM planned_lists UNION SELECT tag, page_start FROM listing_pages)
SELECT 'listing' AS kind, l.tag, CAST(NULL AS BIGINT) AS m_id, l.page_start AS start,
       replace(replace('{pages.LISTING_URL_TEMPLATE}', '{{tag}}', url_encode(l.tag)), '{{start}}', CAST(l.page_start AS VARCHAR)) AS url, count(p.page_id) AS n_failed
FROM lists l LEFT JOIN listing_pages p ON p.tag = l.tag AND p.page_start = l.page_start
GROUP BY l.tag, l.page_start HAVING count(*) FILTER (p.page_id IN (SELECT page_id FROM valid)) = 0
UNION ALL
SELECT 'comments', NULL, c.m_id, c.start, c.url, count(p.page_id)
FROM planned_comments c LEFT JOIN comment_pages p ON p.kind = 'comments' AND p.m_id = c.m_id AND p.page_start = c.start
GROUP BY c.m_id, c.start, c.url HAVING count(*) FILTER (p.page_id IN (SELECT page_id FROM comment_rows)) = 0"""


def resume_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listing and comment page that is planned or was tried and has no usable response yet.

    A listing response is usable if its JSON has a subjects array, even an empty one; a
    comment page if it shows a comment.  ``n_failed`` counts the useless responses so far.
    """
    listing = read_input(spark, data_dir, "listing_pages", ["page_id", "fetched_at", "body", "tag", "page_start"])
    tried = pages.parse_listing_pages(listing, keep=["tag", "page_start"]).groupBy("tag", "page_start").agg(
        F.count("*").alias("n_failed"), F.count_if(F.col("reason").isNull()).alias("n_usable")
    )
    planned = crawl.plan_listing_pages(spark, data_dir).select("tag", "page_start", F.lit(0).cast("long").alias("n_failed"), F.lit(0).cast("long").alias("n_usable"))
    lists = planned.unionByName(tried).groupBy("tag", "page_start").agg(F.sum("n_failed").alias("n_failed"), F.sum("n_usable").alias("n_usable"))
    open_lists = lists.where("n_usable = 0").select(
        F.lit("listing").alias("kind"), "tag", F.lit(None).cast("long").alias("m_id"), F.col("page_start").cast("int").alias("start"), pages.listing_url().alias("url"), "n_failed"
    )

    fetched = read_input(spark, data_dir, "comment_pages", ["m_id", "kind", "page_start", "html"]).where("kind = 'comments'")
    shown = F.size(pages.elements_of_class(F.col("html"), "span", "comment-info"))
    seen = fetched.groupBy("m_id", F.col("page_start").alias("start")).agg(F.count("*").alias("n_failed"), F.count_if(shown > 0).alias("n_usable"))
    comments = crawl.plan_comment_pages(spark, data_dir).join(seen, ["m_id", "start"], "left").where(F.coalesce("n_usable", F.lit(0)) == 0)
    return open_lists.unionByName(comments.select(
        F.lit("comments").alias("kind"), F.lit(None).cast("string").alias("tag"), "m_id", "start", "url", F.coalesce("n_failed", F.lit(0)).cast("long").alias("n_failed")
    ))
