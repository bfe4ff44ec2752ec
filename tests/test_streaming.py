"""Streaming jobs on invented landing files: dedup across batches, restart from the checkpoint."""

import datetime as dt

from cinerank.schemas import BULK_RATINGS, COMMENT_PAGES
from cinerank.streaming import jobs


def _ratings_file(spark, rows, landing):
    spark.createDataFrame(rows, BULK_RATINGS).coalesce(1).write.mode("append").parquet(landing)


def _row(rating_id, user_md5, movie_id, rating, minute):
    t = dt.datetime(2020, 6, 1, 0, minute)
    return (rating_id, user_md5, movie_id, rating, t, t)


def test_ratings_stream_dedups_across_batches_and_resumes(spark, out_dir):
    # Invented export rows: rating 2 is re-sent in the second file, one key is unknown, one null.
    users = spark.createDataFrame([(1, "Ann", "k1"), (2, "Bo", "k2")], "user_id int, nickname string, user_md5 string")
    landing, table, ck = f"{out_dir}/landing", f"{out_dir}/ratings", f"{out_dir}/ck"
    _ratings_file(spark, [_row(1, "k1", 10, 5, 1), _row(2, "k2", 11, None, 2)], landing)
    jobs.ingest_ratings(spark, landing, users, table, ck).awaitTermination()
    assert spark.read.parquet(table).count() == 2
    _ratings_file(spark, [_row(2, "k2", 11, None, 2), _row(3, "zz", 10, 0, 3), _row(4, None, 12, 4, 4)], landing)
    jobs.ingest_ratings(spark, landing, users, table, ck).awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(table).collect())
    assert got == [(1, 1, 10, 5), (2, 2, 11, None), (3, None, 10, 0), (4, None, 12, 4)]


def test_movie_counts_stream_counts_distinct_ratings(spark, out_dir):
    landing, table, ck = f"{out_dir}/landing", f"{out_dir}/counts", f"{out_dir}/ck"
    _ratings_file(spark, [_row(1, "k1", 10, 5, 1), _row(2, "k2", 10, None, 2)], landing)
    jobs.movie_rating_counts(spark, landing, table, ck).awaitTermination()
    _ratings_file(spark, [_row(2, "k2", 10, None, 2), _row(3, "k3", 11, 0, 9)], landing)
    jobs.movie_rating_counts(spark, landing, table, ck).awaitTermination()
    got = sorted((r.movie_id, r.n, r.last_loaded_at.minute) for r in spark.read.parquet(table).collect())
    assert got == [(10, 2, 2), (11, 1, 9)]


def test_comment_page_stream_processes_each_page_once(spark, out_dir):
    # Invented comment page with one comment.
    html = ('<div class="comment"><h3><span class="comment-vote">1</span><span class="comment-info">'
            '<a href="https://example.test/people/u1/">Ann</a><span>seen</span>'
            '<span class="allstar30 rating"></span></span></h3></div>')
    t = dt.datetime(2020, 6, 1)
    landing, out, ck = f"{out_dir}/landing", f"{out_dir}/scraped", f"{out_dir}/ck"
    page = [(1, 10, "comments", 0, t, html)]
    spark.createDataFrame(page, COMMENT_PAGES).write.mode("append").parquet(landing)
    jobs.scrape_comment_pages(spark, landing, out, ck).awaitTermination()
    jobs.scrape_comment_pages(spark, landing, out, ck).awaitTermination()
    got = [tuple(r) for r in spark.read.parquet(out).collect()]
    assert got == [(1, 0, 10, "Ann", "u1", 30)]
