"""Crawl jobs against expected-result SQL over the same tables."""

import pytest

from cinerank.plans import crawl
from tests.conftest import assert_same_rows

CASES = [
    (crawl.flatten_listing_pages, crawl.LISTING_SUBJECTS_FLAT_SQL, True),
    (crawl.ingest_catalog, crawl.INGESTED_CATALOG_SQL, True),
    (crawl.combine_catalogs, crawl.COMBINED_MOVIES_SQL, True),
    (crawl.home_page_movies, crawl.HOME_PAGE_MOVIES_SQL, False),
    (crawl.newest_movies, crawl.NEWEST_MOVIES_SQL, False),
    (crawl.unwrap_browser_listing_pages, crawl.BROWSER_JSON_TEXT_SQL, False),
    (crawl.plan_listing_pages, crawl.LISTING_URLS_SQL, False),
    (crawl.archive_raw_pages, crawl.ARCHIVED_PAGES_SQL, True),
    (crawl.comment_counts, crawl.COMMENT_COUNTS_SQL, False),
    (crawl.plan_comment_pages, crawl.COMMENT_URLS_SQL, False),
    (crawl.scrape_comment_ratings, crawl.COMMENT_RATINGS_SQL, True),
    (crawl.read_scraped_ratings, crawl.SCRAPED_CSV_ROWS_SQL, True),
    (crawl.rebuild_catalog_from_archive, crawl.INGESTED_CATALOG_SQL, True),
]


@pytest.mark.parametrize("job,sql,writes", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, which, job, sql, writes, out_dir):
    data_dir = request.getfixturevalue(which)
    df = job(spark, data_dir, out_dir=out_dir) if writes else job(spark, data_dir)
    assert_same_rows(df, data_dir, sql)
