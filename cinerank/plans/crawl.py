"""Crawl-side jobs: listing responses -> catalog, comment pages -> ratings, fetch plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinerank import storage
from cinerank.operators import catalog, pages
from cinerank.operators.keys import assign_dense_ids
from cinerank.plans import bulk_load
from cinerank.sources import files
from cinerank.sources.tables import read_input

# --- Expected results as DuckDB SQL -------------------------------------------------------------

_DECODE = "replace(replace(replace(replace(replace({x}, '&lt;', '<'), '&gt;', '>'), '&quot;', '\"'), '&#39;', ''''), '&amp;', '&')"

LISTING_SUBJECTS_SQL = """
texts AS (
  SELECT page_id, fetched_at,
         CASE WHEN ltrim(body) LIKE '<%' AND regexp_matches(body, '<pre(\\s[^>]*)?>(?s:.*?)</pre>')
              THEN """ + _DECODE.format(x="regexp_extract(body, '(?s)<pre(?:\\s[^>]*)?>(.*?)</pre>', 1)") + """
              ELSE body END AS t
  FROM listing_pages),
valid AS (
  SELECT page_id, fetched_at, CAST(t AS JSON) AS j FROM texts
  WHERE json_valid(t) AND trim(t) LIKE '{%' AND trim(t) LIKE '%}'
    AND json_type(CAST(t AS JSON), '$.subjects') = 'ARRAY'),
positions AS (
  SELECT page_id, fetched_at, j, unnest(range(CAST(json_array_length(j, '$.subjects') AS BIGINT))) AS i FROM valid),
subjects AS (
  SELECT page_id, fetched_at, CAST(i AS INTEGER) AS pos,
         json_extract_string(j, '$.subjects[' || i || '].id') AS id,
         json_extract_string(j, '$.subjects[' || i || '].rate') AS rate,
         json_extract_string(j, '$.subjects[' || i || '].title') AS title,
         json_extract_string(j, '$.subjects[' || i || '].url') AS url,
         json_extract_string(j, '$.subjects[' || i || '].cover') AS cover,
         CAST(json_extract(j, '$.subjects[' || i || '].cover_x') AS BIGINT) AS cover_x,
         CAST(json_extract(j, '$.subjects[' || i || '].cover_y') AS BIGINT) AS cover_y,
         CAST(json_extract(j, '$.subjects[' || i || '].playable') AS BOOLEAN) AS playable,
         CAST(json_extract(j, '$.subjects[' || i || '].is_new') AS BOOLEAN) AS is_new
  FROM positions)"""

LISTING_SUBJECTS_FLAT_SQL = "WITH " + LISTING_SUBJECTS_SQL + """
SELECT page_id, pos, id, rate, title, url, cover, cover_x, cover_y, playable, is_new FROM subjects"""

CRAWLED_CATALOG_SQL = LISTING_SUBJECTS_SQL + """,
crawled AS (
  SELECT m_id, title AS m_title, cover AS m_img, url AS m_url FROM (
    SELECT CAST(id AS BIGINT) AS m_id, title, cover, url,
           row_number() OVER (PARTITION BY CAST(id AS BIGINT)
                              ORDER BY fetched_at DESC, page_id DESC, pos ASC) AS k
    FROM subjects WHERE regexp_full_match(id, '[0-9]+') AND TRY_CAST(id AS BIGINT) IS NOT NULL) s
  WHERE k = 1)"""

INGESTED_CATALOG_SQL = "WITH " + CRAWLED_CATALOG_SQL + " SELECT * FROM crawled"

COMBINED_CATALOG_SQL = CRAWLED_CATALOG_SQL + "," + bulk_load.MOVIES_TABLE_SQL + """,
combined AS (
  SELECT m_id, m_title, m_img, m_url, 'crawled' AS source FROM crawled
  UNION ALL
  SELECT m_id, m_title, m_img, m_url, 'bulk' FROM movies WHERE m_id NOT IN (SELECT m_id FROM crawled))"""

COMBINED_MOVIES_SQL = "WITH " + COMBINED_CATALOG_SQL + " SELECT * FROM combined"

HOME_PAGE_MOVIES_SQL = "WITH " + COMBINED_CATALOG_SQL + """
SELECT m_id, m_title, m_img, m_url FROM combined WHERE m_img IS NOT NULL ORDER BY m_id LIMIT 10"""

NEWEST_MOVIES_SQL = "WITH " + COMBINED_CATALOG_SQL + """
SELECT CAST(row_number() OVER (ORDER BY m_id DESC) AS INTEGER) AS rank, m_id, m_title
FROM (SELECT m_id, m_title FROM combined ORDER BY m_id DESC LIMIT 10) t"""

BROWSER_JSON_TEXT_SQL = """
SELECT page_id, """ + _DECODE.format(x="regexp_extract(body, '(?s)<pre(?:\\s[^>]*)?>(.*?)</pre>', 1)") + """ AS json_text
FROM listing_pages WHERE regexp_matches(body, '<pre(\\s[^>]*)?>(?s:.*?)</pre>')"""

LISTING_URLS_SQL = """
SELECT tag, CAST(s AS INTEGER) AS page_start,
       replace(replace('""" + pages.LISTING_URL_TEMPLATE + """', '{tag}', url_encode(tag)),
               '{start}', CAST(s AS VARCHAR)) AS url
FROM (SELECT DISTINCT tag FROM listing_pages WHERE tag IS NOT NULL) t, range(0, 200, 20) r(s)"""

ARCHIVED_PAGES_SQL = "SELECT page_id, CAST(fetched_at AS DATE) AS fetch_day, body FROM listing_pages"

COMMENT_COUNTS_CTE = """
counts AS (
  SELECT page_id, m_id, fetched_at,
         TRY_CAST(NULLIF(regexp_extract(
           regexp_extract(
             regexp_extract(html, '(?s)\\sid="comments-section".*?<h2\\b[^>]*>(.*?)</h2>', 1),
             '(?s)<a\\b[^>]*>(.*?)</a>', 1),
           '[0-9]+', 0), '') AS BIGINT) AS comment_count
  FROM comment_pages WHERE kind = 'subject')"""

COMMENT_COUNTS_SQL = "WITH " + COMMENT_COUNTS_CTE + " SELECT * FROM counts"

COMMENT_URLS_SQL = "WITH " + COMMENT_COUNTS_CTE + """,
latest AS (
  SELECT m_id, comment_count AS n FROM (
    SELECT *, row_number() OVER (PARTITION BY m_id ORDER BY fetched_at DESC, page_id DESC) AS k FROM counts) c
  WHERE k = 1 AND comment_count > 0),
starts AS (SELECT m_id, unnest(range(0, n, 20)) AS s FROM latest)
SELECT m_id, CAST(s AS INTEGER) AS start,
       replace(replace('""" + pages.COMMENTS_URL_TEMPLATE + """', '{m_id}', CAST(m_id AS VARCHAR)),
               '{start}', CAST(s AS VARCHAR)) AS url
FROM starts"""

COMMENT_RATINGS_CTE = """
split_pages AS (
  SELECT page_id, m_id, string_split(html, '<span class="comment-info"') AS parts
  FROM comment_pages WHERE kind = 'comments'),
pieces AS (
  SELECT page_id, m_id, i, split_part(parts[i + 1], '</h3>', 1) AS piece
  FROM (SELECT page_id, m_id, parts, unnest(range(1, len(parts))) AS i FROM split_pages) e),
comment_rows AS (
  SELECT page_id, CAST(i - 1 AS INTEGER) AS pos, m_id,
         CASE WHEN regexp_matches(piece, '(?s)<a\\b[^>]*>.*?</a>')
              THEN """ + _DECODE.format(x="regexp_extract(piece, '(?s)<a\\b[^>]*>(.*?)</a>', 1)") + """ END AS nickname,
         string_split(NULLIF(regexp_extract(regexp_extract(piece, '(?s)<a\\b([^>]*)>', 1),
                                            '(?:^|\\s)href="([^"]*)"', 1), ''), '/')[-2] AS username,
         CASE WHEN regexp_full_match(substring(regexp_extract(piece,
                 '<[A-Za-z][^>]*?\\sclass="((?:[^"]*\\s)?rating(?:\\s[^"]*)?)"', 1), 8, 2), '[0-9]{2}')
              THEN CAST(substring(regexp_extract(piece,
                 '<[A-Za-z][^>]*?\\sclass="((?:[^"]*\\s)?rating(?:\\s[^"]*)?)"', 1), 8, 2) AS INTEGER) END AS rating
  FROM pieces)"""

COMMENT_RATINGS_SQL = "WITH " + COMMENT_RATINGS_CTE + " SELECT * FROM comment_rows"

CRAWLED_RATINGS_SQL = "WITH " + COMMENT_RATINGS_CTE + """,
named AS (SELECT c.*, p.fetched_at FROM comment_rows c JOIN comment_pages p USING (page_id)
          JOIN pieces ON pieces.page_id = c.page_id AND pieces.i = c.pos + 1
          WHERE rating IS NOT NULL AND regexp_matches(regexp_extract(piece, '(?s)<a\\b([^>]*)>', 1), '(?:^|\\s)href="[^"]*/"')),
users AS (SELECT username, arg_max(nickname, (fetched_at, page_id, pos)) AS nickname,
                 CAST(row_number() OVER (ORDER BY encode(username)) AS INTEGER) AS user_id FROM named GROUP BY username)
SELECT user_id, username, any_value(users.nickname) AS nickname, named.m_id, arg_max(rating, (fetched_at, page_id, pos)) AS rating
FROM named JOIN users USING (username) GROUP BY user_id, username, named.m_id"""

SCRAPED_CSV_ROWS_SQL = """
WITH l AS (
  SELECT line_id, file_name, string_split(line, ',') AS f FROM rating_csv_lines
  WHERE line <> '""" + pages.SCRAPED_CSV_HEADER + """')
SELECT line_id, file_name, f[1] AS nickname, f[2] AS username, CAST(f[3] AS BIGINT) AS m_id,
       CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END AS rating
FROM l
WHERE len(f) = 4 AND regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL"""


# --- Jobs ------------------------------------------------------------------------------

def _listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "listing_pages", ["page_id", "fetched_at", "body"])


def _parsed_listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every page once and write the parsed pages to the shared folder.

    Rejects, subjects and the catalog are then cheap reads of one materialised
    table instead of three parses of the raw bodies.
    """
    return storage.materialize(pages.parse_listing_pages(_listing_pages(spark, data_dir)), "listing_parsed")


def flatten_listing_pages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One record per listed subject (repeats kept); bad pages quarantined.

    Writes rejected pages (page_id, reason) to ``quarantine/listing_pages`` and
    appends the subject records as JSON lines to ``subjects_jsonl``.
    """
    root = storage.dataset_root(spark, data_dir, out_dir)
    parsed = _parsed_listing_pages(spark, data_dir)
    pages.rejected_pages(parsed).write.mode("overwrite").parquet(f"{root}/quarantine/listing_pages")
    subjects = pages.listed_subjects(parsed)
    files.append_json_lines(subjects, f"{root}/subjects_jsonl")
    return subjects


def crawled_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The crawled catalog computed from the listing pages (not written)."""
    parsed = pages.parse_listing_pages(_listing_pages(spark, data_dir))
    movies, _ = pages.crawled_catalog(pages.listed_subjects(parsed, keep_fetched_at=True))
    return movies


def ingest_catalog(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw listing pages -> crawled movies table, one row per subject id.

    Rejected pages and subjects with non-numeric ids go to the quarantine.
    """
    root = storage.dataset_root(spark, data_dir, out_dir)
    parsed = _parsed_listing_pages(spark, data_dir)
    movies, bad_ids = pages.crawled_catalog(pages.listed_subjects(parsed, keep_fetched_at=True))
    rejects = pages.rejected_pages(parsed).select(
        "page_id", F.lit(None).cast("int").alias("pos"), "reason"
    ).unionByName(bad_ids)
    rejects.write.mode("overwrite").parquet(f"{root}/quarantine/catalog")
    return storage.write_table(movies, f"{root}/movies_crawled")


def combined_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawled and bulk catalogs merged, computed (not written)."""
    return catalog.combine_catalogs(crawled_movies(spark, data_dir), bulk_load.movies_from_exports(spark, data_dir))


def combine_catalogs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the combined movies table: one row per id, crawled rows first."""
    root = storage.dataset_root(spark, data_dir, out_dir)
    return storage.write_table(combined_movies(spark, data_dir), f"{root}/movies")


def home_page_movies(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` movies with an image and the smallest ids, for the home page."""
    return catalog.movies_with_image(combined_movies(spark, data_dir), n)


def newest_movies(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` highest ids of the combined catalog, rank 1 first."""
    return catalog.newest_movies(combined_movies(spark, data_dir), n)


def unwrap_browser_listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """JSON text recovered from responses saved as browser-rendered HTML."""
    return pages.browser_json_texts(read_input(spark, data_dir, "listing_pages", ["page_id", "body"]))


def plan_listing_pages(spark: SparkSession, data_dir: str, start: int = 0, stop: int = 200, step: int = 20,
                       template: str = pages.LISTING_URL_TEMPLATE) -> DataFrame:
    """Listing URLs for every known tag and offset."""
    tags = read_input(spark, data_dir, "listing_pages", ["tag"])
    return pages.plan_listing_urls(tags, start, stop, step, template)


ARCHIVE_SCHEMA = T.StructType(
    [T.StructField("page_id", T.LongType()), T.StructField("fetched_at", T.TimestampNTZType()),
     T.StructField("body", T.StringType()), T.StructField("fetch_day", T.DateType())]
)


def archive_pages(listing: DataFrame, archive_dir: str) -> DataFrame:
    """Append pages not yet archived to a JSON-lines archive partitioned by fetch day.

    Each record keeps page_id, fetched_at and the body.  Pages already in the
    archive (by page_id) are skipped, so re-archiving adds nothing.  JSON string
    escaping keeps every body byte for byte, empty bodies and line breaks
    included.  Returns the whole archive read back.
    """
    spark = listing.sparkSession
    staged = listing.select("page_id", "fetched_at", "body", F.to_date("fetched_at").alias("fetch_day"))
    if storage.path_exists(spark, archive_dir):
        # Only the day partitions this batch writes to can hold its pages.  The
        # day list (one value per calendar day of the batch) becomes a partition
        # filter, so the archive scan reads just those days.
        days = [r[0] for r in staged.select("fetch_day").distinct().collect()]
        archived = (spark.read.schema(ARCHIVE_SCHEMA).json(archive_dir)
                    .where(F.col("fetch_day").isin(days)).select("fetch_day", "page_id"))
        staged = staged.join(archived, ["fetch_day", "page_id"], "left_anti")
    staged.write.mode("append").partitionBy("fetch_day").json(archive_dir)
    return spark.read.schema(ARCHIVE_SCHEMA).json(archive_dir).select("page_id", "fetch_day", "body")


def archive_raw_pages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Archive every fetched listing response as received, grouped by fetch day."""
    root = storage.dataset_root(spark, data_dir, out_dir)
    listing = read_input(spark, data_dir, "listing_pages", ["page_id", "fetched_at", "body"])
    return archive_pages(listing, f"{root}/archive/listing_responses")


def comment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total comment count read from each movie page's comments heading."""
    movie_pages = read_input(spark, data_dir, "comment_pages", ["page_id", "m_id", "kind", "fetched_at", "html"])
    return pages.comment_counts(movie_pages.where(F.col("kind") == "subject"))


def plan_comment_pages(spark: SparkSession, data_dir: str, page_size: int = 20,
                       template: str = pages.COMMENTS_URL_TEMPLATE) -> DataFrame:
    """Comment-page URLs per movie, one per offset below its latest comment count."""
    return pages.plan_comment_urls(comment_counts(spark, data_dir), page_size, template)


def _comment_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    pages_df = read_input(spark, data_dir, "comment_pages", ["page_id", "m_id", "kind", "html"])
    return pages_df.where(F.col("kind") == "comments")


def write_scraped_csv(ratings: DataFrame, path: str) -> None:
    """Append ratings to the scraped-ratings CSV: per page a header line, then its rows.

    Lines are clustered by page and sorted within each task, so a page's header
    precedes its rows in the same file.
    """
    lines = pages.scraped_csv_lines(ratings)
    (lines.repartition("page_id").sortWithinPartitions("page_id", "ord")
     .select("line").write.mode("append").text(path))


def scrape_comment_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Nickname, username and stars of every comment; appended to the scraped CSV."""
    root = storage.dataset_root(spark, data_dir, out_dir)
    ratings = storage.materialize(pages.comment_ratings(_comment_pages(spark, data_dir)), "comment_ratings")
    write_scraped_csv(ratings, f"{root}/scraped_ratings_csv")
    return ratings


def load_crawled_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Users and ratings tables from crawled comment pages, in the shape that training needs.

    Comments without stars or without a profile go to the quarantine with the
    reason.  Users are numbered in order of their profile names; a user's newest
    comment gives the nickname, and the newest on a movie the rating.
    """
    root = f"{storage.dataset_root(spark, data_dir, out_dir)}/crawled_ratings"
    fetched = read_input(spark, data_dir, "comment_pages", ["page_id", "m_id", "kind", "fetched_at", "html"])
    reason = F.when(F.col("rating").isNull(), "no_rating").when(~F.coalesce(F.col("profile").endswith("/"), F.lit(False)), "no_user")
    comments = storage.materialize(pages.comment_ratings(fetched, ["fetched_at", "profile"]).withColumn("reason", reason), "comments")
    storage.write_table(comments.where("reason IS NOT NULL").select("page_id", "pos", "m_id", "reason"), f"{root}/quarantine")

    newest = lambda column: F.max(F.struct("fetched_at", "page_id", "pos", column))[column].alias(column)
    good = comments.where("reason IS NULL")
    named = storage.materialize(good.groupBy("username").agg(newest("nickname")), "crawled_users")
    numbered = assign_dense_ids(named, "username", "user_id")
    users = storage.write_table(numbered.select(F.col("user_id").cast("int"), "username", "nickname"), f"{root}/users")
    rated = storage.materialize(good.groupBy("username", "m_id").agg(newest("rating")), "crawled_ratings")
    ratings = storage.write_table(rated.join(users, "username").select("user_id", "m_id", "rating"), f"{root}/ratings")
    return users.join(ratings, "user_id").select("user_id", "username", "nickname", "m_id", "rating")


def scrape_comment_ratings_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """User and stars of every comment, read by element position."""
    return pages.comment_ratings_by_position(_comment_pages(spark, data_dir))


def read_scraped_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed rows of the scraped-ratings CSV lines; malformed lines quarantined."""
    root = storage.dataset_root(spark, data_dir, out_dir)
    rows, rejects = pages.parse_scraped_csv(read_input(spark, data_dir, "rating_csv_lines"))
    rejects.write.mode("overwrite").parquet(f"{root}/quarantine/rating_csv_lines")
    return rows


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """The archived listing responses: ``page_id, fetched_at, body, fetch_day``."""
    return spark.read.schema(ARCHIVE_SCHEMA).json(archive_dir)


def rebuild_catalog_from_archive(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Archive the listing responses, then rebuild the crawled catalog from the archive alone.

    The replay parses the archived bodies with the same rules as
    ``ingest_catalog``, so the rebuilt table equals the catalog built from the
    live pages; this is how the catalog is recovered or re-derived after a rule
    change without fetching again.
    """
    root = storage.dataset_root(spark, data_dir, out_dir)
    archive_dir = f"{root}/archive/listing_responses"
    archive_raw_pages(spark, data_dir, out_dir=root)
    archived = read_archive(spark, archive_dir).select("page_id", "fetched_at", "body")
    movies, _ = pages.crawled_catalog(pages.listed_subjects(pages.parse_listing_pages(archived), keep_fetched_at=True))
    return storage.write_table(movies, f"{root}/movies_crawled_replayed")


def read_scraped_csv_files(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Typed rows and rejects of scraped-ratings CSV files (one header per page batch).

    Lines keep their file name; ``line_id`` is unique per line (taken at the
    scan, so it does not change when a task is re-run).
    """
    lines = spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("value").alias("line"),
    )
    return pages.parse_scraped_csv(lines, quoted=True)
