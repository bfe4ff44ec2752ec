"""Streaming ingest: ratings, per-movie counts, comment ratings and the crawled catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cinerank import schemas
from cinerank.operators import pages

# Final state of the per-movie counts, stated over the whole export (DuckDB).
MOVIE_RATING_COUNTS_SQL = """
SELECT movie_id, count(DISTINCT rating_id) AS n, max(loaded_at) AS last_loaded_at
FROM bulk_ratings GROUP BY movie_id"""


def _source(spark: SparkSession, landing_dir: str, schema, max_files_per_trigger: int) -> DataFrame:
    """Parquet files landing in ``landing_dir``, oldest first, with a declared schema."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
            .option("latestFirst", False).parquet(landing_dir))


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")


def unique_rating_events(stream: DataFrame) -> DataFrame:
    """One row per rating_id of a stream of export rows, however late a row arrives.

    Every rating_id seen stays in state; for large streams keep that state on
    disk with Spark's RocksDB state store.
    """
    return stream.dropDuplicates(["rating_id"])


def ingest_ratings(spark: SparkSession, landing_dir: str, users: DataFrame, table_dir: str, checkpoint_dir: str,
                   max_files_per_trigger: int = 100, available_now: bool = True) -> StreamingQuery:
    """Stream export rows into the ratings table: one row per rating_id, user keys resolved.

    Seen rating_ids live in the query's state (see :func:`unique_rating_events`),
    so a re-sent copy in a later batch adds nothing; the file sink commits each
    batch exactly once.  Users are a static table joined to every micro-batch;
    null keys match nothing.
    """
    stream = _source(spark, landing_dir, schemas.BULK_RATINGS, max_files_per_trigger)
    events = stream.select("rating_id", "user_md5", "movie_id", "rating", "loaded_at")
    unique = unique_rating_events(events).drop("loaded_at")
    resolved = unique.join(users.select("user_md5", "user_id"), "user_md5", "left").select(
        "rating_id", F.col("user_id").cast("int").alias("user_id"), F.col("movie_id").alias("m_id"),
        F.col("rating").cast("int").alias("rating"),
    )
    writer = resolved.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, available_now).start(table_dir)


def movie_rating_counts(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                        max_files_per_trigger: int = 100, available_now: bool = True) -> StreamingQuery:
    """Running count of distinct rating_ids and latest ``loaded_at`` per movie.

    The counts live in the query's state (one row per movie); after each batch
    the whole result replaces the table.
    """
    stream = _source(spark, landing_dir, schemas.BULK_RATINGS, max_files_per_trigger)
    counts = (
        unique_rating_events(stream.select("rating_id", "movie_id", "loaded_at"))
        .groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("n"), F.max("loaded_at").alias("last_loaded_at"))
    )

    def publish(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table_dir)

    writer = counts.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, available_now).start()


def scrape_comment_pages(spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_dir: str,
                         max_files_per_trigger: int = 100, available_now: bool = True) -> StreamingQuery:
    """Extract comment ratings from comment pages as they land; each page is processed once."""
    stream = _source(spark, landing_dir, schemas.COMMENT_PAGES, max_files_per_trigger)
    rows = pages.comment_ratings(stream)
    writer = rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, available_now).start(output_dir)


def catalog_updates(spark: SparkSession, landing_dir: str, table_dir: str, rejects_dir: str, checkpoint_dir: str,
                    max_files_per_trigger: int = 100, available_now: bool = True) -> list[StreamingQuery]:
    """Keep the crawled catalog current as listing responses land.

    Two queries share the parsed stream: rejected pages go to an exactly-once
    file sink; subjects update per-id state holding the copy with the latest
    ``fetched_at`` (then higher page_id, then lower pos), and each batch
    replaces the catalog table with the whole state.
    """
    stream = _source(spark, landing_dir, schemas.LISTING_PAGES, max_files_per_trigger)
    parsed = pages.parse_listing_pages(stream)
    rejects = pages.rejected_pages(parsed)
    rejects_writer = (rejects.writeStream.format("parquet").outputMode("append")
                      .option("checkpointLocation", f"{checkpoint_dir}/rejects"))
    numbered = pages.with_movie_id(pages.listed_subjects(parsed, keep_fetched_at=True))
    best = pages.latest_copy_per_id(numbered.where(F.col("m_id").isNotNull()))

    def publish(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table_dir)

    catalog_writer = (best.writeStream.outputMode("complete").foreachBatch(publish)
                      .option("checkpointLocation", f"{checkpoint_dir}/catalog"))
    return [
        _trigger(rejects_writer, available_now).start(rejects_dir),
        _trigger(catalog_writer, available_now).start(),
    ]
