"""Incremental maintenance of written tables: new users after existing ids, upserts by key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank import storage
from cinerank.operators.ingest import first_named_rows
from cinerank.operators.keys import assign_dense_ids, first_row_per_key


def new_users(existing: DataFrame, batch_export: DataFrame) -> DataFrame:
    """Users of a later export batch that the table lacks, numbered after its maximum id.

    Batch rules are those of the first load (null keys dropped, first row per key,
    unnamed users dropped); keys already in ``existing`` are skipped, so applying
    the same batch twice adds nothing.
    """
    fresh = first_named_rows(batch_export).join(existing.select("user_md5"), "user_md5", "left_anti")
    top = existing.agg(F.max("user_id")).first()[0] or 0
    numbered = assign_dense_ids(fresh, "row_no", "user_id", start=int(top) + 1,
                                bounds_from=batch_export.select("row_no"))
    return numbered.select(
        F.col("user_id").cast("int").alias("user_id"), F.col("user_nickname").alias("nickname"), "user_md5"
    )


def append_new_users(table_path: str, batch_export: DataFrame) -> DataFrame:
    """Merge a users batch into the users table at ``table_path``: append only new users."""
    spark = batch_export.sparkSession
    existing = spark.read.parquet(table_path)
    new_users(existing, batch_export).write.mode("append").parquet(table_path)
    return spark.read.parquet(table_path)


RANGE_COL = "id_range"
#: Keys in one range: some hundred MB of ratings.  Widen it for tables that would have over some ten thousand ranges.
DEFAULT_WIDTH = 1 << 24
WIDTH_MARKER = "_width"  # hidden from parquet reads (leading underscore)


def with_range(df: DataFrame, key: str, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Add the range of the whole-number ``key`` (the table's partition column); rows without a key are in range 0."""
    return df.withColumn(RANGE_COL, F.coalesce(F.floor(F.col(key) / width).cast("long"), F.lit(0)))


def table_width(spark, path: str) -> int | None:
    """The width of the ranges a keyed table was written with, or None when it has no record."""
    if not storage.path_exists(spark, f"{path.rstrip('/')}/{WIDTH_MARKER}"):
        return None
    return int(spark.read.text(f"{path.rstrip('/')}/{WIDTH_MARKER}").first()[0])


def write_keyed_table(df: DataFrame, path: str, key: str, width: int = DEFAULT_WIDTH,
                      counts: storage.RowCounts | None = None) -> DataFrame:
    """Write a table partitioned by ranges of ``width`` values of ``key``; returns it read back without the range.

    Exports number their rows in order of arrival, so a later batch falls into the
    last ranges, apart from the rows that it sends again.  The rebalance hint
    clusters rows by range and lets AQE split large ranges and merge small ones, so
    each range gets a few well-sized files.  ``counts`` counts the rows on their way.
    """
    spark = df.sparkSession
    spread = with_range(df, key, width).hint("rebalance", RANGE_COL)
    if counts is not None:
        spread = counts.watch(spread)
    spread.write.mode("overwrite").partitionBy(RANGE_COL).parquet(path)
    record = spark.createDataFrame([(str(width),)], "value string").coalesce(1)
    record.write.mode("overwrite").text(f"{path.rstrip('/')}/{WIDTH_MARKER}")
    return read_keyed_table(spark, path)


def read_keyed_table(spark, path: str) -> DataFrame:
    return spark.read.parquet(path).drop(RANGE_COL)


def upsert_by_key(batch: DataFrame, path: str, key: str) -> DataFrame:
    """Upsert ``batch`` into the table that ``write_keyed_table`` wrote at ``path``: rows with a known key replace it.

    Only the ranges the batch touches are read (their list, at most one integer per
    range, becomes a partition filter of the scan) and rewritten (dynamic partition
    overwrite).  The merged ranges are staged in a folder of their own first, because
    a table cannot be overwritten while the same job reads it.  Merging the same batch
    again gives the same table, if all its rows have a key.
    A key that the batch holds more than once is stored once, as the row whose
    other columns sort first; rows without a key are always added.
    A table without a recorded width is an error, since keys could land in the wrong ranges.
    """
    spark = batch.sparkSession
    width = table_width(spark, path)
    if width is None:
        raise ValueError(f"table at {path} has no recorded ranges; write it with write_keyed_table")
    # Written once, since its ranges, its keys and its rows are each read on their own.
    keyed = with_range(storage.materialize(batch, "batch"), key, width)
    touched = sorted(r[0] for r in keyed.select(RANGE_COL).distinct().collect())
    if not touched:
        return read_keyed_table(spark, path)
    existing = spark.read.parquet(path).where(F.col(RANGE_COL).isin(touched))
    others = [c for c in keyed.columns if c != key]
    sent = first_row_per_key(keyed.where(F.col(key).isNotNull()), key, others, [])
    merged = existing.join(keyed.select(key), key, "left_anti").unionByName(sent).unionByName(keyed.where(F.col(key).isNull()))
    staging = storage.fresh_dir(path.rstrip("/") + "_staging", "merge")
    merged.hint("rebalance", RANGE_COL).write.partitionBy(RANGE_COL).parquet(staging)
    (spark.read.parquet(staging).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(RANGE_COL).parquet(path))
    storage.remove_own_dir(spark, staging)
    return read_keyed_table(spark, path)
