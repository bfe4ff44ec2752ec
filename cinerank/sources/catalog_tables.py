"""Tables of the session's catalog whose content is replaced in one step.

A new content is written to a folder of its own; then the table is pointed there.  Readers
see the old rows or the new ones, never an empty or half-written table, and those
that started before keep reading the old files.  Old folders stay until whoever runs the warehouse expires them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cinerank.storage import fresh_dir, shared_root


def _folder(spark: SparkSession, name: str, location: str | None) -> str:
    return fresh_dir(location or f"{shared_root(spark)}/cinerank/catalog", name.replace("`", "").replace(".", "_"))


def create_table(spark: SparkSession, name: str, columns: str, location: str | None = None) -> None:
    """Create the empty table ``name`` unless it exists; its files go to a new folder below ``location``."""
    if not spark.catalog.tableExists(name):
        path = _folder(spark, name, location)
        spark.createDataFrame([], columns).write.parquet(path)
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet LOCATION '{path}'")


def publish_bucketed(df: DataFrame, name: str, key: str, buckets: int = 64, location: str | None = None) -> DataFrame:
    """Make ``df`` the content of the table ``name``, bucketed and sorted by ``key``.

    A filter of the table on a few values of ``key`` then reads only their buckets,
    and a join on ``key`` doesn't shuffle it.  A table that exists changes in one step;
    it keeps its number of buckets, so pass the one it was created with.
    """
    spark = df.sparkSession
    path = _folder(spark, name, location)
    # The files are written under another name, which is forgotten once the table points to them.
    new = name if not spark.catalog.tableExists(name) else f"{name}_{uuid.uuid4().hex[:12]}"
    df.write.format("parquet").bucketBy(buckets, key).sortBy(key).option("path", path).saveAsTable(new)
    if new != name:
        was, now = (_bucketing(spark, t) for t in (name, new))
        spark.sql(f"DROP TABLE {new}")
        if was != now:
            raise ValueError(f"table {name} has the bucketing {was}, not {now}")
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    return spark.table(name)


def _bucketing(spark: SparkSession, name: str) -> tuple:
    """Number of buckets, bucket columns and sort columns of a table, as the catalog words them."""
    told = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
    return tuple(told.get(k) for k in ("Num Buckets", "Bucket Columns", "Sort Columns"))


def replace_rows(df: DataFrame, name: str, location: str | None = None) -> DataFrame:
    """Replace all rows of the table ``name`` by those of ``df``, matched by column name, in one step."""
    spark = df.sparkSession
    path = _folder(spark, name, location)
    fields = spark.table(name).schema.fields
    df.select(*(df[f.name].cast(f.dataType).alias(f.name) for f in fields)).write.parquet(path)
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
    spark.catalog.refreshTable(name)
    return spark.table(name)
