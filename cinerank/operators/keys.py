"""Key handling: first row per key, dense ids in a given order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_row_per_key(df: DataFrame, keys, order, columns) -> DataFrame:
    """Per value of ``keys``, the ``columns`` of the row with the smallest ``order``.

    Written as ``min(struct(order, columns...))`` so Spark aggregates partially on
    the map side: a key holding a third of all rows is reduced before the shuffle
    instead of being sorted in one task.  ``order`` must be unique within a key.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    order = [order] if isinstance(order, str) else list(order)
    packed = F.min(F.struct(*[F.col(c) for c in order + list(columns)])).alias("_first")
    return df.groupBy(*keys).agg(packed).select(*keys, *[F.col(f"_first.{c}").alias(c) for c in order + list(columns)])


def _bucket_of(col, bounds):
    """Index of the range of ``col`` among sorted ``bounds`` (a binary search as nested CASE)."""
    def search(lo: int, hi: int):
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(col <= F.lit(bounds[mid]), search(lo, mid)).otherwise(search(mid + 1, hi))
    return search(0, len(bounds))


#: Characters of a text key that decide its range, and sampled keys per range.
KEY_CHARS, SAMPLES_PER_RANGE = 256, 30


def range_bounds(df: DataFrame, column: str, n: int) -> list:
    """Up to ``n - 1`` values that cut ``column`` into ranges of about equal size.

    Numbers come from approximate quantiles.  Texts are cut at sampled keys, so keys with
    a long common start still spread over the ranges.  A few values per range reach the driver.
    """
    if n <= 1:
        return []
    if dict(df.dtypes)[column] != "string":
        probs = [i / n for i in range(1, n)]
        return sorted(set(df.agg(F.percentile_approx(column, probs, 10000).alias("q")).first()["q"] or []))
    share = min(1.0, SAMPLES_PER_RANGE * n / max(df.count(), 1))
    rows = df.select(F.substring(column, 1, KEY_CHARS).alias("key")).where("key IS NOT NULL").sample(fraction=share, seed=1)
    found = sorted((r.key for r in rows.collect()), key=lambda key: key.encode())
    return sorted({found[len(found) * i // n] for i in range(1, n)}, key=lambda key: key.encode()) if found else []


def running_totals(df: DataFrame, order, totals: dict, num_buckets: int | None = None,
                   bounds_from: DataFrame | None = None, bucket_by: str | None = None) -> DataFrame:
    """Add, per entry ``name: value`` of ``totals``, the sum of ``value`` over all rows before each row in ``order``.

    A global window would move the whole table into one task.  Instead
    the order column is cut into ``num_buckets`` ranges (``range_bounds``), sums run
    within each range by a window partitioned by range, and the totals
    of all earlier ranges are added as an offset.  The offsets form a table with one row per
    range, which is the only thing broadcast.  Every step is deterministic, so a
    recomputed partition gets the same numbers.  ``order`` (one column or a
    list) must be unique and non-null.  Ranges are cut on ``bucket_by``, a
    column that never decreases along ``order`` (by default the first
    order column).  ``bounds_from`` may name a cheaper DataFrame holding that
    column (for example the raw input before deduplication): any bounds give
    correct sums, they only need to balance the ranges.
    """
    order = [order] if isinstance(order, str) else list(order)
    bucket_by = bucket_by or order[0]
    n = num_buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = range_bounds(df if bounds_from is None else bounds_from, bucket_by, n)
    bucketed = df.select("*", _bucket_of(F.col(bucket_by), bounds).alias("_bucket"), *(v.alias(f"_{name}") for name, v in totals.items()))
    counts = bucketed.groupBy("_bucket").agg(*(F.sum(f"_{name}").alias(f"_{name}") for name in totals))
    zero = F.lit(0).cast("long")
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_bucket", *(F.coalesce(F.sum(f"_{name}").over(earlier), zero).alias(f"_{name}_offset") for name in totals))
    before = Window.partitionBy("_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    within = bucketed.select("*", *(F.coalesce(F.sum(f"_{name}").over(before), zero).alias(f"_{name}_within") for name in totals))
    placed = within.join(F.broadcast(offsets), "_bucket")
    return placed.select(*df.columns, *((F.col(f"_{name}_offset") + F.col(f"_{name}_within")).alias(name) for name in totals))


def assign_dense_ids(df: DataFrame, order, id_col: str, start=1, num_buckets: int | None = None,
                     bounds_from: DataFrame | None = None, bucket_by: str | None = None) -> DataFrame:
    """Number rows ``start, start+1, ...`` in ascending ``order`` with no gaps.

    A row's number is the count of the rows before it; see ``running_totals`` for the other
    parameters and for how this stays distributed.
    """
    start = F.lit(start) if isinstance(start, int) else start
    counted = running_totals(df, order, {"_rows_before": F.lit(1).cast("long")}, num_buckets, bounds_from, bucket_by)
    return counted.withColumn(id_col, F.col("_rows_before") + start).drop("_rows_before")
