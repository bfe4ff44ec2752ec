"""Where jobs put what they write, and how they cut lineage.

Written tables live under a shared folder.  On a cluster that folder is the one
the session names in ``spark.checkpoint.dir`` (it must be visible to every
executor); a job never falls back to a machine-local folder there.  Only a
``local[...]`` session without that setting gets a fresh scratch folder, which
is what tests and single-machine runs use.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint directory); in a
    local session with neither, creates a scratch folder and registers it as the
    checkpoint directory.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if root:
        if current is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if current is not None:
        # The context appends a random child folder; its parent is the shared root.
        return current.rstrip("/").rsplit("/", 1)[0]
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="cinerank-")
    sc.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` and ALS ``checkpointInterval`` have a directory."""
    shared_root(spark)


def dataset_root(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> str:
    """Output folder for the tables derived from one input folder.

    ``out_dir`` wins when given; otherwise a folder under the shared root keyed by
    the input folder, so two input folders never overwrite each other's tables.
    """
    if out_dir:
        return out_dir.rstrip("/")
    has_scheme = ":" in data_dir.split("/", 1)[0]  # hdfs://..., s3a://..., file:/...
    source = data_dir if has_scheme else os.path.abspath(data_dir)
    key = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{shared_root(spark)}/cinerank/{key}"


def fresh_dir(parent: str, prefix: str) -> str:
    """A new, unique child path of ``parent`` (not created)."""
    return f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by=None) -> DataFrame:
    """Write ``df`` as parquet at ``path`` and return the table read back.

    Reading back cuts the lineage: later steps scan the written files instead of
    recomputing the plan.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


class RowCounts:
    """Counts of rows taken while a table is written, so that it isn't read again for them.

    Pass the table's rows through :meth:`watch` as the last step before the write;
    afterwards :meth:`get` gives ``rows`` and one number per condition.  Only that
    last stage of a job counts each row once even if an executor is lost.
    """

    def __init__(self, **conditions: Column):
        self._seen = Observation()
        self._counts = [F.count(F.lit(1)).alias("rows"), *(F.count(F.when(c, 1)).alias(name) for name, c in conditions.items())]

    def watch(self, df: DataFrame) -> DataFrame:
        return df.observe(self._seen, *self._counts)

    def get(self) -> dict[str, int]:
        return dict(self._seen.get)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (any Hadoop-supported scheme)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder this job created earlier in the same run (staging data)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)


def materialize(df: DataFrame, name: str = "table", compression: str | None = None) -> DataFrame:
    """Write ``df`` once as parquet in a new folder under the shared root and return it read back.

    For large intermediates that a plan reads several times: parquet is
    compressed and columnar (later reads prune columns) and gives the planner
    real sizes, unlike an RDD checkpoint.  Each call gets its own folder, so a
    DataFrame returned earlier never sees its files replaced.  ``compression`` names
    another codec than the session's, for columns that take much space.
    """
    spark = df.sparkSession
    path = fresh_dir(f"{shared_root(spark)}/cinerank/_materialized", name)
    writer = df.write if compression is None else df.write.option("compression", compression)
    writer.parquet(path)
    return spark.read.parquet(path)
