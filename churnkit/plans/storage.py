"""Where jobs keep the tables they write.

Jobs write to a folder they are given.  Convenience wrappers that are not
given one take a fresh folder under the cluster's shared
``spark.checkpoint.dir`` (read from the session); without that setting they stop
with an error, since a folder on one machine would lose data on a cluster.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach; jobs store their tables under it")
    return base.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/churnkit/{job}-{uuid.uuid4().hex[:12]}"


def stored_list(df: DataFrame, name: str) -> DataFrame:
    """``df``, usually a short list, written to a fresh shared folder and read back.

    Spark then knows its size: it broadcasts the list in joins while it is below
    ``spark.sql.autoBroadcastJoinThreshold`` and shuffles beyond that."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Store ``df`` at ``path``, in place of an earlier table.

    The new table is written beside the earlier one and takes its place once it is
    complete, so a job that fails leaves the earlier table as it was, and ``df`` may read
    it.  The earlier table moves to the folder ``_replaced`` beside it; nothing is deleted.
    """
    folder, name = path.rstrip("/").rsplit("/", 1)
    new = f"{folder}/_writing/{name}-{uuid.uuid4().hex[:12]}"
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(new)
    put_in_place(df.sparkSession, new, path)


def put_in_place(spark: SparkSession, new: str, path: str) -> None:
    """Move the complete table ``new`` to ``path``; an earlier one moves to ``_replaced`` beside it."""
    folder, name = path.rstrip("/").rsplit("/", 1)
    earlier = f"{folder}/_replaced/{name}-{uuid.uuid4().hex[:12]}"
    replaced = path_exists(spark, path)
    if replaced:
        move(spark, path, earlier)
    try:
        move(spark, new, path)
    except OSError:
        if replaced:
            move(spark, earlier, path)
        raise


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder within one file system."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    old, new = path(source), path(target)
    fs = old.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(new.getParent())
    if not fs.rename(old, new):
        raise OSError(f"{source} can't be moved to {target}")


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def same_folder(spark: SparkSession, a: str, b: str) -> bool:
    """Whether two paths name one folder, however they are written."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()

    def place(path: str) -> tuple:
        full = jvm.org.apache.hadoop.fs.Path(path)
        full = full.getFileSystem(conf).makeQualified(full).toUri().normalize()
        return full.getScheme(), full.getAuthority() or "", full.getPath().rstrip("/")

    return place(a) == place(b)


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Store ``df`` in a fresh shared folder and return a DataFrame reading it back, so
    later steps neither recompute its plan nor lose it with an executor.

    A table rather than ``df.checkpoint()``, which works out the last stage twice and
    stores its rows uncompressed."""
    return stored_list(df, "stored")
