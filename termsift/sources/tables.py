"""Read the input tables of a job from a folder.

A table named ``reviews`` lives at ``<tables_dir>/reviews.parquet`` (a file or a
folder of part files). Only the columns a job needs are selected, so Parquet
column pruning keeps the scan narrow; filters written after ``read_table`` are
pushed into the scan by Catalyst.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

# A spread scan gets at most one partition per this many bytes of stored input.
MIN_SPLIT_BYTES = 256 << 10


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def list_files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """``(path, size, modification time)`` of every file under ``path``, from one listing."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = fs.listFiles(p, True)
    out = []
    while files.hasNext():
        f = files.next()
        out.append((f.getPath().toString(), int(f.getLen()), int(f.getModificationTime())))
    return out


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files under ``path``."""
    return sum(size for _, size, _ in list_files(spark, path))


def read_table(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    columns: list[str] | tuple[str, ...] | None = None,
    spread: bool = False,
) -> DataFrame:
    """Scan a table, optionally spreading an under-split scan over the cluster.

    A large input arrives as many files and row groups and scans in parallel as
    it is. A small file written as a single row group scans as one task, which
    would tokenize every text in one core; such a scan is round-robin
    repartitioned to the default parallelism, but to no more than one
    partition per ``MIN_SPLIT_BYTES`` of stored input, so a medium table is not
    cut into thousands of tiny tasks on a large cluster. The check reads only
    the planned partition count and a file listing, no data. Spreading shuffles
    the selected columns, so it is off unless asked for.
    """
    path = table_path(tables_dir, name)
    df = spark.read.parquet(path)
    if columns:
        df = df.select(*columns)
    if spread:
        try:
            planned = df.rdd.getNumPartitions()
            target = min(
                spark.sparkContext.defaultParallelism,
                max(1, math.ceil(stored_bytes(spark, path) / MIN_SPLIT_BYTES)),
            )
        except Exception:
            # Sessions without a JVM-side context (Spark Connect) cannot report
            # planned partitions; the scan is used as it is.
            return df
        if planned < target:
            df = df.repartition(target)
    return df
