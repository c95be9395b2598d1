"""Read landed JSON-lines review files straight from storage.

Each line of each file becomes one row: ``file_name`` (the file's path),
``line_id`` (unique per line within one read) and ``value`` (the line without
its ``\\n``). Lines are split on ``\\n`` only, so a ``\\r`` before it stays in the
value, where JSON treats it as white space. Spark's text reader drops a UTF-8
byte-order mark at the start of a file; it shows as bytes of the file that no
line has, and is put back, since it makes the first line malformed. In compressed
files, whose size says nothing about their lines, it stays dropped.
Classification and parsing happen later, on the column (see
:mod:`termsift.operators.ingest`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsift.sinks.writers import write_table
from termsift.workspace import run_dir

COMPRESSED = r"(?i)\.(gz|bz2|zst|lz4|snappy|deflate)$"


def read_review_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """``file_name, line_id, value``: one row per line of the files under ``path``."""
    paths = [path] if isinstance(path, str) else list(path)
    files = spark.read.option("lineSep", "\n").text(paths)
    file_name = F.col("_metadata.file_path").alias("file_name")
    # Each line and its line feed; the last line feed of a file may be missing.
    unread = F.max("_metadata.file_size") - F.sum(F.octet_length("value") + 1)
    marked = files.groupBy(file_name).agg(unread.alias("unread")).where(F.col("unread").between(2, 3))
    marked = marked.where(~F.col("file_name").rlike(COMPRESSED)).select("file_name")
    marked = write_table(marked, run_dir(spark, "marked_files"))
    lines = files.select(file_name, "value")
    if not marked.isEmpty():
        lines = _with_marks(files, lines, marked)
    return lines.select("file_name", F.monotonically_increasing_id().alias("line_id"), "value")


def _with_marks(files: DataFrame, lines: DataFrame, marked: DataFrame) -> DataFrame:
    """Put the mark back before the first line of the ``marked`` files.

    Only lines that equal the first line of their file are shuffled.
    """
    starts = files.where("_metadata.file_block_start = 0").select(
        F.col("_metadata.file_path").alias("file_name"), "value", F.monotonically_increasing_id().alias("place")
    )
    firsts = starts.join(marked, "file_name").groupBy("file_name").agg(F.min_by("value", "place").alias("value"))
    firsts = write_table(firsts, run_dir(lines.sparkSession, "marked_lines"))
    keys = ["file_name", "value"]
    others = lines.join(firsts, keys, "left_anti")
    copies = lines.join(firsts, keys, "left_semi").exceptAll(firsts)
    return others.union(copies).union(firsts.select("file_name", F.concat(F.lit("\ufeff"), "value")))
