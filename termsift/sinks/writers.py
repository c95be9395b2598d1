"""Writers for the job outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsift.operators.report import escape_line_breaks


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet to a new folder and return the stored table, read back lazily.

    Reading the written table back cuts the lineage: later steps start from the
    stored files, not from a recomputation of the whole plan. An existing
    folder is an error, so a job never replaces output it did not write.
    """
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def write_count_table(counts: DataFrame, path: str) -> DataFrame:
    """Store a four-kind count table (``kind, term, category, count``)."""
    return write_table(counts.select("kind", "term", "category", "count"), path)


def write_report_text(lines: DataFrame, path: str, escape: bool = True) -> None:
    """Write report lines as one text file, in ``line_no`` order.

    A report holds k terms per category, so a single output task is bounded
    by the ranking size, not by the corpus. Raw line breaks inside terms are
    written as \\n and \\r so that each report line stays one physical line.
    """
    line = escape_line_breaks("line") if escape else F.col("line")
    (
        lines.repartition(1)
        .sortWithinPartitions("line_no")
        .select(line.alias("value"))
        .write.text(path)
    )


def read_report_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a written report back as ``value`` lines (for checks and downstream use)."""
    return spark.read.text(path)
