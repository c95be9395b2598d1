"""Keep a stored document count table current while review files land and are withdrawn.

A landing is the set of ``review_lines`` rows that share a ``loaded_at``. State
lives in one folder:

``counts/``  the count table as a compacted base plus one small table of changes per merge
``lines/``   the ids of the lines that each merge counted or took out again

A merge writes its line ids first and its counts second; the commit of the counts
is the commit of both. Ids that a stopped run left without counts are ignored, so a
restart, a rerun or lines that show up late in a known landing never count twice
and are never missed. A merge costs what its own lines cost; the whole table is
rewritten only when enough changes have piled up.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsift.functions.json_lines import MALFORMED
from termsift.operators import counts as C
from termsift.operators.ingest import classify_lines, file_documents
from termsift.sources.stop_list import StopList
from termsift.sources.tables import read_table
from termsift.streaming.store import CountLog, path_exists
from termsift.workspace import run_dir

log = logging.getLogger(__name__)

TABLE = "kind string, term string, category string, count bigint"
MERGED_LINES = "batch bigint, line_id bigint, loaded_at timestamp, malformed boolean, withdrawn boolean"


def _counts(spark: SparkSession, state_dir: str) -> CountLog:
    return CountLog(spark, f"{state_dir}/counts", TABLE, ["kind", "term", "category"], ["count"])


def stored_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """``kind, term, category, count`` after the last merge; before the first, a total of 0."""
    stored = _counts(spark, state_dir).read()
    total = F.col("kind") == "total"
    no_lines = stored.where(total).agg(F.coalesce(F.sum("count"), F.lit(0)).alias("count")).select(
        F.lit("total").alias("kind"), F.lit(None).cast("string").alias("term"), F.lit(None).cast("string").alias("category"), "count"
    )
    return stored.where(~total & (F.col("count") != 0)).unionByName(no_lines)


def merged_lines(spark: SparkSession, state_dir: str) -> DataFrame:
    """``line_id, loaded_at, malformed, withdrawn``: one row per line counted, one more if taken out."""
    path = f"{state_dir}/lines"
    if not path_exists(spark, path):
        return spark.createDataFrame([], MERGED_LINES).drop("batch")
    committed = _counts(spark, state_dir).commits().select(F.col("batch_id").alias("batch"))
    return spark.read.schema(MERGED_LINES).parquet(path).join(committed, "batch", "left_semi").drop("batch")


def landing_summary(spark: SparkSession, state_dir: str) -> DataFrame:
    """``loaded_at, lines, malformed`` of every merged landing."""
    return (
        merged_lines(spark, state_dir)
        .where(~F.col("withdrawn"))
        .groupBy("loaded_at")
        .agg(F.count(F.lit(1)).alias("lines"), F.count_if("malformed").alias("malformed"))
    )


def _apply(lines: DataFrame, stop: StopList, state_dir: str, withdrawn: bool) -> None:
    """Add the counts of ``lines`` to the stored table, or take them out."""
    spark, batch = lines.sparkSession, uuid.uuid4().int >> 65
    classified = classify_lines(lines).persist()
    classified.select(
        F.lit(batch).cast("bigint").alias("batch"),
        "line_id",
        "loaded_at",
        (F.col("status") == MALFORMED).alias("malformed"),
        F.lit(withdrawn).alias("withdrawn"),
    ).write.mode("append").parquet(f"{state_dir}/lines")
    change = C.count_table(C.document_counts(file_documents(classified), stop=stop))
    if withdrawn:
        change = change.withColumn("count", -F.col("count"))
    _counts(spark, state_dir).commit(change, batch)
    classified.unpersist()


def merge_landings(
    lines: DataFrame,
    stop: StopList,
    state_dir: str,
    max_landings: int | None = None,
    landings_per_merge: int | None = None,
) -> DataFrame:
    """Count every line not yet merged, oldest landing first, and return the stored table.

    ``lines`` has ``line_id``, ``value`` and ``loaded_at``; lines may be added to it
    but do not change. ``max_landings`` stops after that many landings; a later call
    resumes at the first unmerged one. All waiting landings are read in one pass,
    or ``landings_per_merge`` at a time to commit a long backlog in steps.
    """
    spark = lines.sparkSession
    arrived = lines.groupBy("loaded_at").agg(F.count(F.lit(1)).alias("arrived"))
    merged = landing_summary(spark, state_dir).select("loaded_at", F.col("lines").alias("merged"))
    waiting = arrived.join(merged, "loaded_at", "left").where(F.col("arrived") > F.coalesce("merged", F.lit(0)))
    waiting = waiting.orderBy("loaded_at").select(F.unix_micros("loaded_at").alias("micros"), "merged")
    # One row per landing that has something new, not per line.
    landings = (waiting if max_landings is None else waiting.limit(max_landings)).collect()
    step = landings_per_merge or max(1, len(landings))
    for start in range(0, len(landings), step):
        chunk = landings[start : start + step]
        new = lines.where(F.col("loaded_at").isin([F.timestamp_micros(F.lit(r["micros"])) for r in chunk]))
        if any(r["merged"] for r in chunk):
            new = new.join(merged_lines(spark, state_dir).select("line_id"), "line_id", "left_anti")
        _apply(new, stop, state_dir, withdrawn=False)
        log.info("merged %d landings", len(chunk))
    return stored_table(spark, state_dir)


def withdraw_landings(lines: DataFrame, retractions: DataFrame, stop: StopList, state_dir: str) -> DataFrame:
    """Take the lines of withdrawn files out of the stored table and return it.

    ``retractions`` names landings by ``file_name`` and ``loaded_at``. Only lines
    that were merged and not taken out before are subtracted, so repeated
    retractions, and those of landings that never arrived, change nothing.
    """
    spark = lines.sparkSession
    standing = merged_lines(spark, state_dir).groupBy("line_id").agg(F.bool_or("withdrawn").alias("out")).where(~F.col("out"))
    named = lines.join(retractions.select("file_name", "loaded_at"), ["file_name", "loaded_at"], "left_semi")
    gone = named.join(standing.select("line_id"), "line_id", "left_semi")
    if not gone.isEmpty():
        _apply(gone, stop, state_dir, withdrawn=True)
    return stored_table(spark, state_dir)


def incremental_count_table(
    spark: SparkSession,
    tables_dir: str,
    state_dir: str | None = None,
    max_landings: int | None = None,
    landings_per_merge: int | None = None,
) -> DataFrame:
    """The stored count table after merging every landing of ``review_lines``."""
    from termsift.plans.files import read_lines
    from termsift.plans.reviews import read_stop_list

    state = state_dir or run_dir(spark, "incremental_count_table")
    lines = read_lines(spark, tables_dir, ("loaded_at",))
    return merge_landings(lines, read_stop_list(spark, tables_dir), state, max_landings, landings_per_merge)


def count_table_after_retractions(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """The stored count table without the landings that ``file_retractions`` withdraws."""
    from termsift.plans.files import read_lines
    from termsift.plans.reviews import read_stop_list

    state = state_dir or run_dir(spark, "count_table_after_retractions")
    lines, stop = read_lines(spark, tables_dir, ("loaded_at",)), read_stop_list(spark, tables_dir)
    merge_landings(lines, stop, state)
    return withdraw_landings(lines, read_table(spark, tables_dir, "file_retractions", ["file_name", "loaded_at"]), stop, state)
