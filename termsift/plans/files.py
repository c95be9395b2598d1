"""Jobs over landed JSON-lines review files.

The input is ``review_lines``: one row per line of a landed file, with its
``file_name``, ``line_no``, the raw ``value`` and the landing time
``loaded_at``. Lines are classified once (kept, incomplete, malformed; see
:mod:`termsift.functions.json_lines`), and the number of
malformed lines is stored with every job's output.

Jobs that store results write under ``output_dir`` or, when it is not given,
under a fresh folder below the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from termsift.functions.json_lines import INCOMPLETE, KEPT, MALFORMED
from termsift.operators import counts as C
from termsift.operators import report as R
from termsift.operators import scoring as S
from termsift.operators.ingest import classify_lines, documents_and_malformed, fail_on_malformed, file_documents
from termsift.plans.reviews import K, read_stop_list
from termsift.sinks.writers import write_count_table, write_report_text, write_table
from termsift.sources.review_files import read_review_files
from termsift.sources.stop_list import EMPTY, StopList, stop_list
from termsift.sources.tables import read_table
from termsift.workspace import run_dir

log = logging.getLogger(__name__)

LINE_KEYS = ("line_id", "file_name", "line_no")
STORED_LINES = "line_id bigint, file_name string, line_no bigint, category string, review_text string, value string, status string"


def read_lines(spark: SparkSession, tables_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    return read_table(spark, tables_dir, "review_lines", [*LINE_KEYS, "value", *extra])


def store_counts(counts: DataFrame, count: str, out: str) -> DataFrame:
    """Store counts of documents and malformed lines, and return those of the documents.

    The number of malformed lines also goes to ``<out>/bad_records.json``. Lines are
    read and parsed once, to write the counts; all later steps start from these.
    """
    stored = write_table(counts, f"{out}/counts")
    # Each malformed line counts once for its only word, and once as a document.
    bad = int(stored.where("malformed").agg(F.coalesce(F.max(count), F.lit(0))).first()[0])
    stored.sparkSession.range(1).select(F.lit(bad).alias("bad_records")).write.json(f"{out}/bad_records.json")
    log.info("%s: %d malformed lines skipped", out, bad)
    return stored.where("not malformed").drop("malformed")


def classified_lines(spark: SparkSession, tables_dir: str, on_error: str = "skip") -> DataFrame:
    classified = classify_lines(read_lines(spark, tables_dir, ("loaded_at",)))
    if on_error == "fail":
        classified = fail_on_malformed(classified, LINE_KEYS)
    elif on_error != "skip":
        raise ValueError(f"on_error must be 'skip' or 'fail', got {on_error!r}")
    return classified


# Ingest and validation ------------------------------------------------------


def ingest_review_files(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, on_error: str = "skip"
) -> DataFrame:
    """Landed lines to a typed review table, with a quarantine and line counts.

    One pass writes kept rows and malformed lines, partitioned by status, under
    ``<out>/lines``; kept rows are ``status=kept`` (the review table) and the
    quarantine is ``status=malformed`` (keys and raw value). Incomplete lines
    are counted, not stored. The counts go to ``<out>/line_counts.json``.
    Returns the stored review table: ``line_id, file_name, line_no, category, review_text``.
    """
    out = run_dir(spark, "ingest_review_files", output_dir)
    classified = classified_lines(spark, tables_dir, on_error)
    status = F.col("status")
    obs = Observation("ingest_review_files")
    observed = classified.observe(
        obs,
        F.count_if(status == KEPT).alias("kept"),
        F.count_if(status == INCOMPLETE).alias("incomplete"),
        F.count_if(status == MALFORMED).alias("malformed"),
    )
    stored = observed.where(status != INCOMPLETE).select(
        *LINE_KEYS,
        "status",
        "category",
        "review_text",
        F.when(status == MALFORMED, F.col("value")).alias("value"),
    )
    stored.write.partitionBy("status").parquet(f"{out}/lines")
    counts = {k: int(v) for k, v in obs.get.items()}
    spark.createDataFrame([counts]).coalesce(1).write.json(f"{out}/line_counts.json")
    log.info("ingest_review_files: %s", json.dumps(counts))
    return ingested_reviews(spark, out)


def ingested_reviews(spark: SparkSession, out: str) -> DataFrame:
    """The review table of an ingest run."""
    return _stored_lines(spark, out, KEPT).select(*LINE_KEYS, "category", "review_text")


def quarantined_lines(spark: SparkSession, out: str) -> DataFrame:
    """The malformed lines of an ingest run: keys and raw value."""
    return _stored_lines(spark, out, MALFORMED).select(*LINE_KEYS, "value")


def _stored_lines(spark: SparkSession, out: str, status: str) -> DataFrame:
    """Lines of one status; a status that no line has gives no rows."""
    return spark.read.schema(STORED_LINES).parquet(f"{out}/lines").where(F.col("status") == status)


def line_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file_name, landings, lines, kept, incomplete, malformed``: one row per landed file."""
    status = F.col("status")
    return (
        classified_lines(spark, tables_dir)
        .groupBy("file_name")
        .agg(
            F.count_distinct("loaded_at").alias("landings"),
            F.count(F.lit(1)).alias("lines"),
            F.count_if(status == KEPT).alias("kept"),
            F.count_if(status == INCOMPLETE).alias("incomplete"),
            F.count_if(status == MALFORMED).alias("malformed"),
        )
    )


def bad_record_counter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row ``bad_records, lines``: malformed lines and all lines, every landing included."""
    return classified_lines(spark, tables_dir).agg(
        F.count_if(F.col("status") == MALFORMED).alias("bad_records"), F.count(F.lit(1)).alias("lines")
    )


# Counts -------------------------------------------------------------------


def file_counts(
    spark: SparkSession,
    tables_dir: str,
    out: str,
    profile: str = "standard",
    stop: StopList | None = None,
    keep_empty: bool = False,
) -> DataFrame:
    """Document counts of the landed lines, stored under ``out`` with the number of malformed lines."""
    sl = read_stop_list(spark, tables_dir) if stop is None else stop
    return _line_counts(classified_lines(spark, tables_dir), out, profile, sl, keep_empty)


def _line_counts(classified: DataFrame, out: str, profile: str, stop: StopList, keep_empty: bool = False) -> DataFrame:
    docs = documents_and_malformed(classified, keep_empty)
    counts = C.document_counts(docs, "category", "review_text", profile, stop, partition=("malformed",))
    return store_counts(counts, "count", out)


def document_count_table(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the four-kind document count table of the landed lines and return it."""
    out = run_dir(spark, "document_count_table", output_dir)
    return write_count_table(C.count_table(file_counts(spark, tables_dir, out)), f"{out}/count_table")


def term_occurrence_counts(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, on_error: str = "skip"
) -> DataFrame:
    """``category, term, tf``: space-and-tab token occurrences per label, empty fields kept.

    No stop list and no minimum length; repeats within a review count.
    """
    out = run_dir(spark, "term_occurrence_counts", output_dir)
    docs = documents_and_malformed(classified_lines(spark, tables_dir, on_error), keep_empty=True)
    tf = C.term_frequency(docs, "category", "review_text", "space_tab", EMPTY, partition=("malformed",))
    return store_counts(tf, "tf", out)


# Rankings and reports ------------------------------------------------------


def file_top_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``category, rank, term, chi2``: the main ranking from landed lines.

    The result is returned unevaluated, so malformed lines are counted by a
    named observed metric, ``bad_records``, that Spark reports to query
    execution listeners when the ranking is computed.
    """
    classified = classified_lines(spark, tables_dir).observe(
        "bad_records", F.count_if(F.col("status") == MALFORMED).alias("bad_records")
    )
    counts = C.document_counts(file_documents(classified), stop=read_stop_list(spark, tables_dir))
    return S.select_terms(counts, k=K)


def _write_report(ranked: DataFrame, out: str) -> DataFrame:
    stored = write_table(R.report_lines(ranked), f"{out}/lines")
    write_report_text(stored, f"{out}/report.txt")
    return stored


def chi_square_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """``line_no, line``: the chi-square report of the landed lines, also written as one text file."""
    out = run_dir(spark, "chi_square_report", output_dir)
    return _write_report(S.select_terms(file_counts(spark, tables_dir, out), k=K), out)


def chi_square_report_as_written(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The report with literal settings: space-and-tab tokens keeping backslashes, no stop
    list, empty fields kept, and d = n - (a - b - c). Line breaks inside terms stay raw in
    the rows and are escaped in the text file."""
    out = run_dir(spark, "chi_square_report_as_written", output_dir)
    counts = file_counts(spark, tables_dir, out, "space_tab_keep_backslash", EMPTY, keep_empty=True)
    return _write_report(S.select_terms(counts, k=K, d_formula="as_written"), out)


def report_from_count_table(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Count, store the count table, then score and report from the stored table alone."""
    out = run_dir(spark, "report_from_count_table", output_dir)
    stored_counts = write_count_table(C.count_table(file_counts(spark, tables_dir, out)), f"{out}/count_table")
    return _write_report(S.select_terms(C.counts_from_count_table(stored_counts), k=K), out)


def raw_file_report(spark: SparkSession, review_files: str, stop_file: str, output_dir: str | None = None) -> DataFrame:
    """``line_no, line``: the chi-square report of JSON-lines files with a text stop list.

    ``review_files`` is a folder of files with a review on each line, ``stop_file``
    a file or folder with a word on each line. The report is also written as one
    text file, next to the number of malformed lines.
    """
    out = run_dir(spark, "raw_file_report", output_dir)
    stop = stop_list(spark.read.option("lineSep", "\n").text(stop_file), "value")
    counts = _line_counts(classify_lines(read_review_files(spark, review_files)), out, "standard", stop)
    return _write_report(S.select_terms(counts, k=K), out)
