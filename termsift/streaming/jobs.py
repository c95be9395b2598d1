"""Structured Streaming jobs over files that keep landing.

Every job reads a folder as a stream (``readStream``), processes micro-batches
with ``foreachBatch`` or Spark's file sink, so a query stopped at any point
resumes from its checkpoint without losing or double counting a line. Each job returns the started ``StreamingQuery``; the
result is read with the matching ``read_*`` function.

State folders:

``<state>/checkpoint``  the streaming checkpoint (offsets and commits)
``<state>/result``      the result: additive counts as a compacted base plus
                        per-batch deltas (:class:`CountLog`), or the rows that
                        each batch replaced (:class:`Updates`)
``<state>/...``         job-specific extras (lines, report text)
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from termsift.functions.json_lines import INCOMPLETE, KEPT, MALFORMED
from termsift.operators import counts as C
from termsift.operators import report as R
from termsift.operators import scoring as S
from termsift.operators.documents import labelled_documents
from termsift.operators.ingest import classify_lines, file_documents
from termsift.sinks.writers import write_report_text
from termsift.sources.stop_list import EMPTY, StopList
from termsift.operators.timelines import DAY, number_runs, span
from termsift.streaming.store import CountLog, Updates

log = logging.getLogger(__name__)

LINES_SCHEMA = "line_id bigint, file_name string, line_no bigint, value string, loaded_at timestamp"
REVIEWS_SCHEMA = (
    "review_id bigint, product_id string, reviewer_id string, reviewer_name string, category string, "
    "review_text string, summary string, rating int, helpful array<int>, review_time timestamp, "
    "ingested_at timestamp"
)
COUNTS_SCHEMA = "category string, term string, count bigint, is_doc boolean"
WEEK = "7 days"
# Epoch day 0 is a Thursday; shifting windows by 4 days starts them on Mondays 00:00 UTC.
MONDAY_OFFSET = "4 days"


def read_landed(spark: SparkSession, folder: str, schema: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the Parquet files landing in ``folder``, oldest first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _query_name(name: str) -> str:
    """A name unique to this run: Spark refuses two active queries with one name."""
    return f"termsift_{name}_{uuid.uuid4().hex[:8]}"


def _start(stream: DataFrame, state: str, handle, name: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", f"{state}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.queryName(_query_name(name)).start()


# Count tables ---------------------------------------------------------------


def count_table_stream(
    lines: DataFrame, stop: StopList, state: str, available_now: bool = True, on_batch=None
) -> StreamingQuery:
    """Keep the document count table of landed lines current.

    Each batch's pair and document counts are added to the stored counts;
    malformed lines are counted per batch in the batch log.
    """
    spark = lines.sparkSession
    table = _counts_log(spark, state)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if not table.committed(batch_id):
            classified = classify_lines(batch).persist()
            bad = classified.where(F.col("status") == MALFORMED).count()
            table.commit(C.document_counts(file_documents(classified), stop=stop), batch_id)
            classified.unpersist()
            log.info("count table batch %d: %d malformed lines", batch_id, bad)
        if on_batch is not None:
            on_batch(table.read(), batch_id)

    return _start(lines, state, handle, "count_table", available_now)


def _counts_log(spark: SparkSession, state: str) -> CountLog:
    return CountLog(spark, f"{state}/result", COUNTS_SCHEMA, ["category", "term", "is_doc"], ["count"])


def read_count_table(spark: SparkSession, state: str) -> DataFrame:
    """The four-kind count table of a count-table stream."""
    return C.count_table(_counts_log(spark, state).read())


def report_stream(lines: DataFrame, stop: StopList, state: str, k: int = 75, available_now: bool = True) -> StreamingQuery:
    """Keep the chi-square report current: after each batch's counts are merged,
    the report is rebuilt from the stored counts and rewritten."""
    spark = lines.sparkSession
    reports = _reports(spark, state)

    def rewrite(counts: DataFrame, batch_id: int) -> None:
        reports.write(R.report_lines(S.select_terms(counts, k=k)), batch_id)
        write_report_text(reports.last_batch(), f"{state}/report_text/{batch_id:08d}-{uuid.uuid4().hex}")

    return count_table_stream(lines, stop, state, available_now, on_batch=rewrite)


def _reports(spark: SparkSession, state: str) -> Updates:
    return Updates(spark, f"{state}/report", "line_no bigint, line string")


def read_report(spark: SparkSession, state: str) -> DataFrame:
    return _reports(spark, state).last_batch()


def term_frequency_stream(lines: DataFrame, state: str, available_now: bool = True) -> StreamingQuery:
    """Keep space-and-tab term occurrence counts per label current (empty fields kept)."""
    table = _tf_log(lines.sparkSession, state)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if table.committed(batch_id):
            return
        classified = classify_lines(batch).persist()
        bad = classified.where(F.col("status") == MALFORMED).count()
        docs = file_documents(classified, keep_empty=True)
        table.commit(C.term_frequency(docs, "category", "review_text", "space_tab", EMPTY), batch_id)
        classified.unpersist()
        log.info("term frequency batch %d: %d malformed lines", batch_id, bad)

    return _start(lines, state, handle, "term_frequency", available_now)


def _tf_log(spark: SparkSession, state: str) -> CountLog:
    return CountLog(spark, f"{state}/result", "category string, term string, tf bigint", ["category", "term"], ["tf"])


def read_term_frequency(spark: SparkSession, state: str) -> DataFrame:
    return _tf_log(spark, state).read()


# Ingest and monitoring --------------------------------------------------------


STATUS_METRIC = "line_status"


def ingest_stream(lines: DataFrame, state: str, available_now: bool = True) -> StreamingQuery:
    """Append kept lines to the review table and malformed lines to the quarantine.

    Both go through Spark's file sink, partitioned by status, so each line lands once.
    Lines are counted by status before incomplete ones are left out: a filter right on
    the classified lines would have each line parsed for the filter and once more.
    """
    status = F.col("status")
    counts = [F.count_if(status == s).alias(s) for s in (KEPT, INCOMPLETE, MALFORMED)]
    classified = classify_lines(lines).observe(STATUS_METRIC, *counts)
    out = classified.where(status != INCOMPLETE).select(
        "line_id", "file_name", "line_no", "status", "category", "review_text",
        F.when(status == MALFORMED, F.col("value")).alias("value"),
    )
    writer = (
        out.writeStream.format("parquet")
        .partitionBy("status")
        .option("path", f"{state}/lines")
        .option("checkpointLocation", f"{state}/checkpoint")
        .queryName(_query_name("ingest"))
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


INGESTED_SCHEMA = (
    "line_id bigint, file_name string, line_no bigint, category string, review_text string, value string, status string"
)


def _ingested(spark: SparkSession, state: str, status: str) -> DataFrame:
    return spark.read.schema(INGESTED_SCHEMA).parquet(f"{state}/lines").where(F.col("status") == status)


def read_ingested(spark: SparkSession, state: str) -> DataFrame:
    return _ingested(spark, state, KEPT).select("line_id", "file_name", "line_no", "category", "review_text")


def read_quarantine(spark: SparkSession, state: str) -> DataFrame:
    return _ingested(spark, state, MALFORMED).select("line_id", "file_name", "line_no", "value")


def _start_updates(rows: DataFrame, table: Updates, state: str, name: str, available_now: bool) -> StreamingQuery:
    """Start a query whose state Spark keeps; each batch stores the rows that changed."""
    writer = (
        rows.writeStream.outputMode("update")
        .foreachBatch(table.write)
        .option("checkpointLocation", f"{state}/checkpoint")
        .queryName(_query_name(name))
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def line_status_stream(lines: DataFrame, state: str, available_now: bool = True) -> StreamingQuery:
    """Lines kept, incomplete and malformed per UTC landing day, kept in streaming state."""
    status = F.col("status")
    day = F.date_from_unix_date(F.floor(F.unix_micros("loaded_at") / F.lit(86_400_000_000)).cast("int"))
    per_day = (
        classify_lines(lines)
        .groupBy(day.alias("day"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(status == KEPT).alias("kept"),
            F.count_if(status == INCOMPLETE).alias("incomplete"),
            F.count_if(status == MALFORMED).alias("malformed"),
        )
    )

    return _start_updates(per_day, _line_status(lines.sparkSession, state), state, "line_status", available_now)


def _line_status(spark: SparkSession, state: str) -> Updates:
    return Updates(spark, f"{state}/result", "day date, lines bigint, kept bigint, incomplete bigint, malformed bigint")


def read_line_status(spark: SparkSession, state: str) -> DataFrame:
    return _line_status(spark, state).latest("day")


# Review-table streams ------------------------------------------------------------


def top_terms_stream(reviews: DataFrame, stop: StopList, state: str, k: int = 75, available_now: bool = True) -> StreamingQuery:
    """Keep the top-k terms per category current as reviews arrive; every row counts once."""
    counts = _counts_log(reviews.sparkSession, state)

    def handle(batch: DataFrame, batch_id: int) -> None:
        counts.commit(C.document_counts(labelled_documents(batch), stop=stop), batch_id)

    return _start(reviews, state, handle, "top_terms", available_now)


def read_top_terms(spark: SparkSession, state: str, k: int = 75) -> DataFrame:
    return S.select_terms(_counts_log(spark, state).read(), k=k)


LATE_METRIC = "late_rows"


def is_late(lateness: str = WEEK):
    """Arrived more than ``lateness`` after the review time."""
    return F.col("ingested_at") > F.col("review_time") + F.expr(f"INTERVAL {lateness}")


def on_time(reviews: DataFrame, lateness: str = WEEK) -> DataFrame:
    """Rows that arrived within ``lateness`` of their review time."""
    return reviews.where(~is_late(lateness))


def late_row_counts(query: StreamingQuery) -> list[int]:
    """Late rows dropped per micro-batch, from the query's observed metrics."""
    counts = []
    for progress in query.recentProgress:
        metrics = (progress.observedMetrics or {}).get(LATE_METRIC)
        if metrics is not None:
            counts.append(int(metrics["late_rows"]))
    return counts


def weekly_window(ts: str = "review_time"):
    return F.window(ts, WEEK, WEEK, MONDAY_OFFSET)


def windowed_doc_counts_stream(reviews: DataFrame, state: str, available_now: bool = True) -> StreamingQuery:
    """Documents per category and Monday-based week of review time, late rows dropped.

    A row is late when it arrives more than 7 days after its review time. The
    watermark of 7 days on review time lets Spark evict finished weeks from the
    state; with rows arriving in ingestion order it never drops an on-time row.
    Late rows are counted per batch.
    """
    watched = reviews.observe(LATE_METRIC, F.count_if(is_late()).alias("late_rows"))
    docs = labelled_documents(on_time(watched), keep=("review_time",))
    per_week = (
        docs.withWatermark("review_time", WEEK)
        .groupBy(weekly_window().start.alias("window_start"), "category")
        .agg(F.count(F.lit(1)).alias("documents"))
    )

    return _start_updates(per_week, _doc_counts(reviews.sparkSession, state), state, "windowed_doc_counts", available_now)


def _doc_counts(spark: SparkSession, state: str) -> Updates:
    return Updates(spark, f"{state}/result", "window_start timestamp, category string, documents bigint")


def read_windowed_doc_counts(spark: SparkSession, state: str) -> DataFrame:
    return _doc_counts(spark, state).latest("window_start", "category")


WINDOW_COUNTS_SCHEMA = "window_start timestamp, category string, term string, count bigint, is_doc boolean"


def windowed_top_terms_stream(
    reviews: DataFrame, stop: StopList, state: str, k: int = 75, available_now: bool = True
) -> StreamingQuery:
    """Top-k terms per category within each weekly window, late rows dropped.

    Each batch's per-window document counts are added to the stored counts;
    rankings are computed per window from the stored counts on read.
    """
    counts = _window_log(reviews.sparkSession, state)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if counts.committed(batch_id):
            return
        late = batch.where(is_late()).count()
        log.info("windowed top terms batch %d: %d late rows dropped", batch_id, late)
        docs = labelled_documents(on_time(batch), keep=("review_time",)).select(
            weekly_window().start.alias("window_start"), "category", "review_text"
        )
        counts.commit(C.document_counts(docs, stop=stop, partition=("window_start",)), batch_id)

    return _start(reviews, state, handle, "windowed_top_terms", available_now)


def _window_log(spark: SparkSession, state: str) -> CountLog:
    keys = ["window_start", "category", "term", "is_doc"]
    return CountLog(spark, f"{state}/result", WINDOW_COUNTS_SCHEMA, keys, ["count"])


def read_windowed_top_terms(spark: SparkSession, state: str, k: int = 75) -> DataFrame:
    stored = _window_log(spark, state).read()
    return S.select_terms(stored, k=k, partition=("window_start",))


# Sessions -----------------------------------------------------------------------


SITTINGS = "reviewer_id string, span bigint, start timestamp, end timestamp, reviews bigint, products array<string>"


def reviewer_sessions_stream(
    reviews: DataFrame, state: str, gap_hours: int = 24, available_now: bool = True
) -> StreamingQuery:
    """Follow when each reviewer writes; late rows are dropped and counted.

    The stream keeps the reviews of a reviewer in spans as long as the gap between two
    sessions, each review once, and gives a span up when the watermark has passed it.
    All reviews of a span are in one session, whichever comes first.
    """
    watched = reviews.observe(LATE_METRIC, F.count_if(is_late()).alias("late_rows"))
    gap = f"{gap_hours} hours"
    seen = F.collect_set(F.struct("review_id", "review_time", "product_id"))
    spans = (
        on_time(watched)
        .withWatermark("review_time", WEEK)
        .groupBy("reviewer_id", F.window("review_time", gap).alias("w"))
        .agg(seen.alias("seen"))
        .select(
            "reviewer_id", span("w.start", gap_hours * DAY // 24).alias("span"), F.array_min("seen.review_time").alias("start"),
            F.array_max("seen.review_time").alias("end"), F.size("seen").cast("bigint").alias("reviews"),
            F.array_distinct("seen.product_id").alias("products"),
        )
    )
    return _start_updates(spans, Updates(reviews.sparkSession, f"{state}/result", SITTINGS), state, "reviewer_sessions", available_now)


def read_reviewer_sessions(spark: SparkSession, state: str, gap_hours: int = 24) -> DataFrame:
    """``reviewer_id, session_start, session_end, reviews, products``: spans joined to sessions, open ones included."""
    spans = Updates(spark, f"{state}/result", SITTINGS).latest("reviewer_id", "span")
    runs = number_runs(spans, "reviewer_id", gap_hours * DAY // 24)
    products = F.size(F.array_distinct(F.flatten(F.collect_list("products")))).cast("bigint")
    return runs.groupBy("reviewer_id", "run").agg(
        F.min("start").alias("session_start"), F.max("end").alias("session_end"), F.sum("reviews").alias("reviews"), products.alias("products")
    ).drop("run")
