"""Stream jobs on small landed files built here, with a stop and restart between landings."""

import datetime as dt
import os

from pyspark.sql import functions as F

from termsift.sources.stop_list import stop_list
from termsift.streaming import jobs

UTC = dt.timezone.utc


def _land(spark, rows, schema, folder, index):
    """Write one landing as a single Parquet file with an increasing modification time."""
    staging = f"{folder}-staging/{index}"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(staging)
    (part,) = [f for f in os.listdir(staging) if f.endswith(".parquet")]
    os.makedirs(folder, exist_ok=True)
    target = f"{folder}/landing-{index:03d}.parquet"
    os.replace(f"{staging}/{part}", target)
    os.utime(target, (1_000_000 + index, 1_000_000 + index))


def _review(rid, category, text, review_day, delay_days):
    t = dt.datetime(2024, 1, review_day, 12, tzinfo=UTC)
    return (rid, "B0P", "A1", None, category, text, None, 5, None, t, t + dt.timedelta(days=delay_days))


def test_windowed_counts_drop_late_rows_and_survive_restart(spark, out_dir):
    landing, state = f"{out_dir}/landing", f"{out_dir}/state"
    # Invented reviews: week of Jan 1 2024 (a Monday) and week of Jan 8.
    first = [_review(1, "Audio", "bass deep", 2, 0), _review(2, "Audio", "bass", 3, 1), _review(3, "Toys", "", 3, 0)]
    second = [
        _review(4, "Toys", "puzzle", 9, 0),
        _review(5, "Audio", "late bass", 2, 9),  # arrives 9 days after it was written: late
        _review(4, "Toys", "puzzle", 9, 0),  # re-delivered copy: counts again
    ]
    _land(spark, first, jobs.REVIEWS_SCHEMA, landing, 0)
    q = jobs.windowed_doc_counts_stream(jobs.read_landed(spark, landing, jobs.REVIEWS_SCHEMA, 1), state)
    q.awaitTermination()
    _land(spark, second, jobs.REVIEWS_SCHEMA, landing, 1)
    q = jobs.windowed_doc_counts_stream(jobs.read_landed(spark, landing, jobs.REVIEWS_SCHEMA, 1), state)
    q.awaitTermination()
    assert sum(jobs.late_row_counts(q)) == 1
    got = {
        (str(r["window_start"])[:10], r["category"]): r["documents"]
        for r in jobs.read_windowed_doc_counts(spark, state).collect()
    }
    assert got == {("2024-01-01", "Audio"): 2, ("2024-01-08", "Toys"): 2}


def test_count_table_stream_counts_each_line_once(spark, out_dir):
    landing, state = f"{out_dir}/lines", f"{out_dir}/lines-state"
    t0 = dt.datetime(2024, 1, 1, tzinfo=UTC)
    # Invented landed lines, one of them malformed.
    rows = [
        (1, "f1", 1, '{"category":"A","reviewText":"red blue"}', t0),
        (2, "f1", 2, '{"category":"B","reviewText":"green red"}', t0),
        (3, "f1", 3, "{not json", t0),
    ]
    more = [(4, "f2", 1, '{"category":"A","reviewText":"red"}', t0 + dt.timedelta(days=1))]
    stop = stop_list([])
    _land(spark, rows, jobs.LINES_SCHEMA, landing, 0)
    jobs.count_table_stream(jobs.read_landed(spark, landing, jobs.LINES_SCHEMA, 1), stop, state).awaitTermination()
    _land(spark, more, jobs.LINES_SCHEMA, landing, 1)
    jobs.count_table_stream(jobs.read_landed(spark, landing, jobs.LINES_SCHEMA, 1), stop, state).awaitTermination()
    jobs.count_table_stream(jobs.read_landed(spark, landing, jobs.LINES_SCHEMA, 1), stop, state).awaitTermination()
    table = {(r["kind"], r["term"], r["category"]): r["count"] for r in jobs.read_count_table(spark, state).collect()}
    assert table[("total", None, None)] == 3
    assert table[("pair", "red", "A")] == 2 and table[("term", "red", None)] == 3
    assert table[("category", None, "A")] == 2 and table[("category", None, "B")] == 1


def test_ingest_stream_quarantines_malformed_lines(spark, out_dir):
    landing, state = f"{out_dir}/ingest", f"{out_dir}/ingest-state"
    t0 = dt.datetime(2024, 1, 1, tzinfo=UTC)
    # Invented landed lines: kept, incomplete, malformed.
    rows = [
        (1, "f", 1, '{"category":"A","reviewText":"fine"}', t0),
        (2, "f", 2, '{"category":"A"}', t0),
        (3, "f", 3, "[1]", t0),
    ]
    _land(spark, rows, jobs.LINES_SCHEMA, landing, 0)
    query = jobs.ingest_stream(jobs.read_landed(spark, landing, jobs.LINES_SCHEMA), state)
    query.awaitTermination()
    counted = [p.observedMetrics[jobs.STATUS_METRIC].asDict() for p in query.recentProgress if p.numInputRows]
    assert counted == [{"kept": 1, "incomplete": 1, "malformed": 1}]
    jobs.ingest_stream(jobs.read_landed(spark, landing, jobs.LINES_SCHEMA), state).awaitTermination()
    assert [r["line_id"] for r in jobs.read_ingested(spark, state).collect()] == [1]
    assert [(r["line_id"], r["value"]) for r in jobs.read_quarantine(spark, state).select("line_id", "value").collect()] == [
        (3, "[1]")
    ]
    assert jobs.read_ingested(spark, state).where(F.col("category") == "A").count() == 1


def test_sessions_join_across_spans_batches_and_restarts(spark, out_dir):
    landing, state = f"{out_dir}/sessions", f"{out_dir}/sessions-state"

    def review(rid, hour, product="B0P", reviewer="A1", delay=0):
        t = dt.datetime(2024, 1, 1, tzinfo=UTC) + dt.timedelta(hours=hour)
        return (rid, product, reviewer, None, None, None, None, 5, None, t, t + dt.timedelta(days=delay))

    # Invented reviews. The third joins the first two, though it arrives after them.
    first = [review(1, 0), review(2, 47, "B0Q"), review(5, 72), review(9, 1, reviewer="A2")]
    second = [review(3, 24), review(3, 24), review(4, 23, delay=8), review(6, 96.1)]
    for i, rows in enumerate((first, second)):
        _land(spark, rows, jobs.REVIEWS_SCHEMA, landing, i)
        query = jobs.reviewer_sessions_stream(jobs.read_landed(spark, landing, jobs.REVIEWS_SCHEMA, 1), state)
        query.awaitTermination()
    assert sum(jobs.late_row_counts(query)) == 1
    start = dt.datetime(2024, 1, 1)
    got = {
        (r["reviewer_id"], (r["session_start"] - start).total_seconds() / 3600, (r["session_end"] - start).total_seconds() / 3600, r["reviews"], r["products"])
        for r in jobs.read_reviewer_sessions(spark, state).collect()
    }
    assert got == {("A1", 0, 47, 3, 2), ("A1", 72, 72, 1, 1), ("A1", 96.1, 96.1, 1, 1), ("A2", 1, 1, 1, 1)}
