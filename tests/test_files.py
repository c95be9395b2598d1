"""Jobs over landed JSON lines, checked against plain-Python parsing and tokenizing."""

from datetime import datetime
import collections
import json
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from termsift.plans import files, incremental
from termsift.sources.stop_list import EMPTY

SPACE_TAB = re.compile(r"""[()\[\]{}.!?,;:+=\-_"'`~#@&*%€$§/\\ \t\d]+""")


def classify(value):
    """The line classes, by Python's json module: last duplicate key wins, no BOM."""
    try:
        if value.startswith("\ufeff"):
            raise ValueError
        obj = json.loads(value)
    except ValueError:
        return "malformed", None, None
    if not isinstance(obj, dict):
        return "malformed", None, None
    text = obj.get("reviewText")
    if text is not None and not isinstance(text, str):
        return "malformed", None, None
    label = obj.get("category")
    if label is not None and not isinstance(label, str):
        label = json.dumps(label)
    if not label or not text:
        return "incomplete", label, text
    return "kept", label, text


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def lines(folder):
    return pq.read_table(f"{folder}/review_lines.parquet").to_pylist()


def test_ingest_matches_python(spark, folder, lines, out_dir):
    got = {r["line_id"]: (r["category"], r["review_text"]) for r in files.ingest_review_files(spark, folder, out_dir).collect()}
    want = {}
    for r in lines:
        status, label, text = classify(r["value"])
        if status == "kept":
            want[r["line_id"]] = (label, text)
    assert got == want
    import glob

    (run,) = glob.glob(f"{out_dir}/termsift/ingest_review_files/*")
    bad = {r["line_id"] for r in files.quarantined_lines(spark, run).collect()}
    assert bad == {r["line_id"] for r in lines if classify(r["value"])[0] == "malformed"}


def test_line_status_and_bad_records(spark, folder, lines):
    per_file = collections.defaultdict(collections.Counter)
    landings = collections.defaultdict(set)
    for r in lines:
        per_file[r["file_name"]][classify(r["value"])[0]] += 1
        landings[r["file_name"]].add(r["loaded_at"])
    got = {r["file_name"]: r for r in files.line_status_summary(spark, folder).collect()}
    assert set(got) == set(per_file)
    for name, c in per_file.items():
        row = got[name]
        assert (row["kept"], row["incomplete"], row["malformed"]) == (c["kept"], c["incomplete"], c["malformed"])
        assert row["lines"] == sum(c.values()) and row["landings"] == len(landings[name])
    bad = files.bad_record_counter(spark, folder).first()
    assert bad["bad_records"] == sum(c["malformed"] for c in per_file.values())
    assert bad["lines"] == len(lines)


def test_term_occurrences_match_python(spark, folder, lines, out_dir):
    want = collections.Counter()
    for r in lines:
        status, label, text = classify(r["value"])
        if status == "malformed" or label is None or text is None:
            continue
        for tok in SPACE_TAB.split(text.lower()):
            if tok:
                want[(label, tok)] += 1
    got = {(r["category"], r["term"]): r["tf"] for r in files.term_occurrence_counts(spark, folder, out_dir).collect()}
    assert got == dict(want)


def test_incremental_equals_full_table(spark, folder, out_dir):
    key = lambda r: (r["kind"], r["term"] or "", r["category"] or "", r["count"])
    full = sorted(map(key, files.document_count_table(spark, folder, out_dir).collect()))
    state = f"{out_dir}/state"
    incremental.incremental_count_table(spark, folder, state, max_landings=2)
    resumed = incremental.incremental_count_table(spark, folder, state)
    assert sorted(map(key, resumed.collect())) == full
    again = incremental.incremental_count_table(spark, folder, state)
    assert sorted(map(key, again.collect())) == full
    batched = incremental.incremental_count_table(spark, folder, f"{out_dir}/batched", landings_per_merge=3)
    assert sorted(map(key, batched.collect())) == full
    landings = incremental.landing_summary(spark, f"{out_dir}/batched").collect()
    assert len(landings) == len({r["loaded_at"] for r in landings}) and sum(r["malformed"] for r in landings) > 0


LINES = "line_id long, file_name string, line_no long, value string, loaded_at timestamp"


def _made_up_lines(spark, ids):
    """Made-up landings: two days, two files, every fifth line malformed."""
    value = lambda i: "{" if i % 5 == 0 else '{"category": "%s", "reviewText": "hose number%d"}' % ("AB"[i % 2], i % 3)
    return spark.createDataFrame([(i, f"f{i % 2}", i, value(i), datetime(2024, 1, 1 + i % 4 // 2)) for i in ids], LINES)


def _table_rows(df):
    return sorted((r["kind"], r["term"] or "", r["category"] or "", r["count"]) for r in df.collect())


def test_late_lines_of_a_merged_landing_count_once(spark, out_dir):
    merge = lambda ids, state: _table_rows(incremental.merge_landings(_made_up_lines(spark, ids), EMPTY, f"{out_dir}/{state}"))
    whole = merge(range(1, 31), "whole")
    assert ("total", "", "", 24) in whole
    merge(range(1, 20), "late")
    assert merge(range(1, 31), "late") == whole == merge(range(1, 31), "late")


def test_withdrawn_landings_leave_the_table_once(spark, out_dir):
    lines, gone = _made_up_lines(spark, range(1, 31)), (datetime(2024, 1, 1), "f0")
    kept = lines.where(~((F.col("loaded_at") == F.lit(gone[0])) & (F.col("file_name") == gone[1])))
    want = _table_rows(incremental.merge_landings(kept, EMPTY, f"{out_dir}/kept"))
    incremental.merge_landings(lines, EMPTY, f"{out_dir}/all")
    named = spark.createDataFrame([gone, gone, (gone[0], "never landed")], "loaded_at timestamp, file_name string")
    for _ in range(2):
        assert _table_rows(incremental.withdraw_landings(lines, named, EMPTY, f"{out_dir}/all")) == want
    everything = incremental.withdraw_landings(lines, lines, EMPTY, f"{out_dir}/all")
    assert _table_rows(everything) == [("total", "", "", 0)]


def test_count_table_laws(spark, folder, out_dir):
    rows = files.document_count_table(spark, folder, out_dir).collect()
    terms = {r["term"]: r["count"] for r in rows if r["kind"] == "term"}
    sums = collections.Counter()
    for r in rows:
        if r["kind"] == "pair":
            sums[r["term"]] += r["count"]
    assert dict(sums) == terms
    total = [r["count"] for r in rows if r["kind"] == "total"]
    assert total == [sum(r["count"] for r in rows if r["kind"] == "category")]


def test_report_from_stored_counts_equals_report(spark, folder, out_dir):
    direct = sorted((r["line_no"], r["line"]) for r in files.chi_square_report(spark, folder, out_dir).collect())
    staged = sorted((r["line_no"], r["line"]) for r in files.report_from_count_table(spark, folder, out_dir).collect())
    assert direct == staged
    ranked = files.file_top_terms(spark, folder).collect()
    assert direct[-1] == (len(direct), " ".join(sorted(r["term"] for r in ranked)))
    assert len(direct) - 1 == len({r["category"] for r in ranked})


def test_as_written_report_file_keeps_one_line_per_row(spark, folder, out_dir):
    rows = files.chi_square_report_as_written(spark, folder, out_dir).orderBy("line_no").collect()
    assert any("\n" in r["line"] for r in rows)
    import glob

    (text_file,) = glob.glob(f"{out_dir}/termsift/chi_square_report_as_written/*/report.txt/part-*")
    with open(text_file, encoding="utf-8") as fh:
        written = fh.read().split("\n")
    assert written[-1] == ""
    assert written[:-1] == [r["line"].replace("\n", "\\n").replace("\r", "\\r") for r in rows]


@pytest.mark.parametrize("values", [[], ["not json", "[1]"], ['{"category": "A", "reviewText": "fine hose"}', '{"category": "B", "reviewText": "red cable"}']])
def test_jobs_survive_nothing_kept_or_nothing_malformed(spark, out_dir, values):
    """Made-up landings: an empty table, malformed lines only, and clean lines only."""
    from termsift.plans import incremental

    rows = [(i, "f", i, v, datetime(2024, 1, 1)) for i, v in enumerate(values, 1)]
    spark.createDataFrame(rows, "line_id long, file_name string, line_no long, value string, loaded_at timestamp").write.parquet(f"{out_dir}/review_lines.parquet")
    spark.createDataFrame([(1, "the")], "line_no long, word string").write.parquet(f"{out_dir}/stop_words.parquet")
    kept = sum(v.startswith("{") for v in values)
    assert files.ingest_review_files(spark, out_dir, f"{out_dir}/in").count() == kept
    for job in (files.document_count_table, incremental.incremental_count_table):
        total = [r["count"] for r in job(spark, out_dir).collect() if r["kind"] == "total"]
        assert total == [kept]
    assert files.term_occurrence_counts(spark, out_dir).count() == 2 * kept
    for job in (files.chi_square_report, files.chi_square_report_as_written, files.report_from_count_table):
        lines = [r["line"] for r in job(spark, out_dir, f"{out_dir}/{job.__name__}").collect()]
        assert len(lines) == 1 + kept and (kept or lines == [""])
        stored = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.json").json(f"{out_dir}/{job.__name__}")
        assert [r["bad_records"] for r in stored.collect()] == [len(values) - kept]


def test_numbers_keep_their_spelling_as_labels(spark):
    from termsift.operators.ingest import classify_lines

    labels = ["7", "7.0", "7.10", "1e3", "true"]
    df = spark.createDataFrame([('{"category": %s, "reviewText": "x"}' % v,) for v in labels], "value string")
    assert [r["category"] for r in classify_lines(df).collect()] == labels
