"""Classification of landed JSON lines."""

import pytest
from pyspark.sql import functions as F

from termsift.operators.ingest import classify_lines, ingest_lines

# Made-up review lines covering every way a line can be kept, incomplete or malformed.
LINES = [
    ('{"category":"A","reviewText":"good cable","extra":1}', "kept", "A"),
    ('{"category":"A","reviewText":""}', "incomplete", "A"),
    ('{"category":"A"}', "incomplete", "A"),
    ('{"reviewText":"orphan"}', "incomplete", None),
    ('{"category":"","reviewText":"blank label"}', "incomplete", ""),
    ('{"category":null,"reviewText":"null label"}', "incomplete", None),
    ('{"category":"A","reviewText":null}', "incomplete", "A"),
    ('{"category":"A","reviewText":5}', "malformed", None),
    ('{"category":"A","reviewText":"cut', "malformed", None),
    ("", "malformed", None),
    ('[{"category":"A","reviewText":"in array"}]', "malformed", None),
    ("{'category':'A','reviewText':'single quotes'}", "malformed", None),
    ('{"category":7,"reviewText":"numeric label"}', "kept", "7"),
    ('{"category":"*","reviewText":"star label"}', "kept", "*"),
    ('{"category":"A","reviewText":"x","reviewText":"last wins"}', "kept", "A"),
    ("null", "malformed", None),
    ('{"category":"A","reviewText":0}', "malformed", None),
    ('﻿{"category":"A","reviewText":"bom"}', "malformed", None),
    ('  {"category":"A","reviewText":"spaced"}\r', "kept", "A"),
    ('{"category":"A","reviewText":"one"} {"b":1}', "malformed", None),
    ('{"category":"A","reviewText":"one"} trailing', "malformed", None),
    ('{"category":"A","reviewText":"br{ack\\"et}s","helpful":[1,[2]]}', "kept", "A"),
    ('{"category":"A","reviewText":"caf\\u00e9"}', "kept", "A"),
]


@pytest.fixture(scope="module")
def classified(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _, _) in enumerate(LINES)], "line_id bigint, value string")
    return {r["line_id"]: r for r in classify_lines(df).collect()}


def test_status_and_label(classified):
    for i, (value, status, label) in enumerate(LINES):
        assert classified[i]["status"] == status, value
        if status != "malformed":
            assert classified[i]["category"] == label, value


def test_text_values(classified):
    assert classified[14]["review_text"] == "last wins"
    assert classified[22]["review_text"] == "café"
    assert classified[21]["review_text"] == 'br{ack"et}s'


def test_totals(spark):
    rows = LINES[:17]
    df = spark.createDataFrame(
        [(i, f"f{i % 2}", i + 1, v) for i, (v, _, _) in enumerate(rows)],
        "line_id bigint, file_name string, line_no bigint, value string",
    )
    ingested = ingest_lines(df)
    counts = ingested.counts().first()
    assert (counts["kept"], counts["incomplete"], counts["malformed"]) == (4, 6, 7)
    assert ingested.kept.count() == 4
    assert ingested.observation.get == {"kept": 4, "incomplete": 6, "malformed": 7}
    assert ingested.quarantine.count() == 7


def test_fail_option_raises(spark):
    df = spark.createDataFrame([(1, "f", 1, "not json")], "line_id bigint, file_name string, line_no bigint, value string")
    with pytest.raises(Exception, match="malformed"):
        ingest_lines(df, on_error="fail").kept.collect()


def test_fail_option_passes_clean_lines(spark):
    df = spark.createDataFrame(
        [(1, "f", 1, '{"category":"A","reviewText":"fine"}')], "line_id bigint, file_name string, line_no bigint, value string"
    )
    assert ingest_lines(df, on_error="fail").kept.select(F.col("review_text")).first()[0] == "fine"
