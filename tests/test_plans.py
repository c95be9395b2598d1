"""Plan shape of the main ranking: JVM-only, one tokenizer, partial top-k, narrow scans."""

import pytest

from termsift.plans import reviews


@pytest.fixture(scope="module")
def plan(spark, data_root):
    df = reviews.top_terms_per_category(spark, f"{data_root}/sf0.01")
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation(plan):
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_partial_top_k(plan):
    assert "WindowGroupLimit" in plan


def test_scan_reads_label_and_text_only(plan):
    assert "ReadSchema: struct<category:string,review_text:string>" in plan


def test_count_aggregate_is_shared(plan):
    assert "ReusedExchange" in plan
