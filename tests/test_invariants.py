"""Laws that hold for any corpus, checked on the review table."""

import pytest

from termsift.plans import reviews


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def test_cells_are_non_negative_and_sum_to_n(spark, folder):
    for r in reviews.contingency_table(spark, folder).collect():
        assert min(r["a"], r["b"], r["c"], r["d"]) >= 0
        assert r["a"] + r["b"] + r["c"] + r["d"] == r["n"]


def test_scores_lie_between_zero_and_n(spark, folder):
    n = reviews.total_doc_count(spark, folder).first()["n"]
    scores = [r["chi2"] for r in reviews.chi_square_scores(spark, folder).collect() if r["chi2"] is not None]
    assert scores and all(0 <= s <= n * (1 + 1e-12) for s in scores)


def test_pair_counts_sum_to_term_counts_and_bound_occurrences(spark, folder):
    pairs = reviews.category_doc_frequency(spark, folder).collect()
    totals = {}
    for r in pairs:
        totals[r["term"]] = totals.get(r["term"], 0) + r["a"]
    assert totals == {r["term"]: r["n_term"] for r in reviews.term_doc_frequency(spark, folder).collect()}
    tf = {(r["category"], r["term"]): r["tf"] for r in reviews.term_frequency(spark, folder).collect()}
    assert all(tf[(r["category"], r["term"])] >= r["a"] for r in pairs)


def test_category_counts_sum_to_total(spark, folder):
    per_label = sum(r["n_category"] for r in reviews.category_doc_count(spark, folder).collect())
    assert per_label == reviews.total_doc_count(spark, folder).first()["n"]
