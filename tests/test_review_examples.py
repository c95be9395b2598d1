"""Rankings per reviewer and example reviews, on a few made-up reviews with results worked out by hand."""

import pytest

from termsift.plans import reviews

ROWS = [
    (1, "ann", "Garden", "green hose", [2, 3]),
    (2, "ann", "Garden", "hose leaks", [5, 9]),
    (3, "bob", "Music", "green guitar", None),
    (4, "bob", None, "guitar strings", [1, 1]),
    (2, "ann", "Garden", "hose leaks", [5, 9]),
    (5, "cat", "Garden", "", []),
]


@pytest.fixture
def folder(spark, out_dir):
    schema = "review_id long, reviewer_id string, category string, review_text string, helpful array<int>"
    spark.createDataFrame(ROWS, schema).write.parquet(f"{out_dir}/reviews.parquet")
    spark.createDataFrame([(1, "the")], "line_no long, word string").write.parquet(f"{out_dir}/stop_words.parquet")
    return out_dir


def test_reviewers_are_scored_against_all_others(spark, folder):
    got = {(r["reviewer_id"], r["term"]): (r["rank"], r["chi2"]) for r in reviews.reviewer_top_terms(spark, folder).collect()}
    # Five reviews with a text, three by ann, all with "hose"; nobody else has the word.
    assert got["ann", "hose"] == (1, pytest.approx(5.0))
    assert got["bob", "guitar"] == (1, pytest.approx(5.0))
    assert {who for who, _ in got} == {"ann", "bob"}


def test_examples_are_the_most_helpful_reviews(spark, folder):
    rows = reviews.term_example_reviews(spark, folder).collect()
    got = {(r["category"], r["term"]): (r["review_id"], r["review_text"]) for r in rows}
    assert got == {
        ("Garden", "green"): (1, "green hose"),
        ("Garden", "hose"): (2, "hose leaks"),
        ("Garden", "leaks"): (2, "hose leaks"),
        ("Music", "green"): (3, "green guitar"),
        ("Music", "guitar"): (3, "green guitar"),
    }
    assert len(rows) == len(got)
