"""Trends and report changes, worked out by hand on small invented reviews."""

from datetime import datetime

import pytest

from termsift.plans import changes, files

LINE = '{{"category": "{}", "reviewText": "{}"}}'


def write_lines(spark, folder, rows):
    """``rows`` are (landing day, category, text)."""
    lines = [(i, "f.json", i, LINE.format(c, t), datetime(2020, 1, day)) for i, (day, c, t) in enumerate(rows)]
    spark.createDataFrame(lines, "line_id long, file_name string, line_no long, value string, loaded_at timestamp").write.parquet(f"{folder}/review_lines.parquet")
    spark.createDataFrame([(1, "the")], "line_no long, word string").write.parquet(f"{folder}/stop_words.parquet")


def write_reviews(spark, folder, rows):
    """``rows`` are (month, category, text) of 2020."""
    reviews = [(c, t, datetime(2020, month, 1)) for month, c, t in rows]
    spark.createDataFrame(reviews, "category string, review_text string, review_time timestamp").write.parquet(f"{folder}/reviews.parquet")
    spark.createDataFrame([(1, "the")], "line_no long, word string").write.parquet(f"{folder}/stop_words.parquet")


def test_trend_counts_places_and_breaks_ties_by_term(spark, out_dir):
    quarters = {
        1: [("A", "hot hum"), ("A", "hot"), ("A", "zip aid"), ("B", "zip aid hum")],
        4: [("A", "zip aid"), ("A", "zip aid"), ("A", "hot"), ("B", "hot hum")],
        # No documents from July to September, so October has nothing to compare with.
        10: [("A", "hot"), ("B", "zip")],
    }
    write_reviews(spark, out_dir, [(m, *r) for m, rows in quarters.items() for r in rows])
    got = [tuple(r) for r in changes.term_category_trend(spark, out_dir).orderBy("category", "position").collect()]
    # All terms of A score 4/3 in both quarters, so they rank in code-point order: aid, hot,
    # hum, zip, then aid, hot, zip. In B, aid, hum and zip are followed by hot and hum.
    april = datetime(2020, 4, 1).date()
    assert [r for r in got if r[1] == "A"] == [(april, "A", 1, "zip", 4, 3, 1)]
    assert {r[0] for r in got} == {april}


def test_changes_between_the_last_two_landings(spark, out_dir):
    first = [(1, "A", "hot sun"), (1, "B", "cold rain")]
    write_lines(spark, out_dir, first + [(2, "C", "wind"), (2, "A", "the"), (2, "A", "cold")])
    got = {(r["kind"], r["category"]): r for r in changes.report_diff(spark, out_dir).collect()}
    assert set(got) == {("category", "A"), ("category", "B"), ("category", "C"), ("dictionary", None)}
    assert got["category", "C"]["line_before"] is None and got["category", "C"]["terms_gained"] == "wind"
    assert (got["category", "A"]["terms_gained"], got["category", "A"]["terms_lost"]) == ("cold", "")
    # The scores of B change, its terms do not.
    assert (got["category", "B"]["terms_gained"], got["category", "B"]["terms_lost"]) == ("", "")
    assert got["dictionary", None]["line_before"] == "cold hot rain sun"
    assert got["dictionary", None]["line_after"] == "cold cold hot rain sun wind"
    assert got["dictionary", None]["terms_gained"] == "wind"
    report = {r["line"] for r in files.chi_square_report(spark, out_dir).collect()}
    assert {r["line_after"] for r in got.values()} == report
    same = changes.report_diff(spark, out_dir, before=datetime(2020, 1, 2), after=datetime(2020, 1, 2))
    assert same.collect() == []


@pytest.mark.parametrize("rows, kinds", [([(1, "A", "hot"), (1, "B", "cold")], ["category", "category", "dictionary"]), ([], [])])
def test_one_landing_and_none(spark, out_dir, rows, kinds):
    write_lines(spark, out_dir, rows)
    got = changes.report_diff(spark, out_dir).collect()
    assert sorted(r["kind"] for r in got) == kinds
    assert all(r["line_before"] == ("" if r["kind"] == "dictionary" else None) and r["terms_lost"] == "" for r in got)
