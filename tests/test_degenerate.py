"""Corpora at the edges: empty, stop words only, one category, a term everywhere."""

from termsift.operators import counts as C
from termsift.operators import report as R
from termsift.operators import scoring as S
from termsift.sources.stop_list import stop_list

from .helpers import STOP, docs


def report(spark, rows, k=75):
    counts = C.document_counts(docs(spark, rows), stop=stop_list(STOP))
    return [r["line"] for r in R.report_lines(S.select_terms(counts, k=k)).orderBy("line_no").collect()], counts


def test_no_documents(spark):
    lines, counts = report(spark, [])
    assert lines == [""]
    total = [r["count"] for r in C.count_table(counts).collect() if r["kind"] == "total"]
    assert total == [0]


def test_only_stop_words(spark):
    lines, counts = report(spark, [("A", "the and"), ("B", "is a")])
    assert lines == [""]
    assert C.total_count(counts).first()["n"] == 2


def test_one_category_has_no_scores(spark):
    lines, counts = report(spark, [("A", "red blue"), ("A", "red green")])
    assert lines == [""]
    assert all(r["chi2"] is None for r in S.chi_square_scores(S.contingency_table(counts)).collect())


def test_term_in_every_document_is_unscored(spark):
    rows = [("A", "common red"), ("B", "common blue"), ("B", "common green")]
    _, counts = report(spark, rows)
    scores = {(r["category"], r["term"]): r["chi2"] for r in S.chi_square_scores(S.contingency_table(counts)).collect()}
    assert scores[("A", "common")] is None and scores[("B", "common")] is None
    assert scores[("A", "red")] is not None
    ranked = {r["term"] for r in S.select_terms(counts).collect()}
    assert "common" not in ranked


def test_category_without_tokens_counts_but_gets_no_line(spark):
    rows = [("A", "red blue"), ("B", "green red"), ("C", "the 123")]
    lines, counts = report(spark, rows)
    assert not any(line.startswith("C ") for line in lines)
    assert C.total_count(counts).first()["n"] == 3


def test_labels_in_code_point_order(spark):
    rows = [("a", "alpha x"), ("Z", "zulu y"), ("src10", "ten z"), ("src2", "two w")]
    lines, _ = report(spark, rows)
    assert [line.split(" ")[0] for line in lines[:-1]] == ["Z", "a", "src10", "src2"]


def test_two_categories_score_alike(spark):
    rows = [("A", "red blue"), ("A", "red"), ("B", "blue green"), ("B", "green")]
    _, counts = report(spark, rows)
    scores = {(r["category"], r["term"]): r["chi2"] for r in S.chi_square_scores(S.contingency_table(counts)).collect()}
    assert scores[("A", "blue")] == scores[("B", "blue")]
    assert all(0 <= v <= 4 for v in scores.values() if v is not None)
