"""A six-review corpus worked out by hand: counts, cells, scores, rankings, report."""

import pytest

from termsift.operators import counts as C
from termsift.operators import report as R
from termsift.operators import scoring as S
from termsift.sources.stop_list import stop_list

from .helpers import CORPUS, STOP, docs, rows_of

# category, rank, term, a, b, c, d, chi2, d as written, chi2 as written
EXPECTED = [
    ("Audio", 1, "deep", 2, 0, 0, 4, 6.0, 4, 6.0),
    ("Audio", 2, "bass", 1, 0, 1, 4, 2.4, 6, 2.571429),
    ("Audio", 3, "sound", 1, 0, 1, 4, 2.4, 6, 2.571429),
    ("Audio", 4, "cable", 1, 1, 1, 3, 0.375, 7, 0.84375),
    ("Audio", 5, "great", 1, 2, 1, 2, 0.0, 8, 0.4),
    ("Garden", 1, "hose", 2, 0, 0, 4, 6.0, 4, 6.0),
    ("Garden", 2, "ft", 1, 0, 1, 4, 2.4, 6, 2.571429),
    ("Garden", 3, "cable", 1, 1, 1, 3, 0.375, 7, 0.84375),
    ("Garden", 4, "great", 1, 2, 1, 2, 0.0, 8, 0.4),
    ("Toys", 1, "puzzle", 1, 0, 1, 4, 2.4, 6, 2.571429),
    ("Toys", 2, "great", 1, 2, 1, 2, 0.0, 8, 0.4),
]
TF = {("Audio", "deep"): 3, ("Audio", "bass"): 2, ("Garden", "hose"): 3, ("Toys", "great"): 2}


@pytest.fixture(scope="module")
def counts(spark):
    return C.document_counts(docs(spark), stop=stop_list(STOP))


def test_count_table_has_all_kinds(counts):
    table = counts and C.count_table(counts)
    kinds = {}
    for r in table.collect():
        kinds[r["kind"]] = kinds.get(r["kind"], 0) + 1
    assert kinds == {"pair": 11, "term": 8, "category": 3, "total": 1}
    total = [r["count"] for r in table.collect() if r["kind"] == "total"]
    assert total == [6]
    cats = {r["category"]: r["count"] for r in table.collect() if r["kind"] == "category"}
    assert cats == {"Audio": 2, "Garden": 2, "Toys": 2}


def test_cells_and_scores(counts):
    got = {(r["category"], r["term"]): r for r in S.chi_square_scores(S.contingency_table(counts), keep_cells=True).collect()}
    for cat, _, term, a, b, c, d, chi2, _, _ in EXPECTED:
        r = got[(cat, term)]
        assert (r["a"], r["b"], r["c"], r["d"]) == (a, b, c, d)
        assert r["a"] + r["b"] + r["c"] + r["d"] == r["n"] == 6
        assert r["chi2"] == pytest.approx(chi2, rel=1e-12, abs=1e-12)


def test_as_written_cells(counts):
    got = {
        (r["category"], r["term"]): r
        for r in S.chi_square_scores(S.contingency_table(counts, d_formula="as_written"), keep_cells=True).collect()
    }
    for cat, _, term, *_, d_w, chi2_w in EXPECTED:
        assert got[(cat, term)]["d"] == d_w
        assert got[(cat, term)]["chi2"] == pytest.approx(chi2_w, rel=1e-6)


def test_ranking_breaks_ties_by_term(counts):
    ranked = rows_of(S.select_terms(counts, k=75), "category", "rank", "term")
    assert ranked == sorted((e[0], e[1], e[2]) for e in EXPECTED)


def test_term_frequency_counts_repeats(spark):
    tf = {(r["category"], r["term"]): r["tf"] for r in C.term_frequency(docs(spark), stop=stop_list(STOP)).collect()}
    for key, value in TF.items():
        assert tf[key] == value
    pairs = {(r["category"], r["term"]): r["a"] for r in C.pair_counts(C.document_counts(docs(spark), stop=stop_list(STOP))).collect()}
    assert all(tf[k] >= a for k, a in pairs.items())


def test_report_at_k2(counts):
    lines = [r["line"] for r in R.report_lines(S.select_terms(counts, k=2)).orderBy("line_no").collect()]
    assert lines == [
        "Audio deep:6.000000 bass:2.400000",
        "Garden hose:6.000000 ft:2.400000",
        "Toys puzzle:2.400000 great:0.000000",
        "bass deep ft great hose puzzle",
    ]


def test_dictionary_keeps_repeats(counts):
    row = R.merged_dictionary(S.select_terms(counts, k=75)).first()
    assert row["dictionary"] == "bass cable cable deep ft great great great hose puzzle sound"
    assert row["n_terms"] == 11
    distinct = R.merged_dictionary(S.select_terms(counts, k=75), distinct=True).first()
    assert distinct["dictionary"] == "bass cable deep ft great hose puzzle sound"


def test_doubling_every_line_doubles_counts(spark):
    single = C.count_table(C.document_counts(docs(spark), stop=stop_list(STOP)))
    double = C.count_table(C.document_counts(docs(spark, CORPUS + CORPUS), stop=stop_list(STOP)))
    a = {(r["kind"], r["term"], r["category"]): r["count"] for r in single.collect()}
    b = {(r["kind"], r["term"], r["category"]): r["count"] for r in double.collect()}
    assert b == {k: 2 * v for k, v in a.items()}


def test_results_survive_repartitioning(spark, counts):
    base = rows_of(S.select_terms(counts, k=75), "category", "rank", "term", "chi2")
    spread = C.document_counts(docs(spark).repartition(5), stop=stop_list(STOP))
    assert rows_of(S.select_terms(spread, k=75), "category", "rank", "term", "chi2") == base
