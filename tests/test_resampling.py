"""Shares of resamples against a plain bootstrap that counts every resample on its own."""

import random
from collections import Counter

import pytest

from termsift.operators import counts as C
from termsift.operators.resampling import selection_shares, with_groups
from termsift.plans import changes, reviews


def selected(docs, k):
    """The k best terms of each category in a list of (category, set of terms)."""
    n, labels = len(docs), Counter(c for c, _ in docs)
    terms = Counter(t for _, words in docs for t in words)
    ranked = {}
    for (label, term), a in Counter((c, t) for c, words in docs for t in words).items():
        b, c = terms[term] - a, labels[label] - a
        d = n - a - b - c
        if (a + b) * (a + c) * (b + d) * (c + d):
            ranked.setdefault(label, []).append((-n * (a * d - b * c) ** 2 / ((a + b) * (a + c) * (b + d) * (c + d)), term))
    return {(label, term) for label, found in ranked.items() for _, term in sorted(found)[:k]}


@pytest.mark.parametrize("size, groups", [(12, 4093), (900, 307)])
def test_shares_equal_a_plain_bootstrap(spark, out_dir, size, groups):
    rnd = random.Random(size)
    words = ["amp", "bolt", "cord", "dial", "edge", "fuse", "gear", "hook"]
    docs = []
    for i in range(size):
        label = rnd.choice("AAAB") if i else "C"
        docs.append((label, {w for j, w in enumerate(words) if rnd.random() < (0.3 + 0.04 * j if label == "A" else 0.4)}))
    df = spark.createDataFrame([(c, " ".join(sorted(ws)) or "7") for c, ws in docs], "category string, review_text string")
    C.document_counts(with_groups(df, groups), partition=("group",)).write.parquet(f"{out_dir}/counts")
    got = {(r["category"], r["term"]): r["stability"] for r in selection_shares(spark.read.parquet(f"{out_dir}/counts"), 3).collect()}
    times = 1500
    plain = Counter(x for _ in range(times) for x in selected(rnd.choices(docs, k=size), 3))
    for x in {*plain, *got}:
        assert abs(got.get(x, 0) - plain[x] / times) < 0.15, x


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_rows_are_those_of_the_ranking(spark, data_root, table):
    rows = changes.selection_stability(spark, f"{data_root}/{table}").collect()
    ranking = reviews.top_terms_per_category(spark, f"{data_root}/{table}").collect()
    assert sorted(tuple(r)[:3] for r in rows) == sorted(tuple(r)[:3] for r in ranking)
    assert all(0 <= r["stability"] <= 1 for r in rows) and any(r["stability"] > 0.5 for r in rows)


def test_no_documents(spark, out_dir):
    df = spark.createDataFrame([], "category string, review_text string")
    C.document_counts(with_groups(df), partition=("group",)).write.parquet(f"{out_dir}/counts")
    assert selection_shares(spark.read.parquet(f"{out_dir}/counts"), 3).count() == 0
