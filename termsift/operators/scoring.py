"""Contingency tables, chi-square scores and per-label rankings.

Only observed (term, label) pairs are scored; the vocabulary is never crossed
with the labels. Marginals are attached with equi-joins on the pair table,
which is far smaller than the token stream: per-term totals by ``term`` and
per-label totals by the label. Adaptive execution turns either join into a
broadcast when its measured size is small. The corpus size is a scalar
subquery, evaluated once.

Rankings use ``row_number`` over a window partitioned by label with a filter on
the rank, which Spark plans as a partial top-k before the shuffle
(``WindowGroupLimit``): a label holding a third of all pairs sends at most k
rows per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termsift.functions.stats import chi_square, fourth_cell
from termsift.operators.counts import label_counts, pair_counts, partition_totals, term_counts, total_scalar


def contingency_table(
    counts: DataFrame,
    label: str = "category",
    d_formula: str = "textbook",
    partition: tuple[str, ...] = (),
) -> DataFrame:
    """``partition..., term, label, n, n_term, n_category, a, b, c, d`` for every observed pair.

    b = n_term - a, c = n_category - a and d as :func:`fourth_cell` chooses.
    With ``partition`` every group is its own corpus and n is per group.
    """
    p = list(partition)
    pairs = pair_counts(counts, label, partition)
    joined = pairs.join(term_counts(counts, label, partition), [*p, "term"]).join(
        label_counts(counts, label, partition), [*p, label]
    )
    if partition:
        joined = joined.join(partition_totals(counts, label, partition), p)
        n = F.col("n")
    else:
        n = total_scalar(counts, label)
    a, nt, nc = F.col("a"), F.col("n_term"), F.col("n_category")
    b, c = nt - a, nc - a
    return joined.select(
        *p,
        "term",
        label,
        n.alias("n"),
        "n_term",
        "n_category",
        "a",
        b.alias("b"),
        c.alias("c"),
        fourth_cell(n, a, b, c, d_formula).alias("d"),
    )


def chi_square_scores(
    contingency: DataFrame,
    label: str = "category",
    keep_cells: bool = False,
    partition: tuple[str, ...] = (),
) -> DataFrame:
    """``partition..., term, label, chi2``: one category against the rest, null when undefined."""
    score = chi_square(F.col("n"), F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("chi2")
    if keep_cells:
        return contingency.select("*", score)
    return contingency.select(*partition, "term", label, score)


def top_terms(
    scores: DataFrame,
    label: str = "category",
    k: int = 75,
    score: str = "chi2",
    partition: tuple[str, ...] = (),
) -> DataFrame:
    """``partition..., label, rank, term, score``: the k best terms per label.

    Rank counts from 1 by score descending, ties broken by term in code-point
    order; null scores are left out. ``partition`` ranks separately within
    further groups (a month, a window).
    """
    keys = [*partition, label]
    w = Window.partitionBy(*keys).orderBy(F.col(score).desc(), F.col("term").asc())
    ranked = scores.where(F.col(score).isNotNull()).withColumn("rank", F.row_number().over(w).cast("bigint"))
    return ranked.where(F.col("rank") <= k).select(*keys, "rank", "term", score)


def over_represented(a: str = "a", b: str = "b", c: str = "c", d: str = "d"):
    """ad > bc: the term is relatively more common inside the category than outside."""
    dec = "decimal(38,0)"
    return F.col(a).cast(dec) * F.col(d).cast(dec) > F.col(b).cast(dec) * F.col(c).cast(dec)


def select_terms(
    counts: DataFrame,
    label: str = "category",
    k: int = 75,
    d_formula: str = "textbook",
    positive_only: bool = False,
    partition: tuple[str, ...] = (),
) -> DataFrame:
    """From document counts to the ranked top-k rows, in one lazy plan."""
    table = contingency_table(counts, label, d_formula, partition)
    scored = chi_square_scores(table, label, keep_cells=positive_only, partition=partition)
    if positive_only:
        scored = scored.where(over_represented()).select(*partition, "term", label, "chi2")
    return top_terms(scored, label, k, partition=partition)


def best_category(scores: DataFrame, counts: DataFrame, label: str = "category") -> DataFrame:
    """``term, best_category, chi2, n_term``: the label each term scores highest in.

    Ties go to the label first in code-point order. A min over the struct
    (-chi2, label) keeps this a plain hash aggregate by term, with partial
    aggregation, however many labels a term occurs in.
    """
    best = (
        scores.where(F.col("chi2").isNotNull())
        .groupBy("term")
        .agg(F.min(F.struct((-F.col("chi2")).alias("neg"), F.col(label).alias("lab"))).alias("m"))
    )
    return best.select(
        "term", F.col("m.lab").alias("best_category"), (-F.col("m.neg")).alias("chi2")
    ).join(term_counts(counts, label), "term")
