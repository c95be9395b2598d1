"""Report assembly: category lines, the merged dictionary and numbered lines.

A report has one line per category with ranked terms, then one dictionary
line. Its size is k terms per category, whatever the corpus size; the
per-category lines are built by a grouped aggregate over at most k rows each,
and only the final assembly gathers the (small) rendered report in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termsift.functions.stats import format_score


def _rendered_lines(ranked: DataFrame, label: str, decimals: int) -> DataFrame:
    """``label, line, terms``: one rendered line per label, with its ranked terms."""
    entries = F.array_sort(F.collect_list(F.struct("rank", "term", "chi2")))
    rendered = F.transform(entries, lambda e: F.concat(e["term"], F.lit(":"), format_score(e["chi2"], decimals)))
    return ranked.groupBy(label).agg(
        F.concat(F.col(label).cast("string"), F.lit(" "), F.array_join(rendered, " ")).alias("line"),
        F.collect_list("term").alias("terms"),
    )


def category_lines(ranked: DataFrame, label: str = "category", decimals: int = 6) -> DataFrame:
    """``label, line``: "label term:score term:score ..." in rank order."""
    return _rendered_lines(ranked, label, decimals).select(label, "line")


def merged_dictionary(ranked: DataFrame, distinct: bool = False) -> DataFrame:
    """One row ``dictionary, n_terms``: all selected terms sorted by code point.

    A term selected by two categories appears twice unless ``distinct``.
    """
    collected = F.collect_set("term") if distinct else F.collect_list("term")
    return ranked.agg(F.array_sort(collected).alias("terms")).select(
        F.array_join("terms", " ").alias("dictionary"), F.size("terms").cast("bigint").alias("n_terms")
    )


def report_lines(ranked: DataFrame, label: str = "category", decimals: int = 6, distinct: bool = False) -> DataFrame:
    """``line_no, line``: category lines in code-point order of the label, then the dictionary.

    Lines are rendered per label in parallel; one final aggregate orders them
    and appends the dictionary line, then ``posexplode`` numbers them. That
    aggregate holds the whole report, k terms per label, never the corpus.
    With nothing ranked the report is a single empty dictionary line.
    """
    lines = _rendered_lines(ranked, label, decimals)
    ordered = F.array_sort(F.collect_list(F.struct(F.col(label).cast("string").alias("key"), F.col("line"))))
    all_terms = F.flatten(F.collect_list("terms"))
    if distinct:
        all_terms = F.array_distinct(all_terms)
    report = lines.agg(ordered.alias("lines"), F.array_sort(all_terms).alias("terms")).select(
        F.concat(F.transform("lines", lambda x: x["line"]), F.array(F.array_join("terms", " "))).alias("report")
    )
    return report.select(F.posexplode("report").alias("pos", "line")).select(
        (F.col("pos") + 1).cast("bigint").alias("line_no"), "line"
    )


def report_parts(ranked: DataFrame, label: str = "category", decimals: int = 6) -> DataFrame:
    """``kind, label, line, terms``: the lines of a report, each with its terms, in no order.

    ``kind`` is ``category`` or ``dictionary``; the dictionary line is always there and has no label.
    """
    lines = _rendered_lines(ranked, label, decimals).select(F.lit("category").alias("kind"), F.col(label), "line", "terms")
    every = ranked.agg(F.array_sort(F.collect_list("term")).alias("terms"))
    dictionary = every.select(
        F.lit("dictionary").alias("kind"), F.lit(None).cast("string").alias(label), F.array_join("terms", " ").alias("line"), "terms"
    )
    return lines.unionByName(dictionary)


def changed_lines(before: DataFrame, after: DataFrame, label: str = "category") -> DataFrame:
    """``kind, label, line_before, line_after, terms_gained, terms_lost`` for the lines that differ.

    Both sides are :func:`report_parts`; a line that one of them lacks is null there.
    """
    old = before.select(F.struct("kind", label).alias("old"), F.col("line").alias("line_before"), F.col("terms").alias("had"))
    new = after.select(F.struct("kind", label).alias("new"), F.col("line").alias("line_after"), F.col("terms").alias("has"))
    pairs = old.join(new, F.col("old").eqNullSafe(F.col("new")), "full").where(~F.col("line_before").eqNullSafe(F.col("line_after")))
    none = F.array().cast("array<string>")

    def without(terms: str, others: str) -> Column:
        return F.array_join(F.array_sort(F.array_except(F.coalesce(terms, none), F.coalesce(others, none))), " ")

    own = F.coalesce("new", "old")
    return pairs.select(
        own["kind"].alias("kind"), own[label].alias(label), "line_before", "line_after",
        without("has", "had").alias("terms_gained"), without("had", "has").alias("terms_lost"),
    )


def escape_line_breaks(line: str = "line") -> Column:
    """Write raw line breaks inside a line as the two characters \\n and \\r,
    so a text sink keeps one physical line per report line."""
    return F.replace(F.replace(F.col(line), F.lit("\n"), F.lit("\\n")), F.lit("\r"), F.lit("\\r"))
