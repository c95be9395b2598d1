"""Document and occurrence counts.

The central operator is :func:`document_counts`: one scan, one explode and one
hash aggregate give, per label, both the number of documents that contain each
term and the number of documents of the label. Each document contributes its
distinct terms plus one marker row (an empty term, which no tokenizer emits);
the marker rows count the documents, including those left without any term.
Spark's partial aggregation collapses repeats on the map side, so a label
holding a third of the corpus sends at most one row per (label, term) per map
task into the shuffle.

Everything else (term document frequency, per-label and total document counts,
the four-kind count table) is derived from that aggregate. Pair rows and
document rows are told apart by ``is_doc``, a column computed by the aggregate
itself: Catalyst cannot push a filter on it below the aggregate, so every
derived branch shares one aggregate subtree and Spark reuses its shuffle output
instead of scanning and tokenizing the text again for each branch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termsift.functions.text import Profile, terms, tokens, without_stop_words
from termsift.sources.stop_list import EMPTY, StopList


def _inline(stop: StopList) -> tuple[str, ...]:
    return stop.inline or ()


def document_counts(
    docs: DataFrame,
    label: str = "category",
    text: str = "review_text",
    profile: str | Profile = "standard",
    stop: StopList = EMPTY,
    partition: tuple[str, ...] = (),
) -> DataFrame:
    """``partition..., label, term, count, is_doc``: documents of ``label`` containing ``term``.

    Rows with ``is_doc`` (and a null ``term``) hold the number of documents of
    the label. The token expression is exploded inline so that Catalyst keeps
    one copy of it. ``partition`` columns (a month, a window) split the corpus
    into independent corpora counted side by side.
    """
    return stop.remove_from(count_documents(docs, terms(text, profile, _inline(stop), distinct=True), label, partition))


def count_documents(docs: DataFrame, words: Column, label: str = "category", partition: tuple[str, ...] = ()) -> DataFrame:
    """The same counts for any array of distinct, non-empty strings per document, such as phrases."""
    with_marker = F.concat(words, F.array(F.lit(_MARKER)))
    exploded = docs.select(*partition, F.col(label), F.explode(with_marker).alias("term"))
    counts = exploded.groupBy(*partition, label, "term").agg(
        F.count(F.lit(1)).alias("count"), F.max(F.col("term") == F.lit(_MARKER)).alias("is_doc")
    )
    return with_doc_rows(counts, partition, label)


_MARKER = ""


def with_doc_rows(counts: DataFrame, partition: tuple[str, ...], label: str) -> DataFrame:
    """Null the marker term of document rows; ``is_doc`` keeps telling them apart."""
    return counts.select(
        *partition,
        label,
        F.when(~F.col("is_doc"), F.col("term")).alias("term"),
        "count",
        "is_doc",
    )


def pair_counts(counts: DataFrame, label: str = "category", partition: tuple[str, ...] = ()) -> DataFrame:
    """``partition..., term, label, a``: documents of the label that contain the term."""
    return counts.where(~F.col("is_doc")).select(*partition, "term", label, F.col("count").alias("a"))


def label_counts(counts: DataFrame, label: str = "category", partition: tuple[str, ...] = ()) -> DataFrame:
    """``partition..., label, n_category``: documents per label, with or without surviving terms."""
    return counts.where(F.col("is_doc")).select(*partition, label, F.col("count").alias("n_category"))


def term_counts(counts: DataFrame, label: str = "category", partition: tuple[str, ...] = ()) -> DataFrame:
    """``partition..., term, n_term``: documents of any label containing the term.

    Exact as the sum of the pair counts, since a document has one label.
    """
    return pair_counts(counts, label, partition).groupBy(*partition, "term").agg(F.sum("a").alias("n_term"))


def total_count(counts: DataFrame, label: str = "category") -> DataFrame:
    """One row ``n``: all documents, 0 for an empty corpus."""
    return label_counts(counts, label).agg(F.coalesce(F.sum("n_category"), F.lit(0)).cast("bigint").alias("n"))


def partition_totals(counts: DataFrame, label: str, partition: tuple[str, ...]) -> DataFrame:
    """``partition..., n``: documents per partition (one row per month or window)."""
    return label_counts(counts, label, partition).groupBy(*partition).agg(F.sum("n_category").alias("n"))


def total_scalar(counts: DataFrame, label: str = "category") -> Column:
    """The corpus size as a scalar subquery column, evaluated once per query."""
    return total_count(counts, label).scalar()


def count_table(counts: DataFrame, label: str = "category") -> DataFrame:
    """The four kinds of count in one table: ``kind, term, category, count``.

    ``pair`` rows hold a, ``term`` rows n_term, ``category`` rows the documents
    of a label and one ``total`` row the corpus size. A label ``*`` is an
    ordinary label; the kind column tells the rows apart.
    """
    null = F.lit(None).cast("string")
    pairs = pair_counts(counts, label).select(
        F.lit("pair").alias("kind"), "term", F.col(label).cast("string").alias("category"), F.col("a").alias("count")
    )
    per_term = term_counts(counts, label).select(
        F.lit("term").alias("kind"), "term", null.alias("category"), F.col("n_term").alias("count")
    )
    per_label = label_counts(counts, label).select(
        F.lit("category").alias("kind"), null.alias("term"), F.col(label).cast("string").alias("category"),
        F.col("n_category").alias("count"),
    )
    total = total_count(counts, label).select(
        F.lit("total").alias("kind"), null.alias("term"), null.alias("category"), F.col("n").alias("count")
    )
    return pairs.unionByName(per_term).unionByName(per_label).unionByName(total)


def counts_from_count_table(table: DataFrame) -> DataFrame:
    """Rebuild the ``category, term, count`` aggregate from a stored count table.

    Pair rows give the (term, category) counts and category rows the per-label
    document counts; term and total rows are derived again on use.
    """
    return table.where(F.col("kind").isin("pair", "category")).select(
        "category",
        F.when(F.col("kind") == "pair", F.col("term")).alias("term"),
        "count",
        (F.col("kind") == "category").alias("is_doc"),
    )


def term_frequency(
    docs: DataFrame,
    label: str = "category",
    text: str = "review_text",
    profile: str | Profile = "standard",
    stop: StopList = EMPTY,
    partition: tuple[str, ...] = (),
) -> DataFrame:
    """``partition..., label, term, tf``: occurrences of each term over the label's documents, repeats included."""
    toks = without_stop_words(tokens(text, profile), _inline(stop))
    exploded = docs.select(*partition, F.col(label), F.explode(toks).alias("term"))
    tf = exploded.groupBy(*partition, label, "term").agg(F.count(F.lit(1)).alias("tf"))
    return stop.remove_from(tf)


def document_terms(
    docs: DataFrame,
    key: str,
    text: str = "review_text",
    profile: str | Profile = "standard",
    stop: StopList = EMPTY,
) -> DataFrame:
    """``key, term``: one row per document key and distinct term of its text."""
    exploded = docs.select(F.col(key), F.explode(terms(text, profile, _inline(stop), distinct=True)).alias("term"))
    return stop.remove_from(exploded)
