"""Term-selection jobs over the parsed review table.

Every job reads ``reviews`` (and ``stop_words`` where it applies stop words)
from ``tables_dir`` and returns a lazy DataFrame. Documents are rows with a
non-empty label and text; repeated rows count again unless a job says
otherwise. Terms follow the ``standard`` tokenizer profile with the normalized
stop list unless a job names another profile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsift.functions.text import terms
from termsift.operators import counts as C
from termsift.operators import report as R
from termsift.operators import scoring as S
from termsift.operators.documents import labelled_documents
from termsift.sinks.writers import write_report_text, write_table
from termsift.sources.stop_list import EMPTY, StopList, stop_list
from termsift.sources.tables import read_table
from termsift.workspace import run_dir

K = 75

_MICROS_PER_DAY = 86_400_000_000


def utc_month(ts, unit: str = "month"):
    """First day of the UTC calendar month (or quarter) of a timestamp, whatever the session time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))
    return F.trunc(day, unit)


_STOP_LISTS: dict[tuple, StopList] = {}


def read_stop_list(spark: SparkSession, tables_dir: str) -> StopList:
    """The normalized stop list of ``stop_words``, inlined when small.

    An inlined list is kept per session and re-read when the files change, so
    jobs do not each run a small job to load the same words.
    """
    from termsift.sources.tables import list_files, table_path

    path = table_path(tables_dir, "stop_words")
    try:
        key = (spark.sparkContext.applicationId, path, tuple(sorted(list_files(spark, path))))
    except Exception:
        key = None
    if key is not None and key in _STOP_LISTS:
        return _STOP_LISTS[key]
    loaded = stop_list(read_table(spark, tables_dir, "stop_words", ["word"], spread=False))
    if key is not None and loaded.table is None:
        _STOP_LISTS[key] = loaded
    return loaded


def review_docs(
    spark: SparkSession,
    tables_dir: str,
    label: str = "category",
    text: str = "review_text",
    keep_empty: bool = False,
    keep: tuple[str, ...] = (),
    dedupe: bool = False,
) -> DataFrame:
    cols = list(dict.fromkeys([*keep, label, text] + (["review_id"] if dedupe else [])))
    df = read_table(spark, tables_dir, "reviews", cols)
    if dedupe:
        # Rows sharing a review_id are identical copies: keep one of each.
        df = df.dropDuplicates(["review_id"])
    return labelled_documents(df, label, text, keep_empty, keep)


def review_counts(
    spark: SparkSession,
    tables_dir: str,
    label: str = "category",
    text: str = "review_text",
    profile: str = "standard",
    stop: bool = True,
    keep_empty: bool = False,
    dedupe: bool = False,
) -> DataFrame:
    docs = review_docs(spark, tables_dir, label, text, keep_empty, dedupe=dedupe)
    sl = read_stop_list(spark, tables_dir) if stop else EMPTY
    return C.document_counts(docs, label, text, profile, sl)


# Documents and tokens -------------------------------------------------------


def review_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews that count as documents: label and text both non-null and non-empty."""
    return review_docs(spark, tables_dir, keep=("review_id",))


def review_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``review_id, term``: the distinct terms of each review (standard profile, stop list).

    Repeated rows of one review are copies, so all but one go before texts are tokenized.
    """
    docs = review_docs(spark, tables_dir, keep=("review_id",), dedupe=True)
    return C.document_terms(docs, "review_id", "review_text", "standard", read_stop_list(spark, tables_dir))


def _token_positions(spark: SparkSession, tables_dir: str, profile: str) -> DataFrame:
    from termsift.functions.text import tokens

    df = read_table(spark, tables_dir, "reviews", ["review_id", "review_text"])
    one_per_review = df.where(F.col("review_text").isNotNull()).dropDuplicates(["review_id"])
    exploded = one_per_review.select("review_id", F.posexplode(tokens("review_text", profile)).alias("p", "token"))
    return exploded.select("review_id", (F.col("p") + 1).cast("bigint").alias("pos"), "token")


def review_tokens_space_tab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``review_id, pos, token``: space-and-tab tokens in text order, repeats kept."""
    return _token_positions(spark, tables_dir, "space_tab")


def review_tokens_keep_backslash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``review_id, pos, token``: as space-and-tab, with backslashes kept inside tokens."""
    return _token_positions(spark, tables_dir, "space_tab_keep_backslash")


# Counts --------------------------------------------------------------------


def term_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``category, term, tf``: occurrences per category, repeats within a review included."""
    docs = review_docs(spark, tables_dir)
    return C.term_frequency(docs, "category", "review_text", "standard", read_stop_list(spark, tables_dir))


def category_doc_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``term, category, a``: documents of each category containing each term."""
    return C.pair_counts(review_counts(spark, tables_dir))


def term_doc_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``term, n_term``: document frequency over the whole corpus."""
    return C.term_counts(review_counts(spark, tables_dir))


def category_doc_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``category, n_category``: documents per category, with or without terms.

    Counted from the documents directly; no tokenizing is needed.
    """
    docs = review_docs(spark, tables_dir)
    return docs.groupBy("category").agg(F.count(F.lit(1)).alias("n_category"))


def total_doc_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row ``n``: documents in the corpus, 0 when there are none."""
    return review_docs(spark, tables_dir).agg(F.count(F.lit(1)).alias("n"))


def count_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``kind, term, category, count``: pair, term, category and total counts in one table."""
    return C.count_table(review_counts(spark, tables_dir))


def corpus_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``category, documents, empty_documents, distinct_terms, occurrences`` per label.

    One pass: each document emits its distinct terms and one marker row that
    carries its token count, then one aggregate by (label, term) and a small
    second aggregate by label.
    """
    from termsift.functions.text import tokens, without_stop_words

    sl = read_stop_list(spark, tables_dir)
    docs = review_docs(spark, tables_dir)
    if sl.table is not None:
        return _profile_with_stop_table(docs, sl)
    toks = docs.select("category", without_stop_words(tokens("review_text"), sl.inline or ()).alias("toks"))
    entry = F.struct
    rows = F.concat(
        F.transform(
            F.array_distinct("toks"),
            lambda t: entry(t.alias("term"), F.lit(0).alias("occ"), F.lit(0).alias("empty")),
        ),
        F.array(
            entry(
                F.lit(None).cast("string").alias("term"),
                F.size("toks").alias("occ"),
                (F.size("toks") == 0).cast("int").alias("empty"),
            )
        ),
    )
    # explode_outer keeps Catalyst from inferring a size filter that would
    # re-run the tokenizer; every array here holds the marker, so no row is lost.
    exploded = toks.select("category", F.explode_outer(rows).alias("r")).select("category", "r.*")
    per_pair = exploded.groupBy("category", "term").agg(
        F.count(F.lit(1)).alias("c"), F.sum("occ").alias("occ"), F.sum("empty").alias("empty")
    )
    is_marker = F.col("term").isNull()
    return per_pair.groupBy("category").agg(
        F.sum(F.when(is_marker, F.col("c"))).cast("bigint").alias("documents"),
        F.sum(F.when(is_marker, F.col("empty"))).cast("bigint").alias("empty_documents"),
        F.count_if(~is_marker).cast("bigint").alias("distinct_terms"),
        F.coalesce(F.sum(F.when(is_marker, F.col("occ"))), F.lit(0)).cast("bigint").alias("occurrences"),
    )


def _profile_with_stop_table(docs: DataFrame, sl: StopList) -> DataFrame:
    """The same profile when the stop list is too long to inline: tokens are joined to it."""
    from termsift.functions.text import tokens

    numbered = docs.withColumn("doc", F.monotonically_increasing_id())
    exploded = numbered.select("category", "doc", F.explode(tokens("review_text")).alias("term"))
    counted = exploded.groupBy("category", "doc", "term").agg(F.count(F.lit(1)).alias("tf"))
    per_doc = sl.remove_from(counted)
    words = per_doc.groupBy("category").agg(
        F.count_distinct("doc").alias("filled"), F.count_distinct("term").alias("terms"), F.sum("tf").alias("tf")
    )
    zero = F.lit(0).cast("bigint")
    return (
        docs.groupBy("category")
        .agg(F.count(F.lit(1)).alias("documents"))
        .join(words, "category", "left")
        .select(
            "category",
            "documents",
            (F.col("documents") - F.coalesce("filled", zero)).alias("empty_documents"),
            F.coalesce("terms", zero).alias("distinct_terms"),
            F.coalesce("tf", zero).alias("occurrences"),
        )
    )


# Scores and rankings ---------------------------------------------------------


def contingency_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2x2 document table of every observed (term, category) pair with corpus totals."""
    return S.contingency_table(review_counts(spark, tables_dir))


def chi_square_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``term, category, chi2`` for every observed pair."""
    return S.chi_square_scores(S.contingency_table(review_counts(spark, tables_dir)))


def chi_square_scores_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores with the fourth cell written as d' = n - (a - b - c)."""
    return S.chi_square_scores(S.contingency_table(review_counts(spark, tables_dir), d_formula="as_written"))


def top_terms_per_category(spark: SparkSession, tables_dir: str, k: int = K) -> DataFrame:
    """``category, rank, term, chi2``: the k terms that best distinguish each category."""
    return S.select_terms(review_counts(spark, tables_dir), k=k)


def top_terms_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top terms ranked by the written fourth-cell formula."""
    return S.select_terms(review_counts(spark, tables_dir), d_formula="as_written")


def top_terms_keep_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top terms when empty labels and empty texts count as documents."""
    return S.select_terms(review_counts(spark, tables_dir, keep_empty=True))


def top_terms_space_tab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top terms with the space-and-tab tokenizer (and the stop list)."""
    return S.select_terms(review_counts(spark, tables_dir, profile="space_tab"))


def top_terms_without_stop_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top terms with the standard tokenizer and no stop list."""
    return S.select_terms(review_counts(spark, tables_dir, stop=False))


def top_terms_deduplicated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top terms after dropping re-delivered copies of a review (same review_id)."""
    return S.select_terms(review_counts(spark, tables_dir, dedupe=True))


def top_positive_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top terms among those over-represented in their category (ad > bc)."""
    return S.select_terms(review_counts(spark, tables_dir), positive_only=True)


def summary_top_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top terms of the review headlines (``summary``) instead of the review text."""
    return S.select_terms(review_counts(spark, tables_dir, text="summary"))


def top_terms_by_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``rating, rank, term, chi2``: terms that distinguish each star rating."""
    return S.select_terms(review_counts(spark, tables_dir, label="rating"), label="rating")


def top_terms_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``product_id, rank, term, chi2``: terms that distinguish each product's reviews."""
    return S.select_terms(review_counts(spark, tables_dir, label="product_id"), label="product_id")


def reviewer_top_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``reviewer_id, rank, term, chi2``: terms that set each reviewer apart from all others.

    Every review with a text counts, with or without a category.
    """
    df = read_table(spark, tables_dir, "reviews", ["reviewer_id", "review_text"])
    counts = C.document_counts(df.where(F.col("review_text") != ""), "reviewer_id", stop=read_stop_list(spark, tables_dir))
    return S.select_terms(counts, label="reviewer_id")


def term_example_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``category, rank, term, review_id, review_text``: a review to read for every selected term.

    It is the review of the category with the most helpful votes among those that
    use the term, the one with the smallest id among equals. Only selected terms
    reach the choice, and texts are fetched for the chosen reviews alone.
    """
    df = read_table(spark, tables_dir, "reviews", ["review_id", "category", "review_text", "helpful"])
    docs = labelled_documents(df, keep=("review_id", "helpful"))
    stop = read_stop_list(spark, tables_dir)
    selected = S.select_terms(C.document_counts(docs, stop=stop)).select("category", "rank", "term")
    # Stored, its size is known, so that a small selection filters the terms before any shuffle.
    selected = write_table(selected, run_dir(spark, "term_example_reviews"))
    votes = F.coalesce(F.get("helpful", F.lit(0)).cast("bigint"), F.lit(0))
    uses = docs.select(
        "category", "review_id", votes.alias("votes"), F.explode(terms("review_text", "standard", stop.inline or ())).alias("term")
    )
    best = (
        uses.join(selected, ["category", "term"])
        .groupBy("category", "rank", "term")
        .agg(F.min(F.struct((-F.col("votes")).alias("fewest"), "review_id")).alias("best"))
        .select("category", "rank", "term", "best.review_id")
    )
    chosen = docs.join(best.select("review_id"), "review_id", "left_semi").dropDuplicates(["review_id"])
    return best.join(chosen.select("review_id", "review_text"), "review_id").select("category", "rank", "term", "review_id", "review_text")


def top_terms_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``month, category, rank, term, chi2``: rankings computed within each UTC calendar month."""
    df = read_table(spark, tables_dir, "reviews", ["category", "review_text", "review_time"])
    docs = labelled_documents(df, keep=("review_time",)).select(
        utc_month(F.col("review_time")).alias("month"),
        "category",
        "review_text",
    )
    counts = C.document_counts(docs, stop=read_stop_list(spark, tables_dir), partition=("month",))
    return S.select_terms(counts, partition=("month",))


def term_best_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``term, best_category, chi2, n_term``: the category each term is most associated with."""
    counts = review_counts(spark, tables_dir)
    return S.best_category(S.chi_square_scores(S.contingency_table(counts)), counts)


# Reports -------------------------------------------------------------------


def category_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``category, line``: each category's ranked terms and scores as one line."""
    return R.category_lines(top_terms_per_category(spark, tables_dir))


def merged_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``dictionary, n_terms``: every selected term, sorted, repeats kept."""
    return R.merged_dictionary(top_terms_per_category(spark, tables_dir))


def merged_dictionary_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``dictionary, n_terms``: every selected term once, sorted."""
    return R.merged_dictionary(top_terms_per_category(spark, tables_dir), distinct=True)


def shared_selected_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``term, n_categories``: terms selected by two or more categories."""
    ranked = top_terms_per_category(spark, tables_dir)
    return (
        ranked.groupBy("term")
        .agg(F.count(F.lit(1)).alias("n_categories"))
        .where(F.col("n_categories") >= 2)
    )


def category_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``category_1, category_2, shared, jaccard`` for category pairs sharing a selected term.

    An equi-join of the ranking with itself on term. Each category selects at
    most k terms, so a term joins with at most as many rows as there are
    categories and the join output is bounded by k x categories^2.
    """
    ranked = top_terms_per_category(spark, tables_dir).select("category", "term")
    sizes = ranked.groupBy("category").agg(F.count(F.lit(1)).alias("size"))
    left = ranked.select(F.col("category").alias("category_1"), "term")
    right = ranked.select(F.col("category").alias("category_2"), "term")
    shared = (
        left.join(right, "term")
        .where(F.col("category_1") < F.col("category_2"))
        .groupBy("category_1", "category_2")
        .agg(F.count(F.lit(1)).alias("shared"))
    )
    s1 = sizes.select(F.col("category").alias("category_1"), F.col("size").alias("s1"))
    s2 = sizes.select(F.col("category").alias("category_2"), F.col("size").alias("s2"))
    return shared.join(s1, "category_1").join(s2, "category_2").select(
        "category_1",
        "category_2",
        "shared",
        (F.col("shared") / (F.col("s1") + F.col("s2") - F.col("shared"))).alias("jaccard"),
    )


def report_lines(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """``line_no, line``: the full report. Also writes it as one text file.

    The numbered lines are stored first, then the text file is written from the
    stored rows, so the ranking is computed once.
    """
    out = run_dir(spark, "report_lines", output_dir)
    stored = write_table(R.report_lines(top_terms_per_category(spark, tables_dir)), f"{out}/lines")
    write_report_text(stored, f"{out}/report.txt")
    return stored


def load_stop_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word``: the stop list, stripped of surrounding white space, lower-cased and deduplicated."""
    from termsift.sources.stop_list import load_stop_list as normalize

    return normalize(read_table(spark, tables_dir, "stop_words", ["word"], spread=False))


def label_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``label_key, label, documents, variants``: labels that differ only in case or white space.

    Labels compare exactly, so " Books", "books" and "Books" are scored as
    three categories and split each other's counts. Every label of a document
    is keyed by its stripped, lower-cased form; keys with more than one
    spelling are reported, one row per spelling, with its document count and
    the number of spellings of its key.
    """
    from pyspark.sql import Window

    from termsift.sources.stop_list import normalize_word

    per_label = review_docs(spark, tables_dir).groupBy("category").agg(F.count(F.lit(1)).alias("documents"))
    keyed = per_label.select(normalize_word("category").alias("label_key"), F.col("category").alias("label"), "documents")
    spellings = F.count(F.lit(1)).over(Window.partitionBy("label_key"))
    return keyed.withColumn("variants", spellings).where(F.col("variants") > 1)
