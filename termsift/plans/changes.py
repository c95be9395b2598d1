"""What changes in the selection of terms from one time, or one sample of reviews, to another."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termsift.operators import counts as C
from termsift.operators import report as R
from termsift.operators import scoring as S
from termsift.operators.documents import labelled_documents
from termsift.operators.ingest import classify_lines, file_documents
from termsift.operators.numbering import number_rows
from termsift.operators.resampling import selection_shares, with_groups
from termsift.plans.reviews import K, read_stop_list, review_docs, utc_month
from termsift.sinks.writers import write_table
from termsift.sources.tables import read_table
from termsift.workspace import run_dir


def term_category_trend(spark: SparkSession, tables_dir: str, k: int = K) -> DataFrame:
    """``quarter, category, position, term, previous_rank, rank, rise``: terms on the rise.

    Terms are ranked within each category and UTC calendar quarter, all of them, and
    compared with the quarter before. The k that climbed most places are listed, under
    the first day of the later quarter. Quarters without documents are not bridged.
    """
    df = read_table(spark, tables_dir, "reviews", ["category", "review_text", "review_time"])
    docs = labelled_documents(df, keep=("review_time",)).withColumn("quarter", utc_month(F.col("review_time"), "quarter"))
    counts = C.document_counts(docs, stop=read_stop_list(spark, tables_dir), partition=("quarter",))
    scores = S.chi_square_scores(S.contingency_table(counts, partition=("quarter",)), partition=("quarter",))
    # A whole ranking has as many rows as a category has terms, so no window may hold it.
    ranked = number_rows(scores.where("chi2 is not null"), [F.desc("chi2"), "term"], within=("quarter", "category"), name="rank")
    earlier = ranked.select(
        F.add_months("quarter", 3).alias("quarter"), "category", "term", F.col("rank").alias("previous_rank")
    )
    rises = ranked.join(earlier, ["quarter", "category", "term"]).withColumn("rise", F.col("previous_rank") - F.col("rank"))
    order = Window.partitionBy("quarter", "category").orderBy(F.desc("rise"), "term")
    placed = rises.where("rise > 0").withColumn("position", F.row_number().over(order).cast("bigint"))
    return placed.where(F.col("position") <= k).select("quarter", "category", "position", "term", "previous_rank", "rank", "rise")


def report_diff(
    spark: SparkSession, tables_dir: str, before: datetime | None = None, after: datetime | None = None, output_dir: str | None = None
) -> DataFrame:
    """``kind, category, line_before, line_after, terms_gained, terms_lost``: report lines that changed.

    Compares the chi-square reports of all lines landed up to two times, by default the
    last two landings. With one landing the earlier report is an empty dictionary line.
    The lines are counted once: the later counts are the earlier ones and what came since.
    """
    lines = read_table(spark, tables_dir, "review_lines", ["value", "loaded_at"])
    if after is None or before is None:
        upto = F.lit(True) if after is None else F.col("loaded_at") <= F.lit(after)
        landings = [r[0] for r in lines.where(upto).select("loaded_at").distinct().orderBy(F.desc("loaded_at")).limit(2).collect()]
        after = after or (landings[0] if landings else None)
        before = before or (landings[1] if len(landings) > 1 else None)
    out = run_dir(spark, "report_diff", output_dir)
    landed = lines.where(F.col("loaded_at") <= F.lit(after).cast("timestamp"))
    known = F.coalesce(F.col("loaded_at") <= F.lit(before).cast("timestamp"), F.lit(False))
    docs = file_documents(classify_lines(landed)).withColumn("known", known)
    counts = write_table(C.document_counts(docs, stop=read_stop_list(spark, tables_dir), partition=("known",)), f"{out}/counts")
    later = counts.groupBy("category", "term", "is_doc").agg(F.sum("count").alias("count"))

    def report(counts: DataFrame, name: str) -> DataFrame:
        return R.report_parts(write_table(S.select_terms(counts, k=K), f"{out}/{name}"))

    return R.changed_lines(report(counts.where("known").drop("known"), "before"), report(later, "after"))


def selection_stability(spark: SparkSession, tables_dir: str, k: int = K) -> DataFrame:
    """``category, rank, term, stability``: how surely each selected term would be selected again.

    ``stability`` is the share of resamples of the reviews in which the term is again
    among the category's k best. Terms near 1 are lasting; low ones were chosen by chance.
    """
    docs = with_groups(review_docs(spark, tables_dir))
    counts = C.document_counts(docs, stop=read_stop_list(spark, tables_dir), partition=("group",))
    counts = write_table(counts, f"{run_dir(spark, 'selection_stability')}/counts")
    selected = S.select_terms(counts.groupBy("category", "term", "is_doc").agg(F.sum("count").alias("count")), k=k)
    shares = selection_shares(counts, k)
    stability = F.coalesce("stability", F.lit(0.0)).alias("stability")
    return selected.join(shares, ["category", "term"], "left").select("category", "rank", "term", stability)
