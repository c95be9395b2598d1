"""Jobs that follow when reviews are written: what came before, bursts, samples to work with."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termsift.operators.documents import labelled_documents
from termsift.operators.timelines import DAY, bursts, latest_before, span
from termsift.sinks.writers import write_table
from termsift.sources.tables import read_table
from termsift.workspace import run_dir


def preceding_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``review_id, product_id, rating, preceding_id, preceding_rating``: what a reviewer could read last.

    The preceding review is the one of the same product that had arrived last when this
    one was written.
    """
    columns = ["review_id", "product_id", "rating", "review_time", "ingested_at"]
    reviews = read_table(spark, tables_dir, "reviews", columns).dropDuplicates(["review_id"])
    found = latest_before(reviews, "product_id", "review_id", "review_time", "ingested_at", "rating")
    return reviews.join(found, "review_id").select(
        "review_id", "product_id", "rating", F.col("latest_review_id").alias("preceding_id"), F.col("latest_rating").alias("preceding_rating")
    )


def review_bursts(spark: SparkSession, tables_dir: str, days: int = 14, at_least: int = 3) -> DataFrame:
    """Where a burst of reviews for a product and a burst by one reviewer have reviews in common.

    A burst is a run of at least ``at_least`` reviews, each at most ``days`` after the one before.
    """
    reviews = read_table(spark, tables_dir, "reviews", ["review_id", "product_id", "reviewer_id", "review_time"]).dropDuplicates(["review_id"])
    gap = days * DAY
    keys = []
    joined = reviews.select("product_id", "reviewer_id", span("review_time", gap).alias("span"))
    for key, name in (("product_id", "product"), ("reviewer_id", "reviewer")):
        runs = bursts(reviews, key, "review_time", gap).where(F.col("events") >= at_least).drop("events")
        joined = joined.join(runs.withColumnsRenamed({"burst_from": f"{name}_from", "burst_to": f"{name}_to"}), [key, "span"])
        keys += [key, f"{name}_from", f"{name}_to"]
    return joined.groupBy(*keys).agg(F.count("*").alias("common_reviews"))


def development_sample(spark: SparkSession, tables_dir: str, size: int = 100, seed: int = 1, output_dir: str | None = None) -> DataFrame:
    """``category, review_id, weight, estimate``: a sample of ``size`` reviews per category, favouring helpful ones.

    Priority sampling: each review gets a fixed random number u from its id and the
    seed, and those with the largest weight / u are drawn. The first one not drawn gives
    the least weight that a drawn one stands for, so sums of estimates are right on
    average. The sample does not depend on partitions, and parts of it can be merged.
    The drawn reviews are also written as JSON lines that the file jobs read.
    """
    df = read_table(spark, tables_dir, "reviews", ["review_id", "category", "review_text", "helpful"])
    docs = labelled_documents(df, keep=("review_id", "helpful"))
    votes = F.greatest(F.coalesce(F.get("helpful", F.lit(0)).cast("long"), F.lit(0)), F.lit(0))
    # 52 bits of the digest, in the middle of their step, so never 0 or 1.
    digest = F.conv(F.substring(F.sha2(F.concat_ws(":", F.lit(seed), "review_id"), 256), 1, 13), 16, 10)
    chance = (digest.cast("double") + 0.5) / float(2**52)
    weighted = docs.select("category", "review_id", (votes + 1).alias("weight"), chance.alias("u")).distinct()
    order = Window.partitionBy("category").orderBy(F.desc("priority"), "review_id")
    first = weighted.withColumn("priority", F.col("weight") / F.col("u")).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size + 1)
    # At most size + 1 rows per category from here on.
    limit = F.max(F.when(F.col("rank") == size + 1, F.col("priority"))).over(Window.partitionBy("category"))
    estimate = F.greatest(F.col("weight").cast("double"), F.coalesce(limit, F.lit(0.0)))
    out = run_dir(spark, "development_sample", output_dir)
    drawn = first.withColumn("estimate", estimate).where(F.col("rank") <= size)
    drawn = write_table(drawn.select("category", "review_id", "weight", "estimate"), f"{out}/drawn")
    texts = docs.join(drawn.select("review_id"), "review_id", "left_semi").dropDuplicates(["review_id"])
    line = F.to_json(F.struct("category", F.col("review_text").alias("reviewText")))
    texts.select(line.alias("value")).repartition(1).write.text(f"{out}/reviews.json")
    return drawn
