"""Helpers that several corpus operators share: stored steps, skew-safe lookups, components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsift.workspace import run_dir

SPREAD = 16


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a step to the session's shared folder and read it back.

    Later steps then neither repeat the work nor depend on single executors.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def look_up(rows: DataFrame, table: DataFrame, key: str, spread_by: str, how: str = "left") -> DataFrame:
    """Join rows to a table with one row per key, even if one key holds most rows.

    The rows of a key are dealt over ``SPREAD`` parts by another column, and the
    table's row is repeated for each part.
    """
    part = F.pmod(F.xxhash64(spread_by), F.lit(SPREAD)).cast("int")
    parts = F.explode(F.array(*[F.lit(i) for i in range(SPREAD)]))
    return (
        rows.withColumn("_part", part)
        .join(table.withColumn("_part", parts), [key, "_part"], how)
        .drop("_part")
    )


def connected_components(edges: DataFrame, name: str = "components") -> DataFrame:
    """``node, component``: for every node of ``edges(a, b)`` the smallest node it reaches.

    Works on stars: in turn, each node links its larger neighbours, then its
    smaller ones, to the smallest node it knows, until nothing changes. That
    takes a number of turns that grows with the logarithm of the longest chain.
    Edges stay distributed; only their count and checksum reach the driver.
    Nodes are longs and never null.
    """
    pairs = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    pairs, before = stored(pairs, name), None
    while True:
        mark = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                pairs.select("b", "b").distinct()
            )
        before = mark
        both = pairs.union(pairs.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (
            large.join(lowest, "a")
            .select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
            .select("e.a", "e.b")
        )
        pairs = stored(small.where("a <> b").distinct(), name)
