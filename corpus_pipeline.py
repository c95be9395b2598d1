"""Prepare a corpus for training: from raw documents to packed sequences.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents it leaves,
with the columns of ``documents``; the last returns the packed pieces. ``run``
writes every stage's result to the session's shared folder before the next reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsift.llm import line_dedup, packing, quality, repeats, simhash
from termsift.llm.jobs import BYTE_VOCABULARY, SEQUENCE_TOKENS
from termsift.llm.tables import stored
from termsift.llm.tokenizer_files import tokenizer_path
from termsift.sources.tables import table_path


def drop_poor_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that pass the text rules and read like their language."""
    return quality.judge(docs).where("quality.kept").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut lines that an earlier document has, give or take one edit."""
    return line_dedup.deduplicate_lines(docs).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group with near fingerprints.

    Documents are told apart by id and text together, so that missing and repeated
    ids do no harm. A missing id comes after all others; of equal rows one stays.
    """
    own = F.xxhash64("doc_id", F.lit(0), "text").alias("key")
    keyed = docs.select(own, "doc_id", "text")
    found = simhash.near_duplicates(keyed, id_col="key", shingle=3, max_bits=2).select(F.col("doc_id").alias("key"), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "key")
    firsts = keyed.select("doc_id", "key").distinct().join(found.distinct(), "key").groupBy("component_id").agg(F.min(order)["key"].alias("key"))
    rows = docs.select(own, F.struct("*").alias("row"))
    return rows.join(firsts, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 50 bytes or more that an earlier document holds."""
    return repeats.cut_repeats(docs).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return packing.pack(docs, tokenizer_path(BYTE_VOCABULARY), capacity=SEQUENCE_TOKENS)


STAGES = [
    ("quality rules", drop_poor_documents),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), "pipeline")
    return docs
