"""Ready-made corpus jobs: each applies one operator to whole tables, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsift.llm import bpe, centroids, context_tree, language_id, line_dedup, manifest, packing, placement, quality, repeats, simhash, vector_search, warc
from termsift.llm.tokenizer_files import tokenizer_path
from termsift.sources.tables import table_path
from termsift.workspace import run_dir

SHARDS = [f"shard-{i:03d}" for i in range(64)]
SEQUENCE_TOKENS = 2048
BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document, by its id."""
    return placement.place(_table(spark, tables_dir, "documents"), SHARDS, "doc_id")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document; a fifth of them is held out from training."""
    documents = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language_id.train(documents.where(~held_out))
    found = language_id.predict(documents, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best inner products for every fiftieth vector."""
    table = _table(spark, tables_dir, "embeddings")
    vectors = table.select("vec_id", vector_search.quantize("embedding").alias("vector"))
    return vector_search.top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector of 64 components in one of eight clusters, after ten rounds of k-means."""
    table = _table(spark, tables_dir, "embeddings")
    vectors = table.select("vec_id", vector_search.quantize("embedding", 1024).alias("vector"))
    found = centroids.cluster(vectors, dimensions=64, k=8, rounds=10, seed=3)
    return found.withColumn("centroid_sha256", F.sha2(F.array_join("centroid", ","), 256)).drop("centroid")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log probability of every document; a seventh of them is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scored = context_tree.score(_table(spark, tables_dir, "documents"), learn=~held_out)
    return scored.withColumn("learned", ~F.col("learned")).withColumnRenamed("learned", "held_out")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document and decode it again; digests of the ids and of the text."""
    return bpe.round_trip_digests(_table(spark, tables_dir, "documents"), tokenizer_path(WORD_VOCABULARY))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprints of three-word shingles, linked at two differing bits or fewer."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"), shingle=3, max_bits=2)


def training_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return packing.pack(_table(spark, tables_dir, "documents"), tokenizer_path(BYTE_VOCABULARY), capacity=SEQUENCE_TOKENS)


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to WARC archives, normalised to one member a record and read back."""
    folder = run_dir(spark, "page_archives")
    warc.write_archives(_table(spark, tables_dir, "pages"), f"{folder}/captured")
    warc.normalise(spark, f"{folder}/captured", f"{folder}/normalised")
    return warc.read_records(spark, f"{folder}/normalised")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text measures of every document and whether it is kept."""
    documents = _table(spark, tables_dir, "documents")
    judged = quality.judge(documents.select("doc_id", "text", "lang"), drop_text=True)
    return judged.select("doc_id", "quality.*")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document cut of passages of 50 bytes or more that an earlier one holds."""
    return repeats.cut_repeats(_table(spark, tables_dir, "documents").select("doc_id", "text"), keep_text=False)


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's line counts and the digest of its text without repeated lines."""
    kept = line_dedup.deduplicate_lines(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "lines.*", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def document_proofs(documents: DataFrame) -> DataFrame:
    """Leaf, roots and digest of the proof of every document, and whether ``copy_text``, the text as it came back, fits."""
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    found = manifest.manifest(documents, columns, group="source", order="doc_id", copies={"text": "copy_text"})
    return found.withColumn("proof", manifest.proof_digest()).withColumnRenamed("proof", "proof_sha256")
