"""Clusters of categories by the similarity of their chi-square term profiles."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsift.operators.vectors import term_vectors, write_dictionary
from termsift.sinks.writers import write_table


def category_profiles(ranked: DataFrame, folder: str, label: str = "category") -> DataFrame:
    """``label, features``: each label's selected terms as a vector over the dictionary of all of them."""
    dictionary = write_dictionary(ranked, f"{folder}/dictionary")
    size = dictionary.count()
    vector = F.udf(lambda numbers: Vectors.sparse(size, [n - 1 for n in numbers], [1.0] * len(numbers)), VectorUDT())
    per_label = ranked.groupBy(label).agg(F.collect_list("term").alias("words"))
    profiles = term_vectors(per_label, F.col("words"), dictionary, label)
    return profiles.select(label, vector("numbers").alias("features"))


def cluster_categories(ranked: DataFrame, folder: str, label: str = "category", k: int | None = None, seed: int = 7) -> DataFrame:
    """``label, cluster``: k-means with cosine distance on the term profiles.

    Assignments are iterated until no centre moves (Spark ML's k-means).
    ``k`` defaults to about the square root of half the number of labels.
    """
    profiles = write_table(category_profiles(ranked, folder, label), f"{folder}/profiles")
    n_labels = profiles.count()
    if n_labels == 0:
        return profiles.select(label, F.lit(0).alias("cluster"))
    clusters = k or max(1, round((n_labels / 2) ** 0.5))
    clusters = min(clusters, n_labels)
    model = KMeans(
        k=clusters, seed=seed, maxIter=2**31 - 1, tol=1e-6, distanceMeasure="cosine", featuresCol="features",
        predictionCol="cluster",
    ).fit(profiles)
    return model.transform(profiles).select(label, F.col("cluster").cast("int").alias("cluster"))
