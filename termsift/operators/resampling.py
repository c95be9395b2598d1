"""How surely terms would be selected again, judged by drawing the documents anew.

A resample draws as many documents as there are, with replacement. Drawing single
documents would mean to count all texts again for each resample. Instead, documents
are dealt into ``GROUPS`` groups and counted once for each group; a resample draws
whole groups and adds up their counts. A corpus of up to ``GROUPS`` documents has
groups of one, which is the plain method; with more, the groups are many enough to
vary as single documents do. No term or label has more than ``GROUPS`` counts, so
the most frequent ones stay small too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A prime, so that documents at regular places in the input do not meet.
GROUPS = 4093
# The standard error of a share is at most 0.5 / sqrt(DRAWS), less than 0.04.
DRAWS = 200


def with_groups(docs: DataFrame, groups: int = GROUPS) -> DataFrame:
    """``docs`` with the column ``group``; count by it once and store the counts."""
    return docs.withColumn("group", F.pmod(F.monotonically_increasing_id(), F.lit(groups)).cast("int"))


def _draw(counts: DataFrame, draws: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """How often each resample has each group, and its number of documents.

    One number for each group reaches the driver, whatever the size of the corpus.
    """
    sizes = {r["group"]: r["n"] for r in counts.where("is_doc").groupBy("group").agg(F.sum("count").alias("n")).collect()}
    times = np.zeros((max(sizes, default=0) + 1, draws))
    present = sorted(sizes)
    if present:
        even = np.full(len(present), 1 / len(present))
        times[present] = np.random.default_rng(seed).multinomial(len(present), even, draws).T
    return times, sum((sizes[g] * times[g] for g in present), np.zeros(draws))


def _resampled(parts: pa.ListArray, times: np.ndarray) -> np.ndarray:
    """The counts of each row in each resample, from its counts by group."""
    ends = parts.offsets.to_numpy() - parts.offsets[0].as_py()
    flat = parts.flatten()
    groups, counts = flat.field("group").to_numpy(), flat.field("count").to_numpy()
    return np.array([counts[i:j] @ times[groups[i:j]] for i, j in zip(ends[:-1], ends[1:])])


def _scores(a: np.ndarray, n_term: np.ndarray, n_label: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Chi-square in each resample; minus infinity where the term is absent or has no score."""
    b, c = n_term - a, n_label - a
    d = n - a - b - c
    divisor = (a + b) * (a + c) * (b + d) * (c + d)
    scored = (a > 0) & (divisor > 0)
    return np.where(scored, n * (a * d - b * c) ** 2 / np.where(scored, divisor, 1), -np.inf)


def selection_shares(counts: DataFrame, k: int, label: str = "category", draws: int = DRAWS, seed: int = 1) -> DataFrame:
    """``label, term, stability``: in what share of resamples a term is among the label's ``k`` best.

    ``counts`` are stored document counts with the partition ``group``. Terms that no
    resample selects are left out.
    """
    times, n = _draw(counts, draws, seed)
    part = F.collect_list(F.struct("group", "count"))
    pairs = counts.where("not is_doc")
    by_term = pairs.groupBy("term", "group").agg(F.sum("count").alias("count")).groupBy("term").agg(part.alias("of_term"))
    labels = counts.where("is_doc").groupBy(label).agg(part.alias("of_label"))

    def label_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                sizes = pa.array(list(_resampled(batch.column(1), times)), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([batch.column(0), sizes], [label, "sizes"])

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The k best terms of each label and resample in a batch that is sorted by label and term."""
        for batch in batches:
            if not batch.num_rows:
                continue
            names, terms, sizes = batch.column(0), batch.column(1), batch.column(4)
            n_label = sizes.flatten().to_numpy().reshape(-1, draws)
            scores = _scores(_resampled(batch.column(2), times), _resampled(batch.column(3), times), n_label, n)
            runs = names.dictionary_encode().indices.to_numpy()
            starts = [0, *(np.flatnonzero(np.diff(runs)) + 1), len(runs)]
            for first, end in zip(starts[:-1], starts[1:]):
                # A stable sort leaves equal scores in the order of their terms.
                order = np.argsort(-scores[first:end], axis=0, kind="stable")[:k] + first
                found = np.take_along_axis(scores, order, axis=0)
                draw = np.broadcast_to(np.arange(draws, dtype=np.int32), order.shape)
                real = found > -np.inf
                rows = pa.array(order[real])
                yield pa.RecordBatch.from_arrays(
                    [names.take(rows), pa.array(draw[real]), terms.take(rows), pa.array(found[real])], [label, "draw", "term", "chi2"]
                )

    kind = counts.schema[label].dataType.simpleString()
    sized = labels.mapInArrow(label_sizes, f"`{label}` {kind}, sizes array<double>")
    rows = pairs.groupBy(label, "term").agg(part.alias("of_pair")).join(by_term, "term").join(sized, label)
    rows = rows.select(label, "term", "of_pair", "of_term", "sizes").sortWithinPartitions(label, "term")
    candidates = rows.mapInArrow(best, f"`{label}` {kind}, draw int, term string, chi2 double")
    order = Window.partitionBy(label, "draw").orderBy(F.desc("chi2"), "term")
    chosen = candidates.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return chosen.groupBy(label, "term").agg((F.count("*") / F.lit(draws)).alias("stability"))
