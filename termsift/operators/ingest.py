"""Classify landed JSON lines into kept reviews, incomplete lines and malformed lines."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from termsift.functions.json_lines import INCOMPLETE, KEPT, MALFORMED, enable_duplicate_keys, line_fields

ON_ERROR = ("skip", "fail")


def classify_lines(
    lines: DataFrame,
    value: str = "value",
    label_field: str = "category",
    text_field: str = "reviewText",
) -> DataFrame:
    """Add ``status``, ``category`` and ``review_text`` to every line.

    The line is parsed once into a variant column; the field checks read that
    column, so Catalyst does not repeat the parse.
    """
    enable_duplicate_keys(lines.sparkSession)
    parsed = lines.select("*", F.try_parse_json(F.col(value)).alias("__parsed"))
    fields = line_fields(F.col(value), F.col("__parsed"), label_field, text_field)
    return parsed.select(*lines.columns, fields.alias("__f")).select(
        *lines.columns, "__f.status", "__f.category", "__f.review_text"
    )


def fail_on_malformed(classified: DataFrame, describe: tuple[str, ...] = ("value",)) -> DataFrame:
    """Raise at run time on the first malformed line (``on_error="fail"``)."""
    detail = F.concat_ws(" ", F.lit("malformed review line:"), *[F.col(c).cast("string") for c in describe])
    return classified.withColumn(
        "status", F.when(F.col("status") == MALFORMED, F.raise_error(detail)).otherwise(F.col("status"))
    )


@dataclass
class Ingested:
    """The three outputs of an ingest: kept rows, quarantined lines and line counts.

    ``observation`` fills in ``kept``, ``incomplete`` and ``malformed`` once an
    action has run over ``classified`` (for example writing ``kept``).
    """

    classified: DataFrame
    kept: DataFrame
    quarantine: DataFrame
    observation: Observation

    def counts(self) -> DataFrame:
        """``kept, incomplete, malformed, lines``: one row, computed by Spark."""
        c = F.col("status")
        return self.classified.agg(
            F.count_if(c == KEPT).alias("kept"),
            F.count_if(c == INCOMPLETE).alias("incomplete"),
            F.count_if(c == MALFORMED).alias("malformed"),
            F.count(F.lit(1)).alias("lines"),
        )


def ingest_lines(
    lines: DataFrame,
    keys: tuple[str, ...] = ("line_id", "file_name", "line_no"),
    value: str = "value",
    on_error: str = "skip",
    label_field: str = "category",
    text_field: str = "reviewText",
) -> Ingested:
    """Split landed lines into kept reviews and a quarantine of malformed lines.

    ``kept`` has ``keys..., category, review_text``; ``quarantine`` has
    ``keys..., value``. Incomplete lines are counted, not kept. With
    ``on_error="fail"`` a malformed line raises when the data is read.
    """
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}, got {on_error!r}")
    classified = classify_lines(lines, value, label_field, text_field)
    if on_error == "fail":
        classified = fail_on_malformed(classified, tuple(keys))
    obs = Observation("review_lines")
    c = F.col("status")
    observed = classified.observe(
        obs,
        F.count_if(c == KEPT).alias("kept"),
        F.count_if(c == INCOMPLETE).alias("incomplete"),
        F.count_if(c == MALFORMED).alias("malformed"),
    )
    kept = observed.where(c == KEPT).select(*keys, "category", "review_text")
    quarantine = classified.where(c == MALFORMED).select(*keys, value)
    return Ingested(classified=classified, kept=kept, quarantine=quarantine, observation=obs)


def is_document(keep_empty: bool = False) -> Column:
    """Whether a classified line is a document: a kept line, or with ``keep_empty`` also
    an incomplete line whose label and text are present and not null."""
    if keep_empty:
        return (F.col("status") != MALFORMED) & F.col("category").isNotNull() & F.col("review_text").isNotNull()
    return F.col("status") == KEPT


def file_documents(classified: DataFrame, keep_empty: bool = False) -> DataFrame:
    """The classified lines that are documents, see :func:`is_document`."""
    return classified.where(is_document(keep_empty))


def documents_and_malformed(classified: DataFrame, keep_empty: bool = False) -> DataFrame:
    """``malformed, category, review_text``: documents, and malformed lines as a corpus of their own.

    Counted with ``malformed`` as a partition, the malformed lines come out of the
    same pass as the documents: each is a document of one word without a label.
    """
    malformed = F.col("status") == MALFORMED
    text = F.when(malformed, F.lit("malformed")).otherwise(F.col("review_text"))
    return classified.where(malformed | is_document(keep_empty)).select(
        malformed.alias("malformed"), "category", text.alias("review_text")
    )
