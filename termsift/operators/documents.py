"""Labelled documents: the rows that term selection counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def is_document(df: DataFrame, label: str, text: str, keep_empty: bool = False) -> Column:
    """True for rows with a label and a text; empty strings count only with ``keep_empty``.

    A null label or null text never makes a document. Non-string labels (a star
    rating, say) have no empty form and only need to be non-null.
    """
    cond = F.col(label).isNotNull() & F.col(text).isNotNull()
    if not keep_empty:
        cond = cond & (F.col(text) != "")
        if isinstance(df.schema[label].dataType, StringType):
            cond = cond & (F.col(label) != "")
    return cond


def labelled_documents(
    df: DataFrame,
    label: str = "category",
    text: str = "review_text",
    keep_empty: bool = False,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Project to ``keep..., label, text`` and drop rows that are no document.

    Repeated rows stay: every row counts. Labels are compared exactly, so
    ``" Books"``, ``"books"`` and ``"Books"`` are three labels.
    """
    cols = [c for c in keep if c not in (label, text)] + [label, text]
    return df.where(is_document(df, label, text, keep_empty)).select(*cols)
