"""Stop lists: load, normalize and decide how to apply them.

A stop list is usually a few hundred words. It is applied inline, as one
constant array inside the tokenizer expression (hash-set lookups), when its
normalized size is at most ``max_inline`` words: 10,000 by default, so the
literal stays small in every serialized task. The size is checked by reading
at most ``max_inline + 1`` rows. A larger list stays a DataFrame and is applied
with an anti join on the aggregated (term, label) counts, never on the raw
token stream.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Unicode white space as Python's str.strip() sees it.
_EDGE_SPACE = r"^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$"

DEFAULT_MAX_INLINE = 10_000


def normalize_word(word: str | Column) -> Column:
    """Strip surrounding Unicode white space and lower-case by full Unicode rules."""
    c = F.col(word) if isinstance(word, str) else word
    return F.lower(F.regexp_replace(c, _EDGE_SPACE, ""))


def load_stop_list(lines: DataFrame, word_col: str = "word") -> DataFrame:
    """One row per distinct normalized stop word; lines that normalize to '' are dropped."""
    return (
        lines.select(normalize_word(word_col).alias("word"))
        .where(F.col("word") != "")
        .distinct()
    )


def read_stop_list_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a plain-text stop list, one word per line, into ``word`` rows."""
    return load_stop_list(spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "word"))


@dataclass(frozen=True)
class StopList:
    """A normalized stop list, either small enough to inline or kept as a table."""

    inline: tuple[str, ...] | None = None
    table: DataFrame | None = None

    @property
    def is_empty(self) -> bool:
        return self.table is None and not self.inline

    def remove_from(self, df: DataFrame, term_col: str = "term") -> DataFrame:
        """Anti join for a large list; a no-op when the list was inlined."""
        if self.table is None:
            return df
        return df.join(self.table, df[term_col] == self.table["word"], "left_anti")


EMPTY = StopList(inline=())


def stop_list(
    source: DataFrame | Iterable[str] | None,
    word_col: str = "word",
    max_inline: int = DEFAULT_MAX_INLINE,
) -> StopList:
    """Build a :class:`StopList` from a table of raw lines or from Python words."""
    if source is None:
        return EMPTY
    if isinstance(source, DataFrame):
        words = load_stop_list(source, word_col)
        sample = [r["word"] for r in words.limit(max_inline + 1).collect()]
        if len(sample) <= max_inline:
            return StopList(inline=tuple(sorted(sample)))
        return StopList(table=words)
    cleaned = {w.strip().lower() for w in source}
    cleaned.discard("")
    return StopList(inline=tuple(sorted(cleaned)))
