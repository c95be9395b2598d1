"""Look back in time, and find bursts, for keys with any number of events.

A key's events are cut into spans of time. Within a span a window does the work; what
one span hands on to the next is a row, so even the busiest key is spread over many
tasks, and only its few rows per span are ever put in order together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400_000_000


def span(time: str | Column, micros: int) -> Column:
    """The number of the span of so many microseconds that a time lies in."""
    return F.floor(F.unix_micros(time) / F.lit(micros)).cast("long")


def latest_before(df: DataFrame, key: str, own: str, written: str, arrived: str, value: str) -> DataFrame:
    """``own``, ``latest_own`` and ``latest_value`` of the row of the same key that had arrived last.

    Looks at the other rows of ``key`` whose ``arrived`` is not after the row's
    ``written``; of those that arrived at the same time it takes the smallest ``own``.
    Both are null if there is none. ``own`` is unique and ``arrived`` never before ``written``.
    """
    event = F.explode(F.array(F.struct(F.col(arrived).alias("at"), F.lit(0).alias("asks")), F.struct(F.col(written).alias("at"), F.lit(1).alias("asks"))))
    events = df.select(key, own, value, event.alias("e")).select(key, own, value, "e.*").withColumn("span", span("at", DAY))
    # Arrivals come before questions of the same time, the smallest id last of them.
    order = Window.partitionBy(key, "span").orderBy("at", "asks", F.desc(own)).rowsBetween(Window.unboundedPreceding, -1)
    came = F.when(F.col("asks") == 0, F.struct(F.col(own).alias("id"), F.col(value).alias("value")))
    rows = events.withColumn("came", came).withColumn("one", F.last("came", True).over(order))
    # A row may itself be the last arrival, so the one before it is kept too.
    rows = rows.withColumn("two", F.last(F.when(F.col("asks") == 0, F.col("one")), True).over(order))

    place = F.struct("at", (-F.col(own)).alias("o"))
    ends = rows.groupBy(key, "span").agg(
        F.max_by("came", F.when(F.col("asks") == 0, place)).alias("last"), F.max_by("one", F.when(F.col("asks") == 0, place)).alias("next")
    )
    before = Window.partitionBy(key).orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.withColumn("next", F.when(F.col("last").isNotNull(), F.coalesce("next", F.last("last", True).over(before))))
    handed = ends.select(key, "span", F.last("last", True).over(before).alias("three"), F.last(F.when(F.col("last").isNotNull(), F.struct("next")), True).over(before)["next"].alias("four"))

    asked = rows.where("asks = 1").join(handed, [key, "span"])
    found = F.coalesce(*[F.when(F.col(c)["id"] != F.col(own), F.col(c)) for c in ("one", "two", "three", "four")])
    return asked.select(own, found["id"].alias(f"latest_{own}"), found["value"].alias(f"latest_{value}"))


def number_runs(spans: DataFrame, key: str, gap_micros: int) -> DataFrame:
    """Add ``run`` to ``key, span, start, end``: spans with at most ``gap_micros`` between them share a number."""
    order = Window.partitionBy(key).orderBy("span")
    apart = F.unix_micros("start") - F.unix_micros(F.lag("end").over(order)) > gap_micros
    return spans.withColumn("run", F.sum(F.coalesce(apart, F.lit(True)).cast("long")).over(order))


def bursts(df: DataFrame, key: str, time: str, gap_micros: int) -> DataFrame:
    """``key, span, burst_from, burst_to, events``: the run of events that each span of a key belongs to.

    A run goes on while the next event comes at most ``gap_micros`` later. Spans are as
    long as the gap, so all events of a span are in one run.
    """
    spans = df.groupBy(key, span(time, gap_micros).alias("span")).agg(F.min(time).alias("start"), F.max(time).alias("end"), F.count("*").alias("n"))
    whole = Window.partitionBy(key, "run")
    return number_runs(spans, key, gap_micros).select(
        key, "span", F.min("start").over(whole).alias("burst_from"), F.max("end").over(whole).alias("burst_to"), F.sum("n").over(whole).alias("events")
    )
