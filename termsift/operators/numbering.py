"""Number the rows of groups of any size, without gathering a group in one task.

Rows are partitioned by ranges of their group and order, sorted and stored. A group
may then span many parts, and each part only has to know how many rows of the group
lie in the parts before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termsift.sinks.writers import write_table
from termsift.workspace import run_dir


def number_rows(df: DataFrame, order: list[str | Column], within: tuple[str, ...] = (), name: str = "number") -> DataFrame:
    """``df`` with ``name``: the position of each row in its group, from 1, in the given order.

    ``within`` names the columns of a group, null being a group of its own; without
    it all rows are one. Rows that are equal in ``order`` are numbered in any order,
    but the numbers are stored, so they stay the same from then on. Columns whose
    names start with ``__`` are reserved.
    """
    keys = [*within, *order]
    placed = df.repartitionByRange(*keys).sortWithinPartitions(*keys).select(
        "*", F.spark_partition_id().alias("__part"), F.monotonically_increasing_id().alias("__at")
    )
    rows = write_table(placed, run_dir(df.sparkSession, "numbered"))
    own = [F.col(c).alias(f"__{c}") for c in within]
    parts = rows.groupBy(F.col("__part").alias("__own"), *own).agg(F.count("*").alias("__rows"), F.min("__at").alias("__first"))
    earlier = Window.partitionBy(*[f"__{c}" for c in within]).orderBy("__own").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("__before", F.coalesce(F.sum("__rows").over(earlier), F.lit(0))).drop("__rows")
    same = F.col("__part") == F.col("__own")
    for c in within:
        same &= F.col(c).eqNullSafe(F.col(f"__{c}"))
    number = F.col("__at") - F.col("__first") + F.col("__before") + 1
    return rows.join(parts, same).select(*df.columns, number.cast("bigint").alias(name))
