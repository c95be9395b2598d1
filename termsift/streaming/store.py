"""Results of streams as Parquet files, right also when a micro-batch runs again.

``foreachBatch`` may repeat a micro-batch after a failure. :class:`Updates` keeps, for
every batch, rows that replace earlier ones, so a repeated batch changes nothing.
:class:`CountLog` keeps counts that are added up, with a ledger of the batches it has.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


class Updates:
    """Rows of a stream's result as each micro-batch leaves them, in one folder per batch."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema

    def write(self, rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("append").parquet(f"{self.path}/batch={batch_id}")

    def _all(self) -> DataFrame:
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], f"{self.schema}, batch bigint")
        return self.spark.read.schema(f"{self.schema}, batch bigint").parquet(self.path)

    def latest(self, *keys: str) -> DataFrame:
        """For every value of the keys the row that came last."""
        rows = self._all()
        own = [c for c in rows.columns if c != "batch"]
        return rows.groupBy(*keys).agg(F.max_by(F.struct(*own), "batch").alias("row")).select("row.*")

    def last_batch(self) -> DataFrame:
        """The rows of the last batch alone, each once."""
        rows = self._all()
        return rows.where(F.col("batch") == rows.agg(F.max("batch")).scalar()).drop("batch").distinct()


COUNT_LEDGER = StructType(
    [
        StructField("batch_id", LongType(), False),
        StructField("version", LongType(), False),
        StructField("path", StringType(), False),
        StructField("kind", StringType(), False),
    ]
)


class CountLog:
    """Additive counts kept as a compacted base plus per-batch deltas.

    A micro-batch writes only its own delta (cost proportional to the batch,
    not to the table) and commits it in the ledger. Every ``compact_every``
    deltas the current table is written once as a new base. Reading sums the
    latest base and the deltas committed after it. Nothing is overwritten or
    deleted; replays of committed batches are skipped.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, keys: list[str], values: list[str],
                 compact_every: int = 16):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.keys = keys
        self.values = values
        self.compact_every = compact_every

    def commits(self) -> DataFrame:
        """The ledger: one row per committed batch and one per compacted base."""
        ledger = f"{self.path}/ledger"
        if not path_exists(self.spark, ledger):
            return self.spark.createDataFrame([], COUNT_LEDGER)
        return self.spark.read.schema(COUNT_LEDGER).parquet(ledger)

    def _rows(self) -> list:
        # one row per commit: bounded by the number of micro-batches, not by the data
        return self.commits().collect()

    def _record(self, batch_id: int, version: int, path: str, kind: str) -> None:
        self.spark.createDataFrame([(batch_id, version, path, kind)], COUNT_LEDGER).coalesce(1).write.mode(
            "append"
        ).parquet(f"{self.path}/ledger")

    def committed(self, batch_id: int) -> bool:
        return any(r["batch_id"] == batch_id for r in self._rows())

    def _live(self, rows: list) -> tuple[int, list[str]]:
        bases = [r for r in rows if r["kind"] == "base"]
        base = max(bases, key=lambda r: r["version"]) if bases else None
        floor = base["version"] if base else 0
        deltas = [r["path"] for r in sorted(rows, key=lambda r: r["version"]) if r["kind"] == "delta" and r["version"] > floor]
        return floor, ([base["path"]] if base else []) + deltas

    def read(self) -> DataFrame:
        _, paths = self._live(self._rows())
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        parts = self.spark.read.schema(self.schema).parquet(*paths)
        return parts.groupBy(*self.keys).agg(*[F.sum(v).cast("bigint").alias(v) for v in self.values])

    def commit(self, delta: DataFrame, batch_id: int) -> None:
        rows = self._rows()
        if any(r["batch_id"] == batch_id for r in rows):
            return
        version = max((r["version"] for r in rows), default=0) + 1
        path = f"{self.path}/delta/v{version:08d}-{uuid.uuid4().hex}"
        delta.select(*self.keys, *self.values).write.parquet(path)
        self._record(batch_id, version, path, "delta")
        floor, live = self._live(rows + [{"batch_id": batch_id, "version": version, "path": path, "kind": "delta"}])
        if len(live) - (1 if floor else 0) >= self.compact_every:
            base = f"{self.path}/base/v{version:08d}-{uuid.uuid4().hex}"
            self.read().write.parquet(base)
            self._record(batch_id, version, base, "base")
