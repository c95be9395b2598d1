"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has a bit set where more than half of a text's word shingles have
it set in their hash. To find fingerprints that differ in few bits, each is
mapped to its bit counts over segments of two bits. One differing bit changes one
count by one, so the Manhattan distance of two count vectors is never above the
bit distance. Each fingerprint therefore visits the grid cells within half the
allowed distance; fingerprints that meet nobody there have no near neighbour.
Segments are that short so that strangers stay apart: at two bits, two random
fingerprints meet about twice in 10^11 times, so even among a billion of them
few meet by chance.
The others are compared bit by bit: two of them are close enough exactly when
some bit pattern lies within half the distance of both. The fingerprints around
such a pattern are all linked to one of them, never pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termsift.llm.tables import connected_components, look_up, stored

HASH_SEED = 42
SEGMENTS, SEGMENT_BITS = 32, 2
NO_ID = 2**63 - 1


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The 64-bit SimHash of a text over shingles of ``shingle`` words.

    A-Z are lower-cased and words end at ASCII white space. A shorter text is one
    shingle; a text without words, or null, has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) > shingle else [b" ".join(words)]
    hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles], ">u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``doc_id, bits``: the fingerprint of every row as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "bits"])

    rows = df.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, bits long")


def _signed(number: int) -> Column:
    """A 64-bit pattern as the long that has it."""
    return F.lit(number - (1 << 64) if number >> 63 else number).cast("long")


def _counts(bits: Column) -> Column:
    """The bit count of each segment, side by side in one long."""
    lower = _signed(0x5555555555555555)
    one, other = F.shiftrightunsigned(bits, 1).bitwiseAND(lower), bits.bitwiseAND(lower)
    return F.shiftleft(one.bitwiseAND(other), 1).bitwiseOR(one.bitwiseXOR(other))


def _cells(df: DataFrame, steps: int) -> DataFrame:
    """Adds ``cell``: every count vector within ``steps`` of the fingerprint's own."""
    df = df.withColumn("cell", _counts(F.col("bits")))
    for _ in range(steps):
        near = [F.col("cell")]
        for at in range(0, SEGMENTS * SEGMENT_BITS, SEGMENT_BITS):
            count = F.shiftrightunsigned("cell", at).bitwiseAND(F.lit(3))
            # Flipping the low bit swaps counts 0 and 1, flipping both swaps 1 and 2.
            near += [
                F.when(count < 2, F.col("cell").bitwiseXOR(_signed(1 << at))),
                F.when(count > 0, F.col("cell").bitwiseXOR(_signed(3 << at))),
            ]
        df = df.withColumn("cell", F.explode(F.array_compact(F.array(*near))))
    return df.distinct() if steps > 1 else df


def _patterns(df: DataFrame, steps: int) -> DataFrame:
    """Adds ``pattern``: every bit pattern within ``steps`` bits of the fingerprint."""
    df = df.withColumn("pattern", F.col("bits"))
    flips = F.array(F.lit(0).cast("long"), *[_signed(1 << b) for b in range(64)])
    for _ in range(steps):
        df = df.withColumn("flip", F.explode(flips)).withColumn("pattern", F.col("pattern").bitwiseXOR(F.col("flip")))
    df = df.drop("flip")
    return df.distinct() if steps > 1 else df


def links(prints: DataFrame, max_bits: int) -> DataFrame:
    """``a, b`` links that connect what lies within ``max_bits`` of each other.

    ``prints`` has one row per fingerprint: ``bits`` and ``node``. Every link
    holds between its two ends, and every near pair is connected through at most
    one node in between.
    """
    far = (max_bits + 1) // 2
    hubs_within = max_bits - far
    cells = _cells(prints, far)
    met = cells.groupBy("cell").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    meeting = cells.join(met.select("cell"), "cell", "left_semi")
    around = _patterns(meeting.select("bits", "node").distinct(), far)
    around = around.withColumn("cell", _counts(F.col("pattern"))).join(met.select("cell"), "cell", "left_semi")
    is_hub = F.bit_count(F.col("bits").bitwiseXOR(F.col("pattern"))) <= hubs_within
    hubs = around.groupBy("pattern").agg(
        F.min(F.when(is_hub, F.col("node"))).alias("hub"), F.min("node").alias("low"), F.max("node").alias("high")
    )
    hubs = hubs.where("low < high and hub is not null").select("pattern", "hub")
    return around.join(hubs, "pattern").where("node <> hub").select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct()


def near_duplicates(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_bits: int = 2
) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row.

    Rows whose fingerprints differ in at most ``max_bits`` bits are linked, and a
    component is all that links connect; its id is the smallest document id in
    it. Texts without words, nulls included, share fingerprint 0 and are linked
    like any others. Repeated rows are kept. A null id never names a component
    unless its rows have no other. An empty table gives an empty result; other
    columns are left out.
    """
    prints = stored(fingerprints(df, id_col, text_col, shingle), "simhash")
    nodes = prints.groupBy("bits").agg(F.coalesce(F.min("doc_id"), F.lit(NO_ID)).alias("node"))
    if max_bits:
        nodes = stored(nodes, "simhash")
        linked = connected_components(links(nodes, max_bits), "simhash")
        nodes = nodes.join(linked, "node", "left").select("bits", F.coalesce("component", "node").alias("node"))
    return look_up(prints, nodes, "bits", "doc_id").select(
        "doc_id",
        F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        F.when(F.col("node") != NO_ID, F.col("node")).alias("component_id"),
    )
