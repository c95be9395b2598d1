"""Pack tokenized documents into training sequences of a fixed length.

Documents are tokenized, closed with a separator and, only where longer than a
sequence, cut into pieces of full length after a first piece that takes what is
left over. Pieces are placed by sum-of-squares packing: among all gaps that open
sequences have, and the option of a new sequence, take the one after which the
squared counts of open sequences per gap have the smallest sum. That keeps gaps
of many sizes in stock, so later pieces find one that they fill exactly.

Pieces are dealt at random into groups of bounded expected size, and each group
is packed by itself, longest piece first. A group leaves only a few sequences
unfilled, which is a small share of the thousands that it fills.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from termsift.llm.tokenizer_files import byte_of_symbol, read_tokenizer, with_ranges

SPLIT_PATTERN = "'s|'t|'re|'ve|'m|'ll|'d| ?[<L>]+| ?[<N>]+| ?[^<S><L><N>]+|[<S>]+(?![^<S>])|[<S>]+"
# White space in a row from which the tokenizers library encodes a text: the faster
# encoder goes back over such runs and gives up on the longest.
LONG_SPACE = re.compile(r"\s{10000}")
GROUP_DOCUMENTS = 25_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PACKED = f"{PIECES}, sequence_id long, offset long"


@lru_cache(maxsize=2)
def byte_encoder(path: str):
    """A function from a text to its ids under a byte-level tokenizers file.

    Texts are encoded by tiktoken, with the character classes of the tokenizers
    library. Added tokens are recognised in a text, as that library does.
    """
    import tiktoken

    data = read_tokenizer(path)
    byte = byte_of_symbol()
    special = {t["content"]: t["id"] for t in data["added_tokens"]}
    ranks = {bytes(map(byte.__getitem__, t)): i for t, i in data["model"]["vocab"].items() if t not in special}
    pattern = with_ranges(SPLIT_PATTERN, r"\x{%x}")
    fast = tiktoken.Encoding(path, pat_str=pattern, mergeable_ranks=ranks, special_tokens=special)
    library = Tokenizer.from_file(path)
    library.no_truncation()
    library.no_padding()

    def encode(text: str) -> list[int]:
        if LONG_SPACE.search(text):
            return library.encode(text, add_special_tokens=False).ids
        return fast.encode(text, allowed_special="all")

    return encode


def _pieces(batches: Iterator[pa.RecordBatch], path: str, capacity: int, separator: int) -> Iterator[pa.RecordBatch]:
    encode = byte_encoder(path)
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids = encode(text.as_py() or "")
            ids.append(separator)
            tokens = np.array(ids, "<u4")
            first = (len(ids) - 1) % capacity + 1
            for piece, end in enumerate(range(first, len(ids) + 1, capacity)):
                start = max(0, end - capacity) if piece else 0
                rows.append((doc_id, piece, start, end - start, zlib.crc32(tokens[start:end])))
        columns = list(zip(*rows)) or [()] * 5
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds)],
            ["doc_id", "piece", "start", "length", "ids_crc32"],
        )


def sum_of_squares(lengths: np.ndarray, capacity: int, open_first: bool) -> tuple[np.ndarray, np.ndarray, int]:
    """Bin and offset of each length, placed in the order given, and the number of bins.

    With ``open_first`` a new bin is opened only when no open one has room.
    """
    bins_by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    count = np.zeros(capacity + 1, np.int64)
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    made, never = 0, 1 << 40
    for i, size in enumerate(lengths.tolist()):
        # Half of what each gap from size up would add to the sum of squares. A bin
        # moves from its gap to the smaller one; a bin that becomes full leaves the sum.
        gap = capacity
        if size < capacity:
            there = count[size:capacity]
            change = count[: capacity - size] - there + 1
            change[0] = -there[0]
            change[there == 0] = never
            best = int(change.argmin())
            if change[best] < never and (open_first or change[best] <= count[capacity - size] + 0.5):
                gap = best + size
        if gap == capacity:
            number, made = made, made + 1
        else:
            number = bins_by_gap[gap].pop()
            count[gap] -= 1
        bins[i], offsets[i] = number, capacity - gap
        if gap > size:
            bins_by_gap[gap - size].append(number)
            count[gap - size] += 1
    return bins, offsets, made


def _pack_group(key: tuple, pieces: pa.Table, capacity: int, groups: int) -> pa.Table:
    lengths = pieces["length"].to_numpy()
    ids, part = pieces["doc_id"].to_numpy(), pieces["piece"].to_numpy()
    dealt = np.lexsort((part, ids, pieces["ids_crc32"].to_numpy()))
    falling = dealt[np.argsort(-lengths[dealt], kind="stable")]
    tried = [(o, *sum_of_squares(lengths[o], capacity, first)) for o, first in ((falling, True), (dealt, False))]
    order, bins, offsets, _ = min(tried, key=lambda t: t[3])
    return (
        pieces.take(order)
        .drop_columns(["pack_group"])
        .append_column("sequence_id", pa.array(bins * groups + key[0].as_py()))
        .append_column("offset", pa.array(offsets))
    )


def document_pieces(
    df: DataFrame,
    tokenizer: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 2048,
    separator: int = 0,
) -> DataFrame:
    """Tokenize and cut: ``doc_id, piece, start, length, ids_crc32``, one row per piece."""
    rows = df.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(lambda batches: _pieces(batches, tokenizer, capacity, separator), PIECES)


def pack(
    df: DataFrame,
    tokenizer: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 2048,
    separator: int = 0,
    group_documents: int = GROUP_DOCUMENTS,
) -> DataFrame:
    """Pack every document into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id, piece, start`` (tokens of the document
    before it), ``length, ids_crc32`` (of its ids as little-endian 32-bit
    numbers), ``sequence_id`` and ``offset``. The pieces of a sequence follow
    each other without gaps from offset 0; sequence ids are unique but not
    consecutive. A null text counts as empty, so it is one separator. Repeated
    rows are packed as often as they come, rows with a null id too. An empty
    table gives an empty result. Other columns are left out.
    """
    groups = max(1, math.ceil(df.count() / group_documents))
    pieces = document_pieces(df, tokenizer, id_col, text_col, capacity, separator)
    # The checksum spreads rows that share an id, such as null.
    group = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups))
    return (
        pieces.withColumn("pack_group", group)
        .groupBy("pack_group")
        .applyInArrow(lambda key, rows: _pack_group(key, rows, capacity, groups), PACKED)
    )
