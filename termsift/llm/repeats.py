"""Cut passages that an earlier document holds already, byte for byte.

A byte goes if it lies in a string of 50 bytes that also starts in a document
with a smaller id. Every such string has an anchor: the smallest hash among its
24-byte pieces. Equal strings have equal anchors, so the work is dealt by anchor:

1. Anchors, as short numbers, show which ones occur in several documents, and
   which in so many that one task could not hold the text around them.
2. The text around those anchors goes to the anchor's task, from each part of the
   corpus once, however many documents there have it. Around crowded anchors each
   string of 50 bytes goes to a task of its own hash instead. Each part of the
   corpus gives a shard there, for which a Burrows-Wheeler transform is built. The
   transforms are merged by refining their interleaving, one more character of
   every suffix a round, without sorting suffixes again. The round in which two
   neighbours part is the length of their common prefix, and what 50 rounds leave
   together is a repeated string.
3. The spans found go back to their parts, where every document that has them is cut.

Texts are shuffled once, in parts of a few megabytes, and all three steps read
that shuffle.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

LENGTH = 50
ANCHOR = 24
PART_BYTES = 2 << 20
LAST_ID = 2**63 - 1

# Anchors that occur more often have their text dealt out window by window.
CROWD = 10_000

_ANCHORS = "bucket int, home int, anchors binary, runs binary"
_SHARED = "home int, bucket int, shared binary, crowded binary"
_CONTEXTS = "bucket int, home int, text binary, sizes binary, anchors binary, ids binary, places binary, copies binary"
_SPANS = "home int, places binary, starts binary, ends binary, ids binary, copies binary"
_FOUND = ["n_bytes", "n_removed", "n_spans", "kept_sha256"]


# --- anchors -----------------------------------------------------------------


def piece_hashes(raw: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every ANCHOR-byte piece, from hashes of 8 bytes each."""
    if len(raw) < ANCHOR:
        return np.zeros(0, np.uint64)
    # The eight bytes from every place on, read as one number.
    eight = np.ndarray(len(raw) - 7, "<u8", np.ascontiguousarray(raw), strides=(1,)).astype(np.uint64)
    count = len(raw) - ANCHOR + 1
    h = np.zeros(count, np.uint64)
    for at in range(0, ANCHOR, 8):
        h = (h ^ eight[at : at + count]) * np.uint64(0x9E3779B97F4A7C15)
        h ^= h >> np.uint64(32)
    return h


def window_hashes(raw: np.ndarray, places: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the LENGTH bytes from each place on."""
    h = np.zeros(len(places), np.uint64)
    if len(places):
        eight = np.ndarray(len(raw) - 7, "<u8", np.ascontiguousarray(raw), strides=(1,))
        for at in (*range(0, LENGTH - 8, 8), LENGTH - 8):
            h = (h ^ eight[places + at]) * np.uint64(0x9E3779B97F4A7C15)
            h ^= h >> np.uint64(32)
    return h


def anchor_runs(raw: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor: first window, number of windows, anchor and document."""
    none = np.zeros(0, np.int64)
    if len(raw) < LENGTH:
        return none, none, none.astype(np.uint64), none
    low, width, reach = piece_hashes(raw), 1, LENGTH - ANCHOR + 1
    while width < reach:
        step = min(width, reach - width)
        low = np.minimum(low[:-step], low[step:])
        width += step
    sizes = np.diff(ends, prepend=0)
    doc = np.repeat(np.arange(len(ends)), sizes)
    whole = doc[: len(low)] == doc[LENGTH - 1 :]
    first = np.flatnonzero(whole & np.concatenate([[True], (low[1:] != low[:-1]) | (doc[1 : len(low)] != doc[: len(low) - 1]) | ~whole[:-1]]))
    # A run ends where the next begins or where its document has no whole window left.
    stop = np.minimum(np.append(first[1:], len(low)), ends[doc[first]] - LENGTH + 1)
    return first, stop - first, low[first], doc[first]


def _texts(rows: pa.Table, text_col: str) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row and where each one ends."""
    column = rows[text_col].combine_chunks().cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data and len(column) else np.zeros(0, np.uint8)
    return raw, offsets[1:] - offsets[0]


def _ordered(rows: pa.Table) -> pa.Table:
    """The rows of a part in the same order each time it is read."""
    return rows.sort_by([("_id", "ascending"), ("_hash", "ascending")])


def _keys(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each hash, and below it 32 bits that tell hashes of a bucket apart."""
    return ((hashes % np.uint64(buckets)) << np.uint64(32) | (hashes // np.uint64(buckets)) & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _by_bucket(keys: np.ndarray) -> tuple[np.ndarray, list[slice]]:
    """The buckets of sorted keys and where each one's keys are."""
    found, starts = np.unique(keys >> 32, return_index=True)
    return found, [slice(a, b) for a, b in zip(starts, np.append(starts[1:], len(keys)))]


def _send_anchors(rows: pa.Table, text_col: str, buckets: int) -> pa.Table:
    """Each anchor of a part once, with its number of runs and, as the last bit, whether several documents have it."""
    rows = _ordered(rows)
    _, _, anchors, docs = anchor_runs(*_texts(rows, text_col))
    keys = _keys(anchors, buckets)
    order = np.argsort(keys, kind="stable")
    keys, starts, runs = np.unique(keys[order], return_index=True, return_counts=True)
    # Documents are in order within an anchor.
    several = docs[order[starts]] != docs[order[starts + runs - 1]]
    runs = (np.minimum(runs, 2**15 - 1) << 1 | several).astype(np.uint16)
    found, cut = _by_bucket(keys)
    return pa.table(
        [
            pa.array(found, pa.int32()),
            pa.array([rows["_home"][0].as_py()] * len(found), pa.int32()),
            pa.array([keys[c].astype(np.uint32).tobytes() for c in cut], pa.binary()),
            pa.array([runs[c].tobytes() for c in cut], pa.binary()),
        ],
        ["bucket", "home", "anchors", "runs"],
    )


def _joined(column: pa.ChunkedArray, kind) -> tuple[np.ndarray, np.ndarray]:
    parts = [np.frombuffer(b.as_buffer(), kind) for b in column]
    return np.concatenate(parts), np.cumsum([len(p) for p in parts])


def _find_shared(rows: pa.Table) -> pa.Table:
    """For each part, which of the anchors it sent occur in another document too, and which are crowded."""
    anchors, ends = _joined(rows["anchors"], np.uint32)
    runs, _ = _joined(rows["runs"], np.uint16)
    _, group, parts = np.unique(anchors, return_inverse=True, return_counts=True)
    shared = (parts > 1) | (np.bincount(group, runs & 1) > 0)
    crowded = shared & (np.bincount(group, runs >> 1) > CROWD)
    masks = [pa.array([np.packbits(m).tobytes() for m in np.split(x[group], ends[:-1])], pa.binary()) for x in (shared, crowded)]
    return pa.table([rows["home"], rows["bucket"], *masks], ["home", "bucket", "shared", "crowded"])


def _shared_contexts(raw: np.ndarray, ends: np.ndarray, masks: pa.Table, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Key, place and size of the text around every shared anchor, by place; around crowded ones, of every window."""
    first, windows, anchors, _ = anchor_runs(raw, ends)
    keys = _keys(anchors, buckets)
    different, group = np.unique(keys, return_inverse=True)
    found, cut = _by_bucket(different)
    row_of = {b: i for i, b in enumerate(masks["bucket"].to_pylist())}
    marks = []
    for name in ("shared", "crowded"):
        column = masks[name].combine_chunks()
        bits = [np.unpackbits(np.frombuffer(column[row_of[b]].as_buffer(), np.uint8), count=c.stop - c.start) for b, c in zip(found.tolist(), cut)]
        marks.append(np.concatenate(bits).astype(bool)[group])
    shared, crowded = marks
    whole, counts = shared & ~crowded, windows[crowded]
    single = np.repeat(first[crowded] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    places = np.concatenate([first[whole], single])
    order = np.argsort(places, kind="stable")
    keys = np.concatenate([keys[whole], _keys(window_hashes(raw, single), buckets)])
    sizes = np.concatenate([windows[whole], np.ones(len(single), np.int64)]) + LENGTH - 1
    return keys[order], places[order], sizes[order]


def _send_contexts(rows: pa.Table, masks: pa.Table, text_col: str, buckets: int) -> pa.Table:
    """The different texts around shared anchors, each with its first place and the id there.

    Documents are in order of their ids, so that is the smallest id. The last bit
    of a size tells whether there are copies. Their places, each after the first
    place of its text, go by the part's own number and not by anchor.
    """
    names = [c.split()[0] for c in _CONTEXTS.split(", ")]
    out: list[tuple] = []
    if len(rows) and len(masks):
        rows = _ordered(rows)
        home = rows["_home"][0].as_py()
        raw, ends = _texts(rows, text_col)
        keys, places, sizes = _shared_contexts(raw, ends, masks, buckets)
        text, known = raw.tobytes(), {}
        firsts = np.fromiter((known.setdefault(text[p : p + n], p) for p, n in zip(places.tolist(), sizes.tolist())), np.int64, len(places))
        copy = firsts != places
        copies = np.column_stack([firsts[copy], places[copy]]).astype(np.uint32)
        if len(copies):
            out.append((home, home, *[b""] * 5, copies.tobytes()))
        keys, places, sizes = keys[~copy], places[~copy], sizes[~copy]
        sizes = sizes << 1 | np.isin(places, copies[:, 0])
        ids = rows["_id"].to_numpy()[np.searchsorted(ends, places, side="right")]
        order = np.argsort(keys, kind="stable")
        keys, places, sizes, ids = keys[order], places[order], sizes[order], ids[order]
        for bucket, c in zip(*_by_bucket(keys)):
            texts = b"".join(text[p : p + (n >> 1)] for p, n in zip(places[c].tolist(), sizes[c].tolist()))
            out.append((
                int(bucket), home, texts, sizes[c].astype(np.uint32).tobytes(), keys[c].astype(np.uint32).tobytes(),
                ids[c].tobytes(), places[c].astype(np.uint32).tobytes(), b"",
            ))
    kinds = [pa.int32(), pa.int32()] + [pa.binary()] * 6
    return pa.table([pa.array(c, k) for c, k in zip(list(zip(*out)) or [()] * 8, kinds)], names)


# --- transforms --------------------------------------------------------------


def suffix_order(text: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Suffixes of several strings in order; ``ends`` are the places of their terminators.

    A terminator is larger than any byte, and larger than those before it. Seven
    characters are compared at first, then twice as many each time, but only of
    suffixes that are still equal.
    """
    size, step = len(text), 7
    char = np.append(text.astype(np.int64), np.zeros(step, np.int64))
    char[ends] = 256
    left = np.repeat(ends, np.diff(ends, prepend=-1)) - np.arange(size)
    key = np.zeros(size, np.int64)
    for at in range(step):
        key = key << 9 | np.where(at <= left, char[at : at + size], 0)
    order = np.argsort(key, kind="stable")
    # Suffixes that end within these characters differ in their terminators and are in order.
    new = np.concatenate([[True], key[order][1:] != key[order][:-1]]) | (left[order] < step)
    rank, slots = np.empty(size, np.int64), np.arange(size)
    while True:
        # The rank of equal suffixes is the first slot that they have.
        begins = np.flatnonzero(new)
        counts = np.diff(np.append(begins, len(new)))
        rank[order[slots]] = np.repeat(slots[begins], counts)
        slots = slots[np.repeat(counts > 1, counts)]
        if not len(slots):
            return order
        equal = order[slots]
        key = rank[equal] * size + rank[equal + step]
        again = np.argsort(key, kind="stable")
        order[slots], key = equal[again], key[again]
        new = np.concatenate([[True], key[1:] != key[:-1]])
        step *= 2


def transform(text: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The Burrows-Wheeler transform of several strings, 256 for a terminator, and the suffix order."""
    order = suffix_order(text, ends)
    before = text.astype(np.uint16)
    before[ends] = 256
    return before[order - 1], order


def merge_transforms(shards: list[np.ndarray], strings: list[int], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleave the rows of several transforms by the first ``depth`` characters of their suffixes.

    Returns the rows, numbered through the shards, and for each the length of the
    prefix it shares with the row before, ``depth`` standing for that much or more.
    """
    offsets = np.cumsum([0] + [len(s) for s in shards])
    before = np.concatenate(shards)
    # Numbered without gaps, characters mostly fit into a byte, which sorts in one pass.
    number = np.cumsum(np.bincount(before, minlength=257) > 0) - 1
    before = number.astype(np.uint8 if number[-1] < 256 else np.uint16)[before]
    shards = np.split(before, offsets[1:-1])
    # The row of the suffix that is one character longer.
    longer = np.empty(len(before), np.int32)
    for shard, at in zip(shards, offsets):
        longer[at + np.argsort(shard, kind="stable")] = at + np.arange(len(shard))
    terminators = np.concatenate([np.arange(end - n, end) for end, n in zip(offsets[1:], strings)])
    rows, total = np.arange(len(before), dtype=np.int32), len(before) - len(terminators)
    common = np.full(len(before), depth, np.int32)
    common[0] = 0
    block = np.zeros(len(before), np.int32)
    for length in range(depth):
        char = before[rows]
        order = np.argsort(char, kind="stable")
        rows = longer[rows[order]]
        rows[total:] = terminators
        parted = np.ones(len(rows), bool)
        char, block = char[order[:total]], block[order[:total]]
        parted[1:total] = (char[1:] != char[:-1]) | (block[1:] != block[:-1])
        common[parted & (common == depth)] = length
        if parted.all():
            break
        block = np.cumsum(parted, dtype=np.int32)
    return rows, common


def earliest_holders(texts: list[bytes], shard: np.ndarray, ids: np.ndarray) -> list[np.ndarray]:
    """For every window of each text the smallest id of all texts that hold it."""
    members = [np.flatnonzero(shard == s) for s in np.unique(shard)]
    transforms, places = [], []
    for own in members:
        sizes = np.array([len(texts[i]) + 1 for i in own])
        ends = np.cumsum(sizes) - 1
        found, order = transform(np.frombuffer(b"\0".join(texts[i] for i in own) + b"\0", np.uint8), ends)
        transforms.append(found)
        string = np.searchsorted(ends, order)
        places.append(np.column_stack([own[string], order - (ends - sizes + 1)[string]]))
    rows, common = merge_transforms(transforms, [len(own) for own in members], LENGTH)
    string, at = np.concatenate(places)[rows].T
    starts = np.flatnonzero(common < LENGTH)
    lowest = np.repeat(np.minimum.reduceat(ids[string], starts), np.diff(np.append(starts, len(rows))))
    windows = np.array([len(t) - LENGTH + 1 for t in texts])
    begins = np.cumsum(windows) - windows
    flat = np.empty(windows.sum(), np.int64)
    whole = at < windows[string]
    flat[begins[string[whole]] + at[whole]] = lowest[whole]
    return np.split(flat, begins[1:])


def _find_spans(rows: pa.Table) -> pa.Table:
    """Spans of each text that a smaller id than its own holds, or than that of a copy may be, with that id."""
    names = [c.split()[0] for c in _SPANS.split(", ")]
    passed = rows.filter(pc.greater(pc.binary_length(rows["copies"]), 0))
    passed = pa.table([passed["home"], *[pa.array([b""] * len(passed), pa.binary())] * 4, passed["copies"]], names)
    rows = rows.filter(pc.greater(pc.binary_length(rows["sizes"]), 0))
    if not len(rows):
        return passed
    sizes, _ = _joined(rows["sizes"], np.uint32)
    copied, sizes = (sizes & 1).astype(bool), sizes >> 1
    anchors, row_ends = _joined(rows["anchors"], np.uint32)
    ids, _ = _joined(rows["ids"], np.int64)
    places, _ = _joined(rows["places"], np.uint32)
    text = b"".join(t.as_py() for t in rows["text"])
    # Equal contexts count once, with the smallest id that has them.
    known: dict[bytes, int] = {}
    ends = np.cumsum(sizes.astype(np.int64))
    which = np.fromiter((known.setdefault(text[e - n : e], len(known)) for e, n in zip(ends.tolist(), sizes.tolist())), np.int64, len(sizes))
    _, sample = np.unique(which, return_index=True)
    lowest = np.full(len(known), LAST_ID)
    np.minimum.at(lowest, which, ids)
    texts, windows = list(known), sizes[sample].astype(np.int64) - LENGTH + 1
    holders = np.repeat(lowest, windows)
    begins = np.cumsum(windows) - windows
    # Only contexts that share an anchor with a different one can hold windows of others.
    _, group, members = np.unique(anchors[sample], return_inverse=True, return_counts=True)
    mixed = np.flatnonzero(members[group] > 1)
    if len(mixed):
        shard = np.searchsorted(row_ends, sample[mixed], side="right")
        found = earliest_holders([texts[i] for i in mixed], shard * SHARDS // len(row_ends), lowest[mixed])
        for i, own in zip(mixed.tolist(), found):
            holders[begins[i] : begins[i] + windows[i]] = own
    count = windows[which]
    window = np.repeat(begins[which] - np.cumsum(count) + count, count) + np.arange(count.sum())
    context = np.repeat(np.arange(len(which)), count)
    holder = holders[window]
    held = (holder < ids[context]) | copied[context]
    same = np.concatenate([[False], (context[1:] == context[:-1]) & (holder[1:] == holder[:-1]) & held[:-1]])
    begin = np.flatnonzero(held & ~same)
    end = np.flatnonzero(held & ~np.append(same[1:] & held[1:], False))
    owner = context[begin]
    start = begin - (np.cumsum(count) - count)[owner]
    home = np.searchsorted(row_ends, owner, side="right")
    cut = np.searchsorted(home, np.arange(len(row_ends) + 1))
    parts = [slice(a, b) for a, b in zip(cut[:-1], cut[1:])]
    columns = (places[owner], start.astype(np.uint32), (start + end - begin + LENGTH).astype(np.uint32), holder[begin])
    none = pa.array([b""] * len(rows), pa.binary())
    found = pa.table([rows["home"], *(pa.array([c[p].tobytes() for p in parts], pa.binary()) for c in columns), none], names)
    return pa.concat_tables([found, passed])


# Transforms built and merged for each anchor task.
SHARDS = 4


# --- documents ---------------------------------------------------------------


def _removed(spans: pa.Table, ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the spans of a part begin and end, in the texts that came first and in their copies."""
    places, starts, stops = (_joined(spans[n], np.uint32)[0].astype(np.int64) for n in ("places", "starts", "ends"))
    holders = _joined(spans["ids"], np.int64)[0]
    first, copy = _joined(spans["copies"], np.uint32)[0].reshape(-1, 2).astype(np.int64).T
    order = np.argsort(first, kind="stable")
    first, copy = first[order], copy[order]
    low = np.searchsorted(first, places)
    count = np.searchsorted(first, places, side="right") - low
    span = np.repeat(np.arange(len(places)), count)
    copies = copy[np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())]
    places, span = np.concatenate([places, copies]), np.concatenate([np.arange(len(places)), span])
    later = holders[span] < ids[np.searchsorted(ends, places, side="right")]
    places, span = places[later], span[later]
    return places + starts[span], places + stops[span]


def _cut(rows: pa.Table, spans: pa.Table, text_col: str, names: list[str]) -> pa.Table:
    """Each document without its spans, and what was cut."""
    if not len(rows):
        return pa.table({n: pa.array([], rows.schema.field(n).type) if n in rows.column_names else pa.array([], pa.string() if n == "kept_sha256" else pa.int64()) for n in names})
    rows = _ordered(rows)
    raw, ends = _texts(rows, text_col)
    begins = np.concatenate([[0], ends[:-1]])
    depth = np.zeros(len(raw) + 1, np.int64)
    if len(spans):
        opened, closed = _removed(spans, rows["_id"].to_numpy(), ends)
        np.add.at(depth, opened, 1)
        np.add.at(depth, closed, -1)
    removed = np.cumsum(depth)[:-1] > 0
    opens = removed.copy()
    opens[1:] &= ~removed[:-1]
    opens[begins[begins < len(raw)]] = removed[begins[begins < len(raw)]]
    totals = [np.concatenate([[0], np.cumsum(x)]) for x in (removed, opens)]
    kept = [raw[a:b][~removed[a:b]].tobytes() for a, b in zip(begins.tolist(), ends.tolist())]
    found = {
        "n_bytes": pa.array(ends - begins),
        "n_removed": pa.array(totals[0][ends] - totals[0][begins]),
        "n_spans": pa.array(totals[1][ends] - totals[1][begins]),
        "kept_sha256": pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string()),
    }
    if text_col in names:
        whole = rows[text_col].is_valid().to_pylist()
        # A span may begin or end inside a character, of which nothing is left then.
        texts = [k.decode("utf-8", "ignore") if v else None for k, v in zip(kept, whole)]
        found[text_col] = pa.array(texts, pa.string())
    return pa.table({n: found[n] if n in found else rows[n] for n in names})


def cut_repeats(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep_text: bool = True) -> DataFrame:
    """Every row without the passages that rows with smaller ids hold.

    Adds ``n_bytes`` of the text in UTF-8, ``n_removed`` bytes, ``n_spans`` removed
    runs and ``kept_sha256`` of what is left; columns of these names, or ``_id``,
    ``_hash`` and ``_home``, are replaced. With ``keep_text`` the text column holds
    what is left, without characters that were cut in part; else it is left out.
    Null texts count as empty and stay null. Rows with equal ids leave each other
    alone, and a null id is larger than all others. Texts are judged as they came:
    a passage goes even if it is cut from the earlier document too.
    """
    mine = [c for c in df.columns if c not in (*_FOUND, "_id", "_hash", "_home")]
    total = df.agg(F.sum(F.octet_length(F.col(text_col).cast("string")))).first()[0] or 0
    parts = max(1, math.ceil(total / PART_BYTES))
    text = F.col(text_col).cast("string")
    docs = df.select(
        *[text.alias(c) if c == text_col else F.col(c) for c in mine],
        F.coalesce(F.col(id_col).cast("long"), F.lit(LAST_ID)).alias("_id"),
        F.xxhash64(text).alias("_hash"),
        F.pmod(F.xxhash64(id_col, text), F.lit(parts)).cast("int").alias("_home"),
    )
    at_home = docs.groupBy("_home")
    anchors = at_home.applyInArrow(lambda rows: _send_anchors(rows, text_col, parts), _ANCHORS)
    shared = anchors.groupBy("bucket").applyInArrow(_find_shared, _SHARED)
    contexts = at_home.cogroup(shared.groupBy("home")).applyInArrow(lambda d, s: _send_contexts(d, s, text_col, parts), _CONTEXTS)
    spans = contexts.groupBy("bucket").applyInArrow(_find_spans, _SPANS)
    fields = [f for f in docs.schema.fields if f.name in mine and (keep_text or f.name != text_col)]
    fields += [StructField(n, StringType() if n == "kept_sha256" else LongType()) for n in _FOUND]
    names = [f.name for f in fields]
    return at_home.cogroup(spans.groupBy("home")).applyInArrow(lambda d, s: _cut(d, s, text_col, names), StructType(fields))
