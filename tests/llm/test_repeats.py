import hashlib
import random

import numpy as np
import pyarrow as pa

from termsift.llm import repeats
from tests.llm.rows import documents, nothing


def brute(rows):
    """Every window of every text looked up in all texts with smaller ids."""
    raw = [(r["doc_id"], (r["text"] or "").encode()) for r in rows]
    first = {}
    for i, t in raw:
        for at in range(len(t) - 49):
            first[t[at : at + 50]] = min(i, first.get(t[at : at + 50], i))
    for i, t in raw:
        gone = bytearray(len(t))
        for at in range(len(t) - 49):
            if first[t[at : at + 50]] < i:
                gone[at : at + 50] = b"\1" * 50
        kept = bytes(c for c, g in zip(t, gone) if not g)
        spans = sum(g and (not k or not gone[k - 1]) for k, g in enumerate(gone))
        yield i, len(t), sum(gone), spans, hashlib.sha256(kept).hexdigest()


def test_cuts_equal_a_search_over_all_windows(spark, monkeypatch):
    rnd = random.Random(8)
    passages = ["".join(rnd.choice("abé ") for _ in range(rnd.randint(30, 200))) for _ in range(12)] + ["xy" * 60, "z" * 90]
    rows = []
    for i in range(120):
        parts = [rnd.choice(passages)[rnd.randint(0, 9) :] if rnd.random() < 0.6 else "".join(rnd.choice("abcdé") for _ in range(rnd.randint(0, 80))) for _ in range(5)]
        rows.append((i * 3 % 119 + 1, "".join(parts)))
    df = spark.createDataFrame(rows, "doc_id long, text string")
    for size, crowd in ((2 << 20, 10_000), (3000, 10_000), (2 << 20, 8), (3000, 8)):
        monkeypatch.setattr(repeats, "PART_BYTES", size)
        monkeypatch.setattr(repeats, "CROWD", crowd)
        got = repeats.cut_repeats(df, keep_text=False).collect()
        assert sorted(map(tuple, got)) == sorted(brute(df.collect()))


def sent(texts, crowd, monkeypatch, buckets=50):
    """Bytes of text that each task gets from one part."""
    monkeypatch.setattr(repeats, "CROWD", crowd)
    n = len(texts)
    part = pa.table({"_id": pa.array(range(n), pa.int64()), "_hash": pa.array(range(n), pa.int64()), "_home": pa.array([0] * n, pa.int32()), "text": texts})
    anchors = repeats._send_anchors(part, "text", buckets)
    masks = pa.concat_tables(repeats._find_shared(anchors.slice(i, 1)) for i in range(len(anchors)))
    rows = repeats._send_contexts(part, masks, "text", buckets)
    return [len(t.as_py()) for t in rows["text"]]


def test_copies_send_their_text_once(monkeypatch):
    rnd = random.Random(3)
    text = "".join(rnd.choice("abcdefgh ") for _ in range(500))
    assert sum(sent([text] * 400, 10_000, monkeypatch)) == sum(sent([text] * 2, 10_000, monkeypatch)) > 0


def test_text_around_a_common_passage_goes_to_many_tasks(monkeypatch):
    rnd = random.Random(4)
    own = ["".join(rnd.choice("abcdefgh ") for _ in range(80)) for _ in range(801)]
    sizes = sent([own[i] + own[800][:60] + own[i + 400] for i in range(400)], 100, monkeypatch)
    assert len(sizes) > 40 and max(sizes) < sum(sizes) / 10


def test_odd_rows(spark):
    df = documents(spark).withColumnRenamed("n_chars", "n_bytes")
    got = repeats.cut_repeats(df)
    assert got.columns == ["doc_id", "text", "lang", "source", "slot", "_part", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    rows = got.collect()
    found = sorted((r["doc_id"], r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in rows)
    assert found == sorted(brute(df.collect()))
    assert all((r["text"] is None) == (r["doc_id"] == 1) for r in rows)
    assert repeats.cut_repeats(nothing(spark)).count() == 0


def test_merged_transforms_order_all_suffixes():
    rnd = np.random.default_rng(4)
    groups = [[bytes(rnd.integers(97, 99, rnd.integers(1, 30)).tolist()) for _ in range(n)] for n in (3, 1, 6)]
    transforms, suffixes, number = [], [], 0
    for group in groups:
        sizes = np.array([len(t) + 1 for t in group])
        ends = np.cumsum(sizes) - 1
        text = np.frombuffer(b"\0".join(group) + b"\0", np.uint8)
        found, order = repeats.transform(text, ends)
        transforms.append(found)
        for at in order:
            string = int(np.searchsorted(ends, at))
            suffixes.append([*text[at : ends[string]].tolist(), 256 + number + string])
        number += len(group)
    rows, common = repeats.merge_transforms(transforms, [len(g) for g in groups], 40)
    ordered = [suffixes[r] for r in rows]
    assert ordered == sorted(suffixes)
    for a, b, shared in zip(ordered, ordered[1:], common[1:]):
        assert shared == next(k for k, (x, y) in enumerate(zip(a, b)) if x != y)
