import math
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from termsift.llm import packing
from termsift.llm.tokenizer_files import tokenizer_path
from tests.llm.rows import documents, nothing

PATH = tokenizer_path("byte_bpe_50k.json")


def smallest_sum(lengths, capacity, open_first):
    """Sum-of-squares packing by trying every bin and adding up the squares."""
    bins = []
    for size in lengths:
        def total(with_bin):
            gaps = defaultdict(int)
            for b in with_bin:
                gaps[capacity - b] += capacity > b
            return sum(n * n for n in gaps.values())

        tried = [(total(bins[:i] + [b + size] + bins[i + 1 :]), capacity - b, i) for i, b in enumerate(bins) if b + size <= capacity]
        fresh = (total(bins + [size]), capacity, len(bins))
        best = min(tried) if tried and (open_first or min(tried)[0] <= fresh[0]) else fresh
        bins[best[2] : best[2] + 1] = [capacity - best[1] + size]
    return bins


def test_places_each_length_where_the_squares_stay_smallest():
    rng = np.random.default_rng(5)
    for open_first in (True, False):
        for _ in range(20):
            lengths = rng.integers(1, 13, 40)
            bins, offsets, made = packing.sum_of_squares(lengths, 12, open_first)
            assert made == len(smallest_sum(lengths.tolist(), 12, open_first))
            assert max(offsets + lengths) <= 12


def test_ids_equal_the_library_for_any_character_and_long_white_space():
    library, encode = Tokenizer.from_file(PATH), packing.byte_encoder(PATH)
    points = [*range(0xD800), *range(0xE000, 0x110000)]
    texts = ["".join(f"7{chr(c)}a {chr(c)}!" for c in points[i : i + 500]) for i in range(0, len(points), 500)]
    texts += [" " * 1_500_000, "a" + "\n" * 1_500_000 + "b", "", "it's <|endoftext|>"]
    for text, want in zip(texts, library.encode_batch(texts, add_special_tokens=False)):
        assert encode(text) == want.ids


def test_pieces_fill_sequences_without_gaps(spark):
    library = Tokenizer.from_file(PATH)
    df = documents(spark)
    ids = {r["doc_id"]: library.encode(r["text"] or "", add_special_tokens=False).ids + [0] for r in df.collect()}
    rows = packing.pack(df, PATH, capacity=512).collect()
    pieces, sequences = defaultdict(set), defaultdict(list)
    for r in rows:
        own = np.array(ids[r["doc_id"]][r["start"] : r["start"] + r["length"]], "<u4")
        assert len(own) == r["length"] and zlib.crc32(own.tobytes()) == r["ids_crc32"]
        assert r["piece"] == 0 or r["length"] == 512
        pieces[r["doc_id"]].add((r["piece"], r["start"], r["length"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for doc_id, own in pieces.items():
        ends = 0
        for i, (piece, start, length) in enumerate(sorted(own)):
            assert (piece, start) == (i, ends)
            ends += length
        assert ends == len(ids[doc_id]) and len(own) == math.ceil(ends / 512)
    for own in sequences.values():
        ends = 0
        for offset, length in sorted(own):
            assert offset == ends
            ends += length
        assert ends <= 512
    assert len(sequences) <= 1.02 * sum(r["length"] for r in rows) / 512 + 1
    assert packing.pack(nothing(spark), PATH).count() == 0


def test_many_groups_keep_all_pieces(spark):
    df = documents(spark)
    few, many = (packing.pack(df, PATH, group_documents=n) for n in (1000, 2))
    key = ["doc_id", "piece", "start", "length", "ids_crc32"]
    assert sorted(few.select(key).collect()) == sorted(many.select(key).collect())
    assert many.groupBy("sequence_id").agg({"length": "sum"}).where("`sum(length)` > 2048").count() == 0
