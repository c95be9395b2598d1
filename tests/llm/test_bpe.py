import hashlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from termsift.llm import bpe
from termsift.llm.tokenizer_files import tokenizer_path
from tests.llm.rows import documents, nothing

PATH = tokenizer_path("word_bpe_49k.json")
LIBRARY = Tokenizer.from_file(PATH)
PARTS = ["the", "ing", "Σας", "İ", "²½", "\x1c", "\x85", "é", "<|endoftext|>", "'S", "_", " ", "\n", "日本", "😀", "ﬁ", "\xa0", "Å", "thnin" * 30, "antidis"]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.one_of(st.sampled_from(PARTS), st.text(max_size=8), st.text("abdeinorst", max_size=15)), max_size=12).map("".join))
def test_ids_equal_the_library_for_any_text(text):
    codec = bpe.word_bpe(PATH)
    ids = codec.encode([text])[0].tolist()
    assert ids == LIBRARY.encode(text, add_special_tokens=False).ids
    assert codec.decode(ids) == LIBRARY.decode(ids, skip_special_tokens=False)


def test_every_code_point_is_classed_as_by_the_library():
    points = [*range(0xD800), *range(0xE000, 0x110000)]
    texts = ["".join(f"7{chr(c)}a {chr(c)}!" for c in points[i : i + 500]) for i in range(0, len(points), 500)]
    flat, ends = bpe.word_bpe(PATH).encode(texts)
    want = [e.ids for e in LIBRARY.encode_batch(texts, add_special_tokens=False)]
    assert np.split(flat, ends[:-1])[0].tolist() == want[0]
    assert flat.tolist() == [i for ids in want for i in ids]


def test_a_full_store_is_dropped_without_a_trace(monkeypatch):
    codec = bpe.WordBpe(PATH)
    texts = ["some words here", "other words there"]
    first = codec.encode(texts)[0].tolist()
    monkeypatch.setattr(bpe, "KEPT_WORDS", 2)
    monkeypatch.setattr(bpe, "KEPT_PAIRS", 0)
    assert codec.encode(texts)[0].tolist() == first


def test_encode_decode_and_digests(spark):
    df = documents(spark)
    texts = df.select("doc_id", "text").collect()
    want = {r["doc_id"]: LIBRARY.encode(r["text"] or "", add_special_tokens=False).ids for r in texts}
    ids = bpe.encode(df, PATH)
    assert sorted((r["doc_id"], r["ids"]) for r in ids.collect()) == sorted((r["doc_id"], want[r["doc_id"]]) for r in texts)
    back = {r["doc_id"]: r["text"] for r in bpe.decode(ids, PATH).collect()}
    assert back == {i: LIBRARY.decode(v, skip_special_tokens=False) for i, v in want.items()}
    for r in bpe.round_trip_digests(df, PATH).collect():
        ids = want[r["doc_id"]]
        assert r["n_tokens"] == len(ids)
        assert r["ids_sha256"] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r["decoded_sha256"] == hashlib.sha256(back[r["doc_id"]].encode()).hexdigest()
    assert bpe.round_trip_digests(nothing(spark), PATH).count() == 0
