import math
import re
from collections import Counter

import pytest

from termsift.llm import quality
from tests.llm.rows import documents, nothing, prose


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {k for i, w in enumerate(windows) if often[w] > 1 for k in (i, i + 1, i + 2)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated), failed)


def test_measures_equal_their_definition(spark):
    df = documents(spark)
    odd = ["a b c", "a a a a", "a b c d a b c", "x\n\n x\nx\n \nx", "#1 *%& | <b> $\x0b\x0c\x1c\x85 é\xa0ü", "A1 ²½ ǅ 😀 " * 30]
    df = df.union(spark.createDataFrame([(100 + i, t, "en", "s", 1, "x", 1) for i, t in enumerate(odd)], df.schema))
    texts = {r["doc_id"]: r["text"] for r in df.collect()}
    got = quality.judge(df).select("doc_id", "quality.*").collect()
    assert len(got) == df.count()
    for r in got:
        assert tuple(r)[1:7] == plain_measures(texts[r["doc_id"]]), r["doc_id"]
        assert not (r["kept"] and r["base_failed"])
    assert quality.judge(nothing(spark)).count() == 0


def test_prose_is_kept_and_tables_are_not(spark):
    good = [(i, " ".join(f"the {w} of" if k % 3 else w for k, w in enumerate(prose(i, 150).split())), "en") for i in range(40)]
    shouted = (90, good[0][1].upper(), "en")
    df = spark.createDataFrame([*good, shouted], "doc_id long, text string, lang string")
    kept = {r["doc_id"] for r in quality.judge(df).where("quality.kept").collect()}
    assert kept == {i for i, _, _ in good}


def test_distances_equal_their_definition(spark):
    def jensen_shannon(p, q):
        p, q = ([x / sum(v) for x in v] for v in (p, q))
        m = [(a + b) / 2 for a, b in zip(p, q)]
        return math.sqrt(sum(a * math.log2(a / c) / 2 for v in (p, q) for a, c in zip(v, m) if a))

    common = ["the", "of", "a"]
    texts = ["The river of the north " * 12, "a a of stone #1 " * 15, "walks " * 30 + "the of " * 20]
    df = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    got = {r["doc_id"]: r for r in quality.judge(df, common_words={"en": common}).select("doc_id", "quality.*").collect()}
    words = [[Counter(t.split())[w] for w in common] for t in texts]
    words = [[*w, len(t.split()) - sum(w)] for w, t in zip(words, texts)]
    whole = [sum(column) for column in zip(*words)]
    for i, own in enumerate(words):
        assert got[i]["word_distance"] == pytest.approx(jensen_shannon(own, whole), abs=1e-9)
        near = got[i]["class_distance"] <= quality.MAX_CLASS_DISTANCE and got[i]["word_distance"] <= quality.MAX_WORD_DISTANCE
        assert got[i]["kept"] == (near and not got[i]["base_failed"])
