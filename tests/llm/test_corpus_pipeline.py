from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.rows import SCHEMA, prose


def test_near_duplicates_with_missing_and_repeated_ids(spark):
    a, b, c, d, e = (prose(seed, 200) for seed in range(5))
    found = [(3, a), (2, a), (2, a), (None, a), (None, b), (None, c), (None, c), (7, d), (7, e)]
    df = spark.createDataFrame([(i, t, None, "s", None, "x", 1) for i, t in found], SCHEMA)
    got = corpus_pipeline.drop_near_duplicates(spark, df, "")
    assert got.columns == df.columns
    assert sorted((r["doc_id"] or 0, r["text"]) for r in got.collect()) == sorted([(2, a), (0, b), (0, c), (7, d), (7, e)])


CLASHING = ["key", "_key", "row", "doc", "component_id", "_judged", "_gone", "line", "size", "bits"]


def test_stages_take_effect_and_keep_every_column(spark, monkeypatch):
    """Five stages on invented documents; each has something to take out."""
    common = "the of and to in is that it was for".split()

    def text(seed, lines=6):
        words = [common[i % 10] if i % 3 == 0 else w for i, w in enumerate(prose(seed, lines * 40).replace(",", "").split())]
        return "\n".join(" ".join(words[i * 40 : i * 40 + 40]) for i in range(lines))

    passage = " ".join(text(99).split()[:60])
    texts = {i: text(i) for i in range(30)}
    texts[40] = "too short"
    texts[41] = text(50) + "\n" + texts[3].split("\n")[2]
    texts[42] = texts[5].replace("\n", " ")  # the same words in one line
    texts[43], texts[44] = text(60) + " " + passage, text(61) + " " + passage + " end"
    df = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars int")
    df = df.withColumns({c: F.concat(F.lit(c), F.col("doc_id")) for c in CLASHING})
    left, docs = [], df
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, "")
        assert docs.columns == df.columns, name
        rows = docs.collect()
        assert all(r[c] == f"{c}{r['doc_id']}" for r in rows for c in CLASHING), name
        left.append({r["doc_id"]: r["text"] for r in rows})
    rules, lines, near, passages = left
    assert set(rules) == set(texts) - {40}
    assert lines[41] == text(50) and lines[3] == texts[3]
    assert set(near) == set(lines) - {42}
    assert passage in passages[43] and passage not in passages[44]
    pieces = corpus_pipeline.pack_sequences(spark, docs, "").collect()
    assert {r["doc_id"] for r in pieces} == set(passages)
