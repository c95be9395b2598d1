import random

from termsift.llm import line_dedup
from tests.llm.rows import documents, nothing


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def edited(rnd, text, edits):
    for _ in range(edits):
        at, kind = rnd.randrange(len(text) + 1), rnd.randrange(3)
        text = text[:at] + ("" if kind == 0 else rnd.choice("abé😀")) + text[at + (kind != 1) :]
    return text


def test_banded_distance_equals_the_full_table(spark):
    rnd = random.Random(2)
    pairs = []
    for _ in range(400):
        a = "".join(rnd.choice("ab") for _ in range(rnd.randint(0, 14)))
        pairs.append((a, edited(rnd, a, rnd.randint(0, 4))))
    df = spark.createDataFrame(pairs, "a string, b string")
    for edits in (1, 2, 3):
        for a, b, near in df.select("a", "b", line_dedup.within_edits(df["a"], df["b"], edits)).collect():
            assert near == (distance(a, b) <= edits), (a, b, edits)


def expected(rows, min_chars):
    """Links between all pairs of lines, then the first of each component stays."""
    lines = [(r["doc_id"], pos, x.strip(" \t\r\x0b\x0c")) for r in rows if r["text"] is not None for pos, x in enumerate(r["text"].split("\n"))]
    different = sorted({x for _, _, x in lines if len(x) >= min_chars})
    group = {x: x for x in different}

    def root(x):
        while group[x] != x:
            x = group[x]
        return x

    for i, a in enumerate(different):
        for b in different[i + 1 :]:
            if abs(len(a) - len(b)) <= 1 and root(a) != root(b) and distance(a, b) <= 1:
                group[root(b)] = root(a)
    first = {}
    for doc, pos, x in lines:
        if x in group:
            first[root(x)] = min((doc, pos), first.get(root(x), (doc, pos)))
    gone = {(doc, pos) for doc, pos, x in lines if x in group and (doc, pos) > first[root(x)]}
    for r in rows:
        if r["text"] is None:
            yield r["doc_id"], None
        else:
            yield r["doc_id"], "\n".join(x for pos, x in enumerate(r["text"].split("\n")) if (r["doc_id"], pos) not in gone)


def test_lines_left_equal_a_search_over_all_pairs(spark, monkeypatch):
    rnd = random.Random(6)
    bases = ["".join(rnd.choice("abcdé ") for _ in range(rnd.randint(8, 24))).strip() + "x" for _ in range(12)]
    rows = [(i, "\n".join(edited(rnd, rnd.choice(bases), rnd.randint(0, 3)) + rnd.choice(["", " ", "\r"]) for _ in range(4))) for i in range(60)]
    # Many lines that differ in a number, or in one place.
    rows += [(100 + i, f"request {i * 7919 % 997:03d} was served\nfield a{chr(97 + i % 26)}c of the form") for i in range(60)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    for small in (12, 2):
        monkeypatch.setattr(line_dedup, "SMALL_GROUP", small)
        got = line_dedup.deduplicate_lines(df, min_chars=8)
        assert sorted((r["doc_id"], r["text"]) for r in got.collect()) == sorted(expected(df.collect(), 8))


def test_short_lines_go_if_many_documents_have_them(spark):
    rows = [(i, f"All rights reserved.\n\n{'Yes.' if i < 3 else f'No {i}.'}\nAll rights reserved.") for i in range(5)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in line_dedup.deduplicate_lines(df, short_line_docs=4).collect()}
    assert got == {0: "All rights reserved.\n\nYes.", 1: "\nYes.", 2: "\nYes.", 3: "\nNo 3.", 4: "\nNo 4."}
    assert sorted(map(tuple, line_dedup.deduplicate_lines(df, short_line_docs=6).select("doc_id", "text").collect())) == rows


def test_odd_rows(spark):
    df = documents(spark).withColumnRenamed("slot", "lines")
    got = line_dedup.deduplicate_lines(df)
    assert set(got.columns) == set(df.columns)
    rows = got.collect()
    assert sorted((r["doc_id"], r["text"] or "") for r in rows) == sorted((i, t or "") for i, t in expected(df.collect(), 30))
    assert {r["doc_id"]: tuple(r["lines"]) for r in rows}[13] == (1, 1)
    assert line_dedup.deduplicate_lines(nothing(spark)).count() == 0
