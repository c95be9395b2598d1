import hashlib

import pytest

from termsift.llm import manifest


def h(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(*values):
    return h("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes):
    """The root of the nodes and each one's siblings, level by level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = nodes[place // 3 * 3 : place // 3 * 3 + 3]
            paths[i] += [n for j, n in enumerate(run) if j != place % 3]
        nodes = [h("".join(nodes[i : i + 3])) for i in range(0, len(nodes), 3)]
        at = [place // 3 for place in at]
    return nodes[0], paths


def brute(rows):
    """``id -> leaf, subroot, root, proof digest``, with rows (id, source, text)."""
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for s in sources:
        own = sorted((r for r in rows if r[1] == s), key=lambda r: r[0])
        trees.append((own, *climb([leaf(*r) for r in own])))
    root, last = climb([t[1] for t in trees])
    return {
        r[0]: (leaf(*r), top, root, h("".join(path + end)))
        for (own, top, paths), end in zip(trees, last)
        for r, path in zip(own, paths)
    }


@pytest.mark.parametrize("levels", [1, 6])
def test_proofs_equal_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    monkeypatch.setattr(manifest, "BLOCK", 3**levels)
    sizes = {None: 4, "": 1, "b": 30, "B": 3, "ü": 2, "日": 10}
    rows = [(i * 10 + n, s, None if i % 5 == 0 else f"line\nü{i}") for n, (s, size) in enumerate(sizes.items()) for i in range(size)]
    df = spark.createDataFrame([(*r, r[2] if r[0] % 2 else "lost", 0, "x") for r in rows], "doc_id long, source string, text string, seen string, size int, team string")
    found = manifest.manifest(df.repartition(4), ["doc_id", "source", "text"], "source", "doc_id", {"text": "seen"})
    got = found.withColumn("digest", manifest.proof_digest()).collect()
    want = brute(rows)
    assert {r["doc_id"]: (r["leaf"], r["subroot"], r["root"], r["digest"]) for r in got} == want and len(got) == len(want)
    assert all(r["verified"] == bool(r["doc_id"] % 2) == (r["folded_root"] == r["root"]) for r in got)


def test_repeated_missing_single_and_no_rows(spark):
    df = spark.createDataFrame([(1, "a", "t"), (1, "a", "t"), (None, None, None)], "doc_id long, source string, text string")
    columns = ["doc_id", "source", "text"]
    got = manifest.manifest(df, columns, "source", "doc_id").collect()
    assert len(got) == 3 and all(r["verified"] for r in got)
    alone = manifest.manifest(df.limit(1), columns, "source", "doc_id").first()
    assert alone["leaf"] == alone["subroot"] == alone["root"] == leaf(1, "a", "t") and alone["proof"] == []
    assert manifest.manifest(df.limit(0), columns, "source", "doc_id").collect() == []
