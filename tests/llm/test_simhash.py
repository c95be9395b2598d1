import random

import pytest
import xxhash

from termsift.llm import simhash
from termsift.llm.tables import connected_components, look_up
from tests.llm.rows import documents, nothing


def plain_fingerprint(text, n):
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ") if w]
    shingles = [" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes, near):
    """Smallest reachable node by search over all pairs."""
    found = {}
    for start in sorted(nodes):
        todo = [start]
        while todo:
            at = todo.pop()
            if at not in found:
                found[at] = start
                todo += [o for o in nodes if near(at, o)]
    return found


def test_fingerprints_equal_their_definition(spark):
    for r in documents(spark).collect():
        assert simhash.fingerprint(r["text"], 3) == plain_fingerprint(r["text"], 3)


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3])
def test_links_reach_exactly_what_all_pairs_reach(spark, max_bits):
    rnd, prints = random.Random(max_bits), {}
    for i in range(60):
        base = rnd.choice([*prints.values(), rnd.getrandbits(64)]) if i % 3 else rnd.getrandbits(64)
        for b in rnd.sample(range(64), rnd.randint(1, 3)):
            base ^= 1 << b
        if base not in prints.values():
            prints[i] = base
    want = components(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= max_bits)
    rows = [(v - (1 << 64) if v >> 63 else v, k) for k, v in prints.items()]
    nodes = spark.createDataFrame(rows, "bits long, node long")
    edges = simhash.links(nodes, max_bits).collect() if max_bits else []
    assert all((prints[e["a"]] ^ prints[e["b"]]).bit_count() <= max_bits for e in edges)
    links = {(e["a"], e["b"]) for e in edges}
    assert components(prints, lambda a, b: (a, b) in links or (b, a) in links) == want


def test_cells_are_the_bit_counts_of_segments_and_their_neighbours(spark):
    prints = [0, (1 << 64) - 1, 0x8000000000000001, 0x6A09E667F3BCC908, 0xBB67AE8584CAA73B]
    rows = [(v - (1 << 64) if v >> 63 else v,) for v in prints]
    cells = {}
    for r in simhash._cells(spark.createDataFrame(rows, "bits long"), 1).collect():
        counts = tuple((r["cell"] >> at) & 3 for at in range(0, 64, 2))
        cells.setdefault(r["bits"] % (1 << 64), []).append(counts)
    for v in prints:
        own = [(v >> at & 3).bit_count() for at in range(0, 64, 2)]
        want = [tuple(own)] + [
            tuple(own[:i] + [own[i] + d] + own[i + 1 :]) for i in range(32) for d in (-1, 1) if 0 <= own[i] + d <= 2
        ]
        assert sorted(cells[v]) == sorted(want)


def test_near_duplicates_of_odd_rows(spark):
    rows = documents(spark).collect()
    got = simhash.near_duplicates(documents(spark)).collect()
    prints = {r["doc_id"]: plain_fingerprint(r["text"], 3) for r in rows}
    want = components(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert sorted(tuple(r) for r in got) == sorted((r["doc_id"], f"{prints[r['doc_id']]:016x}", want[r["doc_id"]]) for r in rows)
    assert simhash.near_duplicates(nothing(spark)).count() == 0


def test_components_of_long_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 199), (200, 199)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)} | {199: 199, 200: 199}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_look_up_keeps_every_row(spark):
    rows = spark.range(50).selectExpr("id", "if(id < 45, 1, id) as k")
    table = spark.createDataFrame([(1, "one"), (46, "x")], "k long, v string")
    got = look_up(rows, table, "k", "id").collect()
    assert len(got) == 50 and sum(r["v"] == "one" for r in got) == 45
