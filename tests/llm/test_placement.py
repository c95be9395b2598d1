from collections import Counter

import pytest

from termsift.llm import placement
from tests.llm.rows import documents, nothing


def by_turns(orders, size):
    """The table as its definition reads: full preference lists, one claim a turn."""
    table = {}
    while True:
        for shard, order in orders:
            table[next(s for s in order if s not in table)] = shard
            if len(table) == size:
                return [table[s] for s in range(size)]


def test_shards_share_the_slots_evenly_and_keep_them():
    names = [f"s{i}" for i in range(20)]
    before = placement.fill_table(names, 4099)
    counts = Counter(before)
    assert len(counts) == 20 and max(counts.values()) - min(counts.values()) <= 1
    after = placement.fill_table(names[:-1], 4099)
    moved = sum(a != b for a, b in zip(before, after) if b != 19 and a != 19)
    assert moved < 0.15 * 4099


def test_turns_follow_the_preference_orders():
    import hashlib

    names, size = ["a", "b", "c"], 11
    orders = []
    for i, name in enumerate(names):
        d = hashlib.sha256(name.encode()).digest()
        start, step = int.from_bytes(d[:8], "big") % size, int.from_bytes(d[8:16], "big") % (size - 1) + 1
        orders.append((i, [(start + k * step) % size for k in range(size)]))
    assert placement.fill_table(names, size) == by_turns(orders, size)


@pytest.mark.parametrize("shards,size", [([], 7), (["a", "a"], 7), (["a"], 8), (["a", "b", "c"], 2)])
def test_unusable_tables_are_refused(shards, size):
    with pytest.raises(ValueError):
        placement.fill_table(shards, size)


def test_every_row_is_placed_by_its_slot(spark):
    names = ["x", "y", "z"]
    table = placement.fill_table(names, 101)
    df = documents(spark).union(spark.createDataFrame([(None,) * 7], documents(spark).schema))
    got = placement.place(df, names, "doc_id", 101).collect()
    assert len(got) == 16 and {r["shard"] for r in got} == set(names)
    assert all(names[table[r["slot"]]] == r["shard"] for r in got)
    assert placement.place(nothing(spark), names, "doc_id").count() == 0
