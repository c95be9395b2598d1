import hashlib
import random

import numpy as np

from termsift.llm import centroids


def brute(rows, k, rounds, seed):
    """Plain k-means with whole numbers; rows are (id, vector)."""
    by_digest = sorted(rows, key=lambda r: hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest())
    middle = [list(v) for _, v in by_digest[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, m)), c) for c, m in enumerate(middle))

    for _ in range(rounds):
        groups = [[v for _, v in rows if nearest(v)[1] == c] for c in range(len(middle))]
        middle = [[sum(x) // len(g) for x in zip(*g)] if g else m for g, m in zip(groups, middle)]
    found = [(i, *reversed(nearest(v))) for i, v in rows]
    own = [sum(d for _, c, d in found if c == n) for n in range(len(middle))]
    return sorted((i, c, d, own[c], sum(own), middle[c]) for i, c, d in found)


def test_clusters_equal_plain_k_means(spark):
    rnd = random.Random(4)
    rows = [(i, [rnd.choice([-9, 0, 3]) * (i % 7) + rnd.randint(-3, 3) for _ in range(5)]) for i in range(300)]
    rows += [(900 + i, rows[i][1]) for i in range(20)] + [(950, [2**27] * 5), (951, [-(2**27)] * 5)]
    odd = [(800, None), (801, [1, 2]), (802, [1, 2, None, 4, 5]), (803, []), (804, [2**40] * 5)]
    df = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, vector array<long>, cluster string")
    got = centroids.cluster(df.repartition(5), 5, k=6, rounds=4, seed=3)
    assert sorted(map(tuple, got.collect())) == brute(rows, 6, 4, 3)


def test_few_repeated_unnamed_and_no_vectors(spark):
    df = spark.createDataFrame([(1, [0, 4]), (None, [0, 0]), (None, [0, 0])], "vec_id long, vector array<long>")
    got = centroids.cluster(df, 2, k=8, rounds=3)
    assert sorted((r["vec_id"] or 0, r["cluster"], r["distance"]) for r in got.collect()) == [(0, 1, 0), (0, 1, 0), (1, 0, 0)]
    assert centroids.cluster(df.limit(0), 2, k=8, rounds=3).collect() == []


def test_search_measures_few_and_finds_the_nearest():
    rng = np.random.default_rng(1)
    middle = rng.integers(-50, 50, (200, 1)) * rng.integers(0, 30, (200, 1)) + rng.integers(-40, 40, (200, 8))
    middle[7] = middle[3]
    vectors = middle[rng.integers(0, 200, 3000)] + rng.integers(-9, 9, (3000, 8))
    search = centroids.NearestCentroid(middle)
    number, distance = search.search(vectors)
    every = ((vectors[:, None] - middle[None]) ** 2).sum(axis=2)
    assert (number == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()
    assert search.measured < 0.2 * every.size
