import math
import random

from termsift.llm import vector_search


def brute(vectors, queries, k):
    out = []
    for q in queries:
        scores = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


def test_results_equal_a_full_scan(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_VECTORS", 90)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 7)
    rnd = random.Random(3)
    raw = [(i, [rnd.gauss(0, 1) ** 3 if i % 4 else rnd.choice([0.0, 0.5, -1.0]) for _ in range(6)]) for i in range(400)]
    odd = [(500, None), (501, [1.0, None]), (502, [math.nan] * 6), (503, [math.inf]), (550, []), (600, [0.1] * 3), (601, [-0.001] * 6), (601, [-0.001] * 6)]
    df = spark.createDataFrame(raw + odd, "vec_id long, embedding array<float>")
    df = df.select("vec_id", vector_search.quantize("embedding").alias("vector"))
    import numpy as np

    vectors = {i: [math.floor(256 * float(np.float32(x))) for x in v] for i, v in raw + [odd[4], odd[5], odd[6]]}
    got = vector_search.top_k(df, df.where("vec_id % 50 = 0"), 5).collect()
    assert sorted(map(tuple, got)) == brute(vectors, [i for i in vectors if i % 50 == 0], 5)


def test_few_and_no_vectors(spark):
    df = spark.createDataFrame([(0, [1]), (1, [2]), (2, [2])], "vec_id long, vector array<long>")
    got = sorted(map(tuple, vector_search.top_k(df, df.where("vec_id = 0"), 5).collect()))
    assert got == [(0, 1, 1, 2), (0, 2, 2, 2)]
    assert vector_search.top_k(df.limit(0), df, 5).count() == 0


def test_reading_stops_at_the_bound():
    import numpy as np

    vectors = np.array([[100 - i, 100 - i] for i in range(100)])
    falling = np.argsort(-vectors, axis=0, kind="stable")

    class Counted(np.ndarray):
        rows = 0

        def __getitem__(self, at):
            got = super().__getitem__(at)
            if isinstance(at, np.ndarray):
                Counted.rows += len(at)
            return np.asarray(got)

    got = vector_search.threshold_search(np.arange(100), vectors.view(Counted), falling, np.array([1, 2]), -1, 3)
    assert [i for i, _ in got] == [0, 1, 2] and Counted.rows < 100
