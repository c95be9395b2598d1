import random

from pyspark.sql import functions as F

from termsift.operators.numbering import number_rows


def test_numbers_follow_the_order_of_each_group(spark):
    rnd = random.Random(2)
    rows = [(rnd.choice(["a", "a", "a", "b", None]), rnd.random(), i) for i in range(2000)]
    df = spark.createDataFrame(rows, "team string, score double, id int").repartition(7)
    got = number_rows(df, [F.desc("score"), "id"], within=("team",))
    want = {}
    for team in ("a", "b", None):
        own = sorted((r for r in rows if r[0] == team), key=lambda r: (-r[1], r[2]))
        want |= {r[2]: n for n, r in enumerate(own, 1)}
    assert {r["id"]: r["number"] for r in got.collect()} == want
    everything = number_rows(df.select("id"), ["id"])
    assert all(r["number"] == r["id"] + 1 for r in everything.collect())


def test_no_rows(spark):
    assert number_rows(spark.createDataFrame([], "id int"), ["id"]).collect() == []
