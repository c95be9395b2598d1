"""Looking back, bursts, samples, phrases and similar texts on small invented reviews."""

import glob
import json
import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from termsift.operators.timelines import DAY, bursts, latest_before
from termsift.plans import activity

START = datetime(2021, 3, 1)


def test_latest_before_equals_a_search_of_all_rows(spark):
    rnd = random.Random(6)
    rows = []
    for i in range(400):
        written = START + timedelta(hours=rnd.choice([0, 1, 24, 30]) * rnd.randint(0, 40))
        # Some arrive at once, so a row may be the last arrival itself, and many at the same time.
        rows.append((rnd.choice("aaaab"), i, written, written + timedelta(hours=rnd.choice([0, 0, 24, 100])), rnd.choice([None, 1, 5])))
    df = spark.createDataFrame(rows, "product string, id long, written timestamp, arrived timestamp, rating int")
    want = {}
    for product, own, written, _, _ in rows:
        known = [r for r in rows if r[0] == product and r[1] != own and r[3] <= written]
        best = min(known, key=lambda r: (-r[3].timestamp(), r[1]), default=(None,) * 5)
        want[own] = (best[1], best[4])
    got = latest_before(df.repartition(5), "product", "id", "written", "arrived", "rating").collect()
    assert {r["id"]: (r["latest_id"], r["latest_rating"]) for r in got} == want and len(got) == len(want)


def test_a_gap_of_exactly_the_limit_goes_on(spark):
    days = {"a": [0, 14, 28, 28], "b": [0, 14.00001, 30], "c": [5]}
    rows = [(k, START + timedelta(days=d)) for k, own in days.items() for d in own]
    runs = bursts(spark.createDataFrame(rows, "key string, time timestamp"), "key", "time", 14 * DAY)
    got = {(r["key"], r["burst_from"], r["burst_to"], r["events"]) for r in runs.collect()}

    def at(day):
        return START + timedelta(days=day)

    assert got == {("a", at(0), at(28), 4), ("b", at(0), at(0), 1), ("b", at(14.00001), at(14.00001), 1), ("b", at(30), at(30), 1), ("c", at(5), at(5), 1)}


def reviews(spark, folder, n=300):
    rows = [(i, "A" if i % 10 else "B", f"text {i}\n\"quoted\"", [i % 7 * (i % 3), 9] if i % 4 else None) for i in range(n)]
    df = spark.createDataFrame(rows + rows[:50], "review_id long, category string, review_text string, helpful array<int>")
    df.repartition(6).write.parquet(f"{folder}/reviews.parquet")
    return {r[0]: (r[1], 1 + (r[3][0] if r[3] else 0)) for r in rows}


def test_sample_is_stable_unbiased_and_written(spark, out_dir):
    known = reviews(spark, out_dir)
    total = Counter()
    for label, weight in known.values():
        total[label] += weight
    estimates = defaultdict(float)
    for seed in range(12):
        got = activity.development_sample(spark, out_dir, size=40, seed=seed, output_dir=f"{out_dir}/{seed}").collect()
        assert Counter(r["category"] for r in got) == {"A": 40, "B": 30}
        assert all(known[r["review_id"]] == (r["category"], r["weight"]) and r["estimate"] >= r["weight"] for r in got)
        assert all(r["estimate"] == r["weight"] for r in got if r["category"] == "B")
        for r in got:
            estimates[r["category"]] += r["estimate"] / 12
    assert abs(estimates["A"] / total["A"] - 1) < 0.1 and round(estimates["B"], 6) == total["B"]
    again = activity.development_sample(spark, out_dir, size=40, seed=11).collect()
    assert sorted(again) == sorted(got)
    (file,) = glob.glob(f"{out_dir}/11/termsift/development_sample/*/reviews.json/*.txt")
    lines = [json.loads(line) for line in open(file, encoding="utf-8")]
    assert sorted(x["reviewText"] for x in lines) == sorted(f"text {r['review_id']}\n\"quoted\"" for r in got)
