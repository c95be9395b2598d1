import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from termsift.llm import context_tree
from tests.llm.rows import documents, nothing


def tokens(text):
    return [*(text or "").encode().lower().split(), b""]


def kt(zeros, ones):
    """Log probability of that many decisions, one after the other."""
    seen, total = [0, 0], 0.0
    for bit in [0] * zeros + [1] * ones:
        total += math.log((seen[bit] + 0.5) / (sum(seen) + 1))
        seen[bit] += 1
    return total


class Tree:
    """Context-tree weighting as it is defined, node by node."""

    def __init__(self, texts, depth):
        self.depth, self.seen, self.kids = depth, defaultdict(lambda: [0, 0]), defaultdict(set)
        for text in texts:
            for context, decided, bit in self.decisions(text):
                for d in range(depth + 1):
                    self.seen[context[:d], decided][bit] += 1
                    if d:
                        self.kids[context[: d - 1], decided].add(context[:d])

    def decisions(self, text):
        """Each binary decision with the bytes before it, the nearest first."""
        coded = bytes(self.depth) + b" " + b"".join(w + b" " for w in tokens(text))
        for i in range(self.depth + 1, len(coded)):
            context = coded[i - self.depth : i][::-1]
            for k in range(8):
                yield context, (1 << k) | coded[i] >> (8 - k), coded[i] >> (7 - k) & 1

    def mixed(self, context, decided):
        own = kt(*self.seen[context, decided])
        if len(context) == self.depth:
            return own
        below = sum(self.mixed(kid, decided) for kid in self.kids[context, decided])
        return math.log(0.5 * math.exp(own) + 0.5 * math.exp(below))

    def predict(self, context, decided, bit, d=0):
        at = context[:d], decided
        seen = self.seen[at]
        own = (seen[bit] + 0.5) / (sum(seen) + 1)
        if d == self.depth:
            return own
        weight = 0.5 * math.exp(kt(*seen) - self.mixed(*at))
        return weight * own + (1 - weight) * self.predict(context, decided, bit, d + 1)

    def price(self, text):
        return sum(math.log10(self.predict(*decision)) for decision in self.decisions(text))


@pytest.mark.parametrize("hot", [5, 1000])
def test_scores_equal_the_definition(spark, monkeypatch, hot):
    for bound in ("HOT_GRAMS", "HOT_WORDS", "KEPT_WORDS", "KEPT_GRAMS", "BUCKET_GRAMS", "SLICE_BYTES"):
        monkeypatch.setattr(context_tree, bound, hot)
    texts = ["an ant and a nan", "AN aunt\tand  a tan", None, "", "tauten ünder a", "an ant and a nan", "nt zz"]
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, word string, row int")
    got = context_tree.score(df.repartition(3), F.col("doc_id") < 4, depth=3).collect()
    counts = Counter(w for t in texts[:4] for w in tokens(t))
    tree, n = Tree(texts[:4], 3), sum(counts.values())
    assert sorted(r["doc_id"] for r in got) == list(range(7))
    for r in got:
        own = tokens(texts[r["doc_id"]])
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(w in counts for w in own), n)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (n + len(counts) + 1)) for w in own))
        assert r["score"] == pytest.approx(tree.price(texts[r["doc_id"]]))
        assert r["bits_per_byte"] == pytest.approx(-r["score"] * math.log2(10) / sum(len(w) + 1 for w in own))


def test_held_out_texts_like_those_learned_take_fewer_bits(spark):
    rnd = random.Random(8)
    parts = {True: ["an", "ber", "to", "li", "ka"], False: ["qu", "xo", "zef", "yj", "wv"]}
    texts = [" ".join("".join(rnd.choices(parts[i % 10 > 0], k=3)) for _ in range(80)) for i in range(60)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = context_tree.score(df, (F.col("doc_id") % 3 > 0) & (F.col("doc_id") % 10 > 0)).where("not learned").collect()
    alike, foreign = ([r["bits_per_byte"] for r in got if (r["doc_id"] % 10 > 0) == like] for like in (True, False))
    assert len(alike) == 18 and len(foreign) == 6
    assert max(alike) < 1.5 and min(foreign) > 6


def test_odd_texts_and_no_rows(spark):
    df = documents(spark)
    got = context_tree.score(df, F.col("doc_id") > 5).collect()
    assert sorted(r["doc_id"] for r in got) == sorted(r["doc_id"] for r in df.collect())
    assert all(math.isfinite(r["score"]) and r["score"] < 0 for r in got)
    assert all(math.isfinite(r["score"]) for r in context_tree.score(df, F.lit(None).cast("boolean")).collect())
    assert context_tree.score(nothing(spark), F.lit(True)).collect() == []
