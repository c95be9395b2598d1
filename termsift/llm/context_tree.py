"""Score texts with a byte-level language model mixed by context-tree weighting.

A text is coded as its words, each followed by a space, and an empty word as its end.
Each byte is coded as eight binary decisions in the context of up to ``DEPTH`` bytes
before it. For every context of every depth and every decision, the training texts
give a Krichevsky-Trofimov estimate. The weight of each depth follows from how well its
estimates alone would have coded the training texts, compared with those of the longer
contexts below; so all depths are mixed, and nothing is tuned.

The model is a distributed table that grows with the corpus. Contexts that share their
last two bytes form a subtree, and subtrees are weighted side by side; only the 65,535
nodes above them pass through the driver. Texts meet the model in two steps: the most
frequent entries, a fixed number, are at hand in every task, and the rest is looked up
with a join, which then has no frequent keys. Word counts are looked up the same way.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termsift.llm.tables import stored

DEPTH = 5
HOT_GRAMS = 1_000_000
HOT_WORDS = 200_000
# Entries that a task counts before it passes them on.
KEPT_WORDS = 500_000
KEPT_GRAMS = 2_000_000
BUCKET_GRAMS = 250_000
# Bytes of text whose contexts a task holds at once.
SLICE_BYTES = 1_000_000
HALF = math.log(0.5)


# Words, and bytes in context ----------------------------------------------------


def _words(text: str | None) -> list[bytes]:
    """The words of a text in lower-case ASCII; the empty word is the end."""
    return [*(text or "").encode().lower().split(), b""]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word is learned from."""
    counts: Counter[bytes] = Counter()

    def flush() -> pa.RecordBatch:
        columns = [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())]
        counts.clear()
        return pa.RecordBatch.from_arrays(columns, ["word", "n"])

    for batch in batches:
        for text in batch.column(0):
            counts.update(_words(text.as_py()))
            if len(counts) > KEPT_WORDS:
                yield flush()
    yield flush()


def _grams(texts: list[bytes], depth: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each byte of texts of joined words with the bytes before it, and the number of its text, in slices.

    The byte is the lowest of a number, the byte before it the next, and so on. A
    space stands before the text, and zeros before that.
    """
    lead = bytes(7) + b" "
    flat = b"".join([part for text in texts for part in (lead, text, b" ")])
    # Eight bytes from every place on; only those that end in a text are looked at.
    windows = np.ndarray(max(len(flat) - 7, 0), ">u8", flat, strides=(1,))
    starts = np.cumsum([0, *[len(t) + 9 for t in texts]])
    for start in range(0, len(windows), SLICE_BYTES):
        place = np.arange(start, min(start + SLICE_BYTES, len(windows)))
        text = np.searchsorted(starts, place[[0, -1]], side="right") - 1
        inner = starts[text[0] : text[1] + 2].clip(start, place[-1] + 1)
        owner = np.repeat(np.arange(text[0], text[1] + 1, dtype=np.int32), np.diff(inner))
        whole = place - starts[owner]
        coded = (whole > 0) & (whole < np.diff(starts)[owner] - 7)
        yield (windows[place[0] : place[-1] + 1][coded] & ((1 << (8 * depth + 8)) - 1)).astype(np.int64), owner[coded]


def _joined(text: str | None) -> bytes:
    """A text as it is coded: its words, each with a space after it; a last space is added later."""
    return b" ".join(_words(text))


def _count_grams(batches: Iterator[pa.RecordBatch], depth: int) -> Iterator[pa.RecordBatch]:
    """How often each byte in context is learned from; those that are only to be scored count 0."""
    counts = pa.table({"gram": pa.array([], pa.int64()), "n": pa.array([], pa.int64())})
    for batch in batches:
        learned = batch.column(1)
        for rows, times in ((batch.filter(learned), 1), (batch.filter(pc.invert(learned)), 0)):
            for gram, _ in _grams([_joined(t.as_py()) for t in rows.column(0)], depth):
                seen = pa.array(gram).value_counts()
                more = pa.table([seen.field("values"), pc.multiply(seen.field("counts"), times)], ["gram", "n"])
                counts = pa.concat_tables([counts, more])
                if len(counts) > KEPT_GRAMS:
                    counts = counts.group_by("gram").aggregate([("n", "sum")]).rename_columns(["gram", "n"])
                    if len(counts) > KEPT_GRAMS / 2:
                        yield from counts.to_batches()
                        counts = counts.slice(0, 0)
    yield from counts.to_batches()


# The weighted tree ------------------------------------------------------------


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, eight steps up from x where it is exact to the last digits."""
    y = x + 8
    series = (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5)
    return series - sum(np.log(x + i) for i in range(8))


class Nodes:
    """Binary decisions in the contexts of one depth.

    A node's code is its context, then a 1 and the bits already decided. ``ones`` and
    ``all`` are the training decisions, ``below`` the log probability that the longer
    contexts give them (none at full depth).
    """

    def __init__(self, code: np.ndarray, ones: np.ndarray, all: np.ndarray, below: np.ndarray | None):
        own = _log_gamma(ones + 0.5) + _log_gamma(all - ones + 0.5) - _log_gamma(all + 1.0) - math.log(math.pi)
        self.code, self.ones, self.all = code, ones, all
        self.mixed = own if below is None else np.logaddexp(HALF + own, HALF + below)
        self.weight = np.ones(len(code)) if below is None else np.exp(HALF + own - self.mixed)

    def shorter(self, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """The different codes with contexts of ``depth`` bytes, and which of them each node belongs to."""
        context = (self.code >> 8) & ((1 << (8 * depth)) - 1)
        return np.unique(context << 8 | self.code & 255, return_inverse=True)

    def sums(self, of: np.ndarray, count: int) -> list[np.ndarray]:
        return [np.bincount(of, v, count) for v in (self.ones, self.all, self.mixed)]

    def predict(self, above: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Probability of a one from the depths so far, and the weight left for those below."""
        sure, left = above
        return sure + left * self.weight * (self.ones + 0.5) / (self.all + 1), left * (1 - self.weight)


def _subtrees(grams: np.ndarray, counts: np.ndarray, depth: int) -> tuple[list[Nodes], list[np.ndarray], np.ndarray, np.ndarray]:
    """Nodes from full depth up to depth 2, each one's node above, and every gram's eight nodes and bits."""
    byte, step = grams & 255, np.arange(8)[:, None]
    codes = (grams >> 8 << 8) | (1 << step) | (byte >> (8 - step))
    bits = (byte >> (7 - step)) & 1
    code, path = np.unique(codes, return_inverse=True)
    path = path.reshape(codes.shape)
    weights = np.broadcast_to(counts, codes.shape)
    ones, all = (np.bincount(path.ravel(), w.ravel(), len(code)) for w in (bits * weights, weights))
    levels, ups = [Nodes(code, ones, all, None)], []
    for shorter in range(depth - 1, 1, -1):
        code, up = levels[-1].shorter(shorter)
        levels.append(Nodes(code, *levels[-1].sums(up, len(code))))
        ups.append(up)
    return levels, ups, path, bits


def _weigh_subtrees(grams: pa.Table, depth: int) -> pa.Table:
    """What subtrees add to the nodes of one-byte contexts above them."""
    levels, *_ = _subtrees(grams["gram"].to_numpy(), grams["n"].to_numpy(), depth)
    code, up = levels[-1].shorter(1)
    return pa.table([code, *levels[-1].sums(up, len(code))], ["code", "ones", "all", "below"])


def _crown(sums: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of one-byte contexts with the prediction down to them, from the sums of their subtrees."""
    first = Nodes(*[sums[c].to_numpy() for c in ("code", "ones", "all", "below")])
    code, up = first.shorter(0)
    root = Nodes(code, *first.sums(up, len(code)))
    sure, left = root.predict((np.zeros(len(code)), np.ones(len(code))))
    return first.code, *first.predict((sure[up], left[up]))


def _price_grams(grams: pa.Table, depth: int, crown: tuple[np.ndarray, np.ndarray, np.ndarray]) -> pa.Table:
    """``gram, n, price``: the log10 probability of each gram's byte in its context."""
    levels, ups, path, bits = _subtrees(grams["gram"].to_numpy(), grams["n"].to_numpy(), depth)
    code, up = levels[-1].shorter(1)
    at = np.searchsorted(crown[0], code)[up]
    state = levels[-1].predict((crown[1][at], crown[2][at]))
    for nodes, up in zip(levels[-2::-1], ups[::-1]):
        state = nodes.predict((state[0][up], state[1][up]))
    one = state[0][path]
    price = np.log10(np.where(bits == 1, one, 1 - one)).sum(axis=0)
    return pa.table([grams["gram"], grams["n"], pa.array(price)], ["gram", "n", "price"])


def price_grams(texts: DataFrame, depth: int = DEPTH) -> DataFrame:
    """``gram, n, price`` for every byte in context that occurs in ``text, learned``."""
    counted = texts.mapInArrow(lambda batches: _count_grams(batches, depth), "gram long, n long")
    grams = stored(counted.groupBy("gram").agg(F.sum("n").alias("n")), "grams")
    buckets = max(1, math.ceil(grams.count() / BUCKET_GRAMS))
    subtree = F.shiftright("gram", 8).bitwiseAND(0xFFFF)
    dealt = grams.groupBy(F.pmod(F.xxhash64(subtree), F.lit(buckets)).alias("bucket"))
    sums = dealt.applyInArrow(lambda g: _weigh_subtrees(g, depth), "code long, ones double, all double, below double")
    # At most 255 decisions after each of 256 bytes.
    crown = _crown(sums.groupBy("code").agg(*[F.sum(c).alias(c) for c in ("ones", "all", "below")]).orderBy("code").toArrow())
    return stored(dealt.applyInArrow(lambda g: _price_grams(g, depth, crown), "gram long, n long, price double"), "grams")


# Scoring texts ------------------------------------------------------------------


def _completed(rows: DataFrame, missing: str, table: DataFrame, key: str, values: list[str]) -> DataFrame:
    """Add to each row's ``values`` those of its ``missing`` entries (``key, times``) of the table."""
    entries = rows.select("row", F.explode(missing).alias("m")).select("row", F.col(f"m.{key}").alias(key), "m.times")
    sums = entries.join(table, key).groupBy("row").agg(*[F.sum(F.col(v) * F.col("times")).alias(f"more_{v}") for v in values])
    joined = rows.drop(missing).join(sums, "row", "left")
    return joined.withColumns({v: F.col(v) + F.coalesce(f"more_{v}", F.lit(0)) for v in values}).drop(*[f"more_{v}" for v in values])


def _lists(owner: np.ndarray, count: int, key: str, keys: pa.Array, times: pa.Array) -> pa.ListArray:
    """The entries of each of ``count`` rows, given with their owners in ascending order."""
    ends = np.searchsorted(owner, np.arange(count + 1))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays([keys, times], [key, "times"]))


SCORED = (
    "n_tokens long, size long, n_known long, base_score double, score double, "
    "rare_words array<struct<word:binary,times:long>>, rare_grams array<struct<gram:long,times:long>>"
)


def _add_up(batches: Iterator[pa.RecordBatch], words: pa.Table, grams: pa.Table, depth: int) -> Iterator[pa.RecordBatch]:
    """Scores of texts from the frequent words and grams, and what else they hold."""
    base_of = dict(zip(words["word"].to_pylist(), words["base"].to_pylist()))
    place_of, prices = pd.Index(grams["gram"].to_numpy()), grams["price"].to_numpy()
    for batch in batches:
        texts, tokens, known, base = [], [], [], []
        owner, rare, times = [], [], []
        for i, value in enumerate(batch.column(1)):
            words = _words(value.as_py())
            texts.append(b" ".join(words))
            tokens.append(len(words))
            found, total = 0, 0.0
            for word, n in Counter(words).items():
                if (value := base_of.get(word)) is None:
                    owner.append(i)
                    rare.append(word)
                    times.append(n)
                else:
                    found += n
                    total += value * n
            known.append(found)
            base.append(total)
        score, places, unpriced = np.zeros(len(texts)), [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for gram, text in _grams(texts, depth):
            at = place_of.get_indexer(gram)
            hot = at >= 0
            score += np.bincount(text[hot], prices[at[hot]], len(texts))
            places.append(text[~hot])
            unpriced.append(gram[~hot])
        grams_left = np.concatenate(unpriced)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0), *[pa.array(c, pa.int64()) for c in (tokens, [len(t) + 1 for t in texts], known)], pa.array(base, pa.float64()), pa.array(score),
                _lists(np.array(owner, np.int64), len(texts), "word", pa.array(rare, pa.binary()), pa.array(times, pa.int64())),
                _lists(np.concatenate(places), len(texts), "gram", pa.array(grams_left), pa.array(np.ones(len(grams_left), np.int64))),
            ],
            ["own", "n_tokens", "size", "n_known", "base_score", "score", "rare_words", "rare_grams"],
        )


def score(df: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text", depth: int = DEPTH) -> DataFrame:
    """Score every whole text with a model of those where ``learn`` is true.

    Returns the id, ``learned``, ``n_tokens`` (words and the end), ``n_known`` (tokens
    that were learned from), ``train_tokens``, ``base_score`` (log10 probability with
    add-one counts of whole words), ``score`` (log10 probability under the model) and
    ``bits_per_byte``, the model's code length over the bytes it codes.

    Words are runs without ASCII white space, and A to Z count as lower case. A null
    text is empty, so it has only an end; a null ``learn`` is false. With nothing to
    learn from all decisions are even. Repeated rows count as often as they come. An
    empty table gives an empty result. Other columns are left out.
    """
    texts = df.select(F.col(text_col).alias("text"), F.coalesce(learn, F.lit(False)).alias("learned"))
    counted = texts.where("learned").select("text").mapInArrow(_count_words, "word binary, n long")
    words = stored(counted.groupBy("word").agg(F.sum("n").alias("n")), "words")
    total, different = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    words = words.select("word", "n", F.log10((F.col("n") + 1) / F.lit(float(total + different + 1))).alias("base"))
    grams = price_grams(texts, depth)
    known = words.orderBy(F.desc("n"), "word").limit(HOT_WORDS).select("word", "base").toArrow()
    priced = grams.orderBy(F.desc("n"), "gram").limit(HOT_GRAMS).select("gram", "price").toArrow()

    rows = df.select(F.struct(F.col(id_col).alias("id"), F.coalesce(learn, F.lit(False)).alias("learned")).alias("own"), F.col(text_col).alias("text"))
    kind = rows.schema["own"].dataType.simpleString()
    scored = rows.mapInArrow(lambda batches: _add_up(batches, known, priced, depth), f"own {kind}, {SCORED}")
    # Rows may share an id, so they are told apart by a number that is stored with them.
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()), "scores")
    unknown = math.log10(1 / (total + different + 1))
    rare = F.aggregate("rare_words", F.lit(0).cast("long"), lambda a, w: a + w["times"])
    scored = scored.withColumn("base_score", F.col("base_score") + rare * unknown)
    more = words.select("word", F.lit(1).alias("n_known"), (F.col("base") - unknown).alias("base_score"))
    whole = _completed(scored, "rare_words", more, "word", ["n_known", "base_score"])
    whole = _completed(whole, "rare_grams", grams.select("gram", F.col("price").alias("score")), "gram", ["score"])
    return whole.select(
        F.col("own.id").alias(id_col), "own.learned", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
        "base_score", "score", (-F.col("score") * math.log2(10) / F.col("size")).alias("bits_per_byte"),
    )
