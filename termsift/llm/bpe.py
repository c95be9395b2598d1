"""Encode and decode texts with a word-level BPE vocabulary.

Encoding speculates and verifies. Each new word is first cut greedily into the
longest vocabulary entries. Such a cut is what merging would give exactly when
every two neighbours, merged by themselves, stay apart as they are; so the
neighbours of all new words are tested together, as arrays, against a store of
tested pairs. Only words with a failing pair go through the merges one by one.
Results are kept per word, and texts are assembled from words by array gathers.
"""

from __future__ import annotations

import hashlib
import heapq
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import normalizers

from termsift.llm.tokenizer_files import byte_of_symbol, read_tokenizer, with_ranges

WORD_END = "</w>"
# The word pattern of the vocabulary, and its equal for plain Latin-1 text without the
# few signs that the standard module classes otherwise.
WORDS = "'s|'t|'re|'ve|'m|'ll|'d|[<L>]+|[<N>]|[^<S><L><N>]+"
LATIN_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\s\w]|_)+")
NOT_PLAIN = re.compile("[\x1c-\x1f\xb2\xb3\xb9\xbc-\xbeĀ-\U0010ffff]")

# Entries that a worker keeps before it starts afresh; they save time only.
KEPT_WORDS = 400_000
KEPT_PAIRS = 1_000_000
# Symbols from which a word is merged with a heap.
LONG_WORD = 100
# Characters of text that are encoded together.
SLICE_CHARS = 4_000_000


@lru_cache(maxsize=1)
def _any_text() -> tuple[re.Pattern, normalizers.Normalizer]:
    """The word pattern and the normaliser for texts in any script, both as the library has them."""
    return re.compile(with_ranges(WORDS, r"\U%08x")), normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])


class WordBpe:
    """One vocabulary with its stores of known words and tested pairs."""

    def __init__(self, path: str):
        data = read_tokenizer(path)
        model, byte = data["model"], byte_of_symbol()
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        vocab = {t: i for t, i in model["vocab"].items() if t not in self.special}
        self.names = [""] * (max([*vocab.values(), *self.special.values()]) + 1)
        for token, i in [*vocab.items(), *self.special.items()]:
            self.names[i] = token
        self.numerals = [str(i) for i in range(len(self.names))]
        # By whether the entry ends a word: its bytes to its id.
        self.inner: dict[bytes, int] = {}
        self.last: dict[bytes, int] = {}
        self.parts: dict[int, list[int]] = {}
        for token, i in vocab.items():
            ends = token.endswith(WORD_END) and token != WORD_END
            symbols = token.removesuffix(WORD_END) if ends else token
            (self.last if ends else self.inner)[bytes(map(byte.__getitem__, symbols))] = i
            self.parts[i] = [vocab[s] for s in symbols[:-1]] + [vocab[symbols[-1] + WORD_END * ends]]
        self.longest = max(map(len, [*self.inner, *self.last]))
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.merges = {(vocab[a], vocab[b]): rank for rank, (a, b) in enumerate(merges)}
        self.merged = [vocab[a + b] for a, b in merges]
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self._forget_words()
        self.pairs: dict[int, bool] = {}

    def _forget_words(self) -> None:
        self.known: dict[str, int] = {}
        self.ids: list[int] = []
        self.ends: list[int] = [0]
        for token, i in self.special.items():
            self._keep(token, [i])

    def _keep(self, word: str, ids: list[int]) -> None:
        self.known[word] = len(self.known)
        self.ids += ids
        self.ends.append(len(self.ids))

    def words(self, text: str) -> list[str]:
        """The words of a text after normalisation; special tokens are words of their own."""
        parts = self.split_special.split(text) if self.split_special and "<|" in text else [text]
        found = []
        for part in parts:
            if part in self.special:
                found.append(part)
            elif NOT_PLAIN.search(part):
                words, normaliser = _any_text()
                found += words.findall(normaliser.normalize_str(part))
            else:
                found += LATIN_WORDS.findall(part.lower())
        return found

    def propose(self, word: bytes) -> list[int]:
        """The longest entries from left to right."""
        found, at, size = [], 0, len(word)
        while True:
            if size - at <= self.longest and (token := self.last.get(word[at:])) is not None:
                found.append(token)
                return found
            end = min(size - 1, at + self.longest)
            while (token := self.inner.get(word[at:end])) is None:
                end -= 1
            found.append(token)
            at = end

    def merge(self, ids: list[int]) -> list[int]:
        """The exact merges: always the pair of lowest rank, the leftmost of equals."""
        if len(ids) > LONG_WORD:
            return self._merge_long(ids)
        rank_of, never = self.merges.get, len(self.merged)
        ranks = [rank_of(pair, never) for pair in zip(ids, ids[1:])]
        while ranks and (best := min(ranks)) < never:
            at = ranks.index(best)
            ids[at] = self.merged[best]
            del ids[at + 1], ranks[at]
            if at:
                ranks[at - 1] = rank_of((ids[at - 1], ids[at]), never)
            if at < len(ranks):
                ranks[at] = rank_of((ids[at], ids[at + 1]), never)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same with a heap and links, for words of any length."""
        size = len(ids)
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        heap = [(self.merges[pair], i) for i, pair in enumerate(zip(ids, ids[1:])) if pair in self.merges]
        heapq.heapify(heap)
        while heap:
            rank, at = heapq.heappop(heap)
            right = after[at]
            if ids[at] < 0 or right >= size or self.merges.get((ids[at], ids[right])) != rank:
                continue
            ids[at], ids[right] = self.merged[rank], -1
            after[at] = after[right]
            if after[at] < size:
                before[after[at]] = at
            for left in (before[at], at):
                if left >= 0 and after[left] < size and (pair := (ids[left], ids[after[left]])) in self.merges:
                    heapq.heappush(heap, (self.merges[pair], left))
        return [i for i in ids if i >= 0]

    def _apart(self, pair: int) -> bool:
        a, b = divmod(pair, len(self.names))
        return self.merge(self.parts[a] + self.parts[b]) == [a, b]

    def learn(self, words: list[str]) -> None:
        """Encode words that are not in the store."""
        if not words:
            return
        proposals = [self.propose(w.encode("utf-8", "surrogatepass")) for w in words]
        sizes = np.fromiter(map(len, proposals), np.int64, len(words))
        flat = np.fromiter((t for p in proposals for t in p), np.int64, int(sizes.sum()))
        ends = np.cumsum(sizes)
        inside = np.ones(len(flat), bool)
        inside[ends - 1] = False
        left = np.flatnonzero(inside)
        distinct, which = np.unique(flat[left] * len(self.names) + flat[left + 1], return_inverse=True)
        if len(self.pairs) > KEPT_PAIRS:
            self.pairs.clear()
        for pair in distinct.tolist():
            if pair not in self.pairs:
                self.pairs[pair] = self._apart(pair)
        good = np.fromiter(map(self.pairs.__getitem__, distinct.tolist()), bool, len(distinct))
        failing = np.zeros(len(words), bool)
        failing[np.searchsorted(ends, left[~good[which]], side="right")] = True
        for word, ids, fails in zip(words, proposals, failing.tolist()):
            self._keep(word, self.merge([s for t in ids for s in self.parts[t]]) if fails else ids)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and where those of each text end."""
        if len(self.known) > KEPT_WORDS:
            self._forget_words()
        split = [self.words(t) for t in texts]
        self.learn([w for w in dict.fromkeys(w for words in split for w in words) if w not in self.known])
        counts = np.fromiter(map(len, split), np.int64, len(split))
        word = np.fromiter((i for words in split for i in map(self.known.__getitem__, words)), np.int64, int(counts.sum()))
        ids, ends = np.array(self.ids, np.int32), np.array(self.ends, np.int64)
        starts, sizes = ends[word], ends[word + 1] - ends[word]
        after = np.cumsum(sizes)
        total = int(after[-1]) if len(after) else 0
        flat = ids[np.repeat(starts - after + sizes, sizes) + np.arange(total)]
        return flat, np.concatenate([[0], after])[np.cumsum(counts)]

    def decode(self, ids: list[int]) -> str:
        """The entries with a space between them, as a vocabulary without a decoder gives them."""
        return " ".join(map(self.names.__getitem__, ids))


@lru_cache(maxsize=2)
def word_bpe(path: str) -> WordBpe:
    return WordBpe(path)


def _slices(texts: list[str]) -> Iterator[tuple[int, int]]:
    start, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= SLICE_CHARS:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def _encoded(batch: pa.RecordBatch, path: str) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    keys = batch.column(0).to_pylist()
    texts = [t or "" for t in batch.column(1).to_pylist()]
    for a, b in _slices(texts):
        yield keys[a:b], *word_bpe(path).encode(texts[a:b])


def _rows(df: DataFrame, id_col: str, value_col: str, kind: str) -> DataFrame:
    return df.select(F.col(id_col).cast("long").alias("doc_id"), F.col(value_col).cast(kind).alias("value"))


def encode(df: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, ids``: the ids of every whole text, without added special tokens.

    Special tokens written out in a text get their own ids. A null text is
    encoded as an empty one, to no ids. Rows stay as they are, repeated ones and
    those with a null id included; other columns are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, flat, ends in _encoded(batch, tokenizer):
                ids = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(flat))
                yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), ids], ["doc_id", "ids"])

    return _rows(df, id_col, text_col, "string").mapInArrow(run, "doc_id long, ids array<int>")


def decode(df: DataFrame, tokenizer: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """``doc_id, text`` from lists of ids; special tokens are kept, a null list gives ''."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = word_bpe(tokenizer)
        for batch in batches:
            texts = [bpe.decode(ids.as_py() or []) for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    return _rows(df, id_col, ids_col, "array<int>").mapInArrow(run, "doc_id long, text string")


def round_trip_digests(df: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text, decode the ids again and return digests of both.

    ``doc_id, n_tokens, ids_sha256`` (of the decimal ids with a space between
    them) and ``decoded_sha256``. Both steps run in one task, so the ids, many
    times the size of the digests, are never moved. Nulls as in :func:`encode`.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = word_bpe(tokenizer)
        for batch in batches:
            for keys, flat, ends in _encoded(batch, tokenizer):
                sizes, of_ids, of_text, start = [], [], [], 0
                for end in ends.tolist():
                    ids = flat[start:end].tolist()
                    sizes.append(end - start)
                    of_ids.append(hashlib.sha256(" ".join(map(bpe.numerals.__getitem__, ids)).encode()).hexdigest())
                    of_text.append(hashlib.sha256(bpe.decode(ids).encode()).hexdigest())
                    start = end
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, pa.int64()), pa.array(sizes, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_text, pa.string())],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
                )

    return _rows(df, id_col, text_col, "string").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
