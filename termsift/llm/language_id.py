"""Identify the language of texts with a string kernel.

Two texts are compared by the character n-grams of one to three bytes that occur
in both (a blended-spectrum presence kernel, normalised for length). A bounded
sample of labelled texts trains one ridge regression per language in the space
that a set of landmark texts spans (the Nyström method). Prediction is then two
matrix products per batch of texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Bins for n-grams; those of one byte have bins of their own.
BINS = 8192
LONGEST_GRAM = 3
UNDETERMINED = "und"
BATCH = 512


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    landmarks: np.ndarray  # packed presence bits, one row per landmark text
    weights: np.ndarray  # landmarks and a constant, by language


def presence(text: str) -> np.ndarray:
    """Which n-gram bins occur in the whole text, letter case aside."""
    raw = np.frombuffer(text.lower().encode("utf-8", "surrogatepass"), np.uint8)
    found = np.zeros(BINS, bool)
    found[raw] = True
    gram = raw.astype(np.uint32)
    for n in range(1, LONGEST_GRAM):
        gram = (gram[:-1] << np.uint32(8)) | raw[n:]
        found[256 + ((gram * np.uint32(2654435761)) >> np.uint32(8)) % np.uint32(BINS - 256)] = True
    return found


def _has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def _kernel(texts: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    texts, landmarks = texts.astype(np.float32), landmarks.astype(np.float32)
    norms = np.sqrt(np.outer(texts.sum(axis=1), landmarks.sum(axis=1)))
    return (texts @ landmarks.T) / np.maximum(norms, 1)


def fit(grams: np.ndarray, labels: list[str], landmarks: int = 160, ridge: float = 1e-2) -> LanguageModel:
    """Train from presence rows and their languages."""
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((0, BINS // 8), np.uint8), np.zeros((1, 0), np.float32))
    # Landmarks are taken from the languages in turn.
    turn, seen = [], dict.fromkeys(languages, 0)
    for label in labels:
        turn.append(seen[label])
        seen[label] += 1
    chosen = np.argsort(turn, kind="stable")[:landmarks]
    base = grams[chosen]
    values, vectors = np.linalg.eigh(_kernel(base, base).astype(np.float64))
    keep = values > 1e-6
    to_space = vectors[:, keep] / np.sqrt(values[keep])
    space = np.column_stack([_kernel(grams, base) @ to_space, np.ones(len(grams))])
    target = np.where(np.array(labels)[:, None] == np.array(languages), 1.0, -1.0)
    solved = np.linalg.solve(space.T @ space + ridge * np.eye(space.shape[1]), space.T @ target)
    weights = np.vstack([to_space @ solved[:-1], solved[-1:]])
    return LanguageModel(languages, np.packbits(base, axis=1), weights.astype(np.float32))


def train(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", per_language: int = 300
) -> LanguageModel:
    """Fit a model on at most ``per_language`` labelled texts of each language.

    The sample is drawn by a hash of the id, so it is the same on every run. Rows
    with a null label, or a text that is null or has no letter, are not learned
    from. The driver receives a kilobyte per sampled text.
    """
    rows = df.select(
        F.col(id_col).alias("id"), F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text")
    ).where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    sample = rows.select("id", "lang").withColumn("n", F.row_number().over(order)).where(F.col("n") <= per_language)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [np.packbits(presence(t.as_py())).tobytes() for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(bits, pa.binary())], ["id", "lang", "bits"])

    # At most per_language rows a language.
    chosen = rows.join(F.broadcast(sample.select("id", "lang")), ["id", "lang"], "left_semi").select("id", "lang", "text")
    id_type = rows.schema["id"].dataType.simpleString()
    found = sorted((r["lang"], str(r["id"]), bytes(r["bits"])) for r in chosen.mapInArrow(run, f"id {id_type}, lang string, bits binary").collect())
    bits = np.frombuffer(b"".join(b for _, _, b in found), np.uint8).reshape(-1, BINS // 8)
    return fit(np.unpackbits(bits, axis=1).astype(bool), [lang for lang, _, _ in found])


def classify(texts: list[str | None], model: LanguageModel) -> tuple[list[str], np.ndarray]:
    """The language and a score from 0 to 1 of each text."""
    names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
    known = [i for i, t in enumerate(texts) if _has_letter(t)] if model.languages else []
    landmarks = np.unpackbits(model.landmarks, axis=1)
    for start in range(0, len(known), BATCH):
        rows = known[start : start + BATCH]
        near = _kernel(np.stack([presence(texts[i]) for i in rows]), landmarks)
        margins = near @ model.weights[:-1] + model.weights[-1]
        best = margins.argmax(axis=1)
        scores[rows] = np.clip((margins[np.arange(len(rows)), best] + 1) / 2, 0, 1)
        for i, b in zip(rows, best.tolist()):
            names[i] = model.languages[b]
    return names, scores


def predict(df: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score`` for every row, from its whole text alone.

    A text that is null or has no letter is ``und`` with score 0, and so is every
    text if the model has learned no language. Repeated rows are kept; other
    columns are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = classify(batch.column(1).to_pylist(), model)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    rows = df.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, lang_pred string, score double")
