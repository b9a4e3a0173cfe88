"""Quality scores by nearest-neighbour voting in a latent semantic space.

A text becomes a vector of term frequencies, where a term is the written form
of a word (letter case, digits, attached signs) and three more terms count
words that repeat their neighbour, lines that repeat an earlier line, and
single-character words. Inverse document frequencies and a truncated singular
value decomposition, both fitted on the labelled sample, turn it into a latent
vector. Every document is compared with every labelled vector by blocked
cosine products, and the nearest ones vote with their similarity as weight.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.tables import class_sample, small_batches
from marketlens.llm.worker_memory import remember_for

FORMS = 1024
TERMS = FORMS + 3
ROWS_PER_PRODUCT = 128
REMEMBERED_WORDS = 300_000

_CLASSES = ((re.compile(r"[^\W\d_]+"), "a"), (re.compile(r"\d+"), "0"), (re.compile(r"(.)\1+"), r"\1"))


def _form(word: str) -> int:
    if word.isalpha():
        form = "a" if word.islower() else "A" if word.isupper() and len(word) > 1 else "Aa" if word[1:].islower() else "aA"
    else:
        form = "A" if word.isupper() else ""
        for pattern, sign in _CLASSES:
            word = pattern.sub(sign, word)
        form += word
    return zlib.crc32(form.encode("utf-8", "surrogatepass")) % FORMS


class _Forms(dict):
    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = form = _form(word)
        return form


_forms = _Forms()


def term_vector(text: str | None) -> np.ndarray:
    """Square roots of the term shares of the whole text; zeros if it has no word."""
    words = (text or "").split()
    if not words:
        return np.zeros(TERMS, dtype=np.float32)
    counts = np.zeros(TERMS)
    counts[:FORMS] = np.bincount(np.fromiter(map(_forms.__getitem__, words), dtype=np.int64, count=len(words)), minlength=FORMS)
    counts[FORMS] = sum(map(str.__eq__, words, words[1:]))
    lines = [line for line in text.split("\n") if line.strip()]
    counts[FORMS + 1] = len(words) * (len(lines) - len(set(lines))) / max(len(lines), 1)
    counts[FORMS + 2] = sum(len(w) == 1 for w in words)
    return np.sqrt(counts / len(words)).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    """Projection to the latent space, the labelled vectors in it and their labels."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    base_rate: float
    neighbours: int
    sharpness: float

    def score(self, texts: Iterable[str | None]) -> np.ndarray:
        """Similarity-weighted share of label 1 among the nearest labelled vectors.

        A text without words has no direction and gets the base rate of label 1.
        """
        texts = list(texts)
        scores = np.full(len(texts), self.base_rate)
        k = min(self.neighbours, len(self.labels))
        if not k:
            return scores
        for start in range(0, len(texts), ROWS_PER_PRODUCT):
            latent = np.stack([term_vector(t) for t in texts[start : start + ROWS_PER_PRODUCT]]) @ self.projection
            length = np.linalg.norm(latent, axis=1, keepdims=True)
            cosine = (latent / np.maximum(length, 1e-12)) @ self.vectors.T
            nearest = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
            weight = np.clip(np.take_along_axis(cosine, nearest, axis=1), 1e-6, None) ** self.sharpness
            votes = (weight * self.labels[nearest]).sum(axis=1) / weight.sum(axis=1)
            has_words = length[:, 0] > 1e-12
            scores[start + np.flatnonzero(has_words)] = np.clip(votes[has_words], 0, 1)
        return scores


def _vector_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        remember_for("written forms", _forms.clear)
        yield pd.DataFrame({"label": batch["label"], "vector": [term_vector(t).tobytes() for t in batch["text"]]})


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    per_label: int = 2000,
    dimensions: int = 32,
    neighbours: int = 15,
    sharpness: float = 8.0,
) -> QualityModel:
    """Fit on about ``per_label`` documents of each value of ``labels`` (doc_id, label 0 or 1).

    Null labels and ids are not used; a document with several labels counts
    with the smallest. Executors reduce each sampled text to its term vector,
    4 KB whatever its length. With no labelled text every score is 0.5.
    """
    small_batches(docs.sparkSession)
    usable = labels.where("label IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("label").alias("label"))
    base_rate = usable.agg(F.avg("label")).first()[0]
    sample = class_sample(usable, "label", "doc_id", per_label)
    texts = docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(sample), "doc_id")
    rows = texts.select("label", "text").mapInPandas(_vector_rows, "label int, vector binary").toPandas()
    if rows.empty:
        empty = np.zeros((0, dimensions), dtype=np.float32)
        return QualityModel(np.zeros((TERMS, dimensions), np.float32), empty, np.zeros(0), 0.5, neighbours, sharpness)
    rows = rows.sort_values(["label", "vector"], ignore_index=True)
    terms = np.frombuffer(b"".join(rows["vector"]), dtype=np.float32).reshape(len(rows), TERMS)
    rarity = np.log((1 + len(rows)) / (1 + (terms > 0).sum(axis=0))) + 0.1
    directions = np.linalg.svd(((terms * rarity).T @ (terms * rarity)).astype(float))[0][:, :dimensions]
    projection = (rarity[:, None] * directions).astype(np.float32)
    vectors = terms @ projection
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
    return QualityModel(projection, vectors, rows["label"].to_numpy(float), float(base_rate), neighbours, sharpness)


def with_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher: label 1 likelier) and ``predicted`` (1 from ``threshold`` on).

    A score reads the whole text and nothing else; a null or empty text gets
    the base rate of label 1.
    """
    small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        remember_for("written forms", _forms.clear)
        return pd.Series(shared.value.score(texts))

    kept = [c for c in docs.columns if c not in ("score", "predicted")]
    scored = docs.select(*kept, score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
