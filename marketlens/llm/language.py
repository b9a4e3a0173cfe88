"""Language identification with string kernels.

Two texts are as similar as the number of distinct character n-grams (a blended
spectrum of 1 to 4 characters) that occur in both, divided by the geometric
mean of the texts' own numbers. Kernel ridge regression, one model per
language against the rest, is fitted in the Nyström subspace of a few hundred
landmark texts. The kernel is an inner product of presence vectors, so the
landmarks times their weights fold into one matrix, and a batch of texts is
scored by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.tables import class_sample, small_batches

NGRAM_LENGTHS = (1, 2, 3, 4)
HASH_BITS = 15
BUCKETS = 1 << HASH_BITS
ROWS_PER_PRODUCT = 64
UNDETERMINED = "und"

_letter_table: list[np.ndarray] = []


def _letters() -> np.ndarray:
    if not _letter_table:
        _letter_table.append(np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000))
    return _letter_table[0]


def ngram_presence(text: str | None, out: np.ndarray) -> bool:
    """Set ``out`` (one flag per hash bucket) to the n-grams of the whole text; False if it has no letter.

    Letters are lower-cased and every run of other characters counts as one space.
    """
    out[:] = 0
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    is_letter = _letters()[codes]
    if not is_letter.any():
        return False
    codes = np.where(is_letter, codes, np.uint32(32))
    codes = codes[is_letter | np.r_[True, is_letter[:-1]]]
    single = codes * np.uint32(2654435761)
    rolled = single
    for length in NGRAM_LENGTHS:
        if length > 1:
            if len(rolled) < 2:
                break
            rolled = (rolled[:-1] ^ (rolled[:-1] >> np.uint32(15))) * np.uint32(2246822519) + single[length - 1 :]
        out[(rolled * np.uint32(3266489917)) >> np.uint32(32 - HASH_BITS)] = 1
    return True


@dataclass(frozen=True)
class LanguageModel:
    """The learned languages and one column of n-gram weights for each."""

    languages: tuple[str, ...]
    weights: np.ndarray

    def predict(self, texts: Iterable[str | None]) -> tuple[list[str], list[float]]:
        """Best language and its share of the positive scores, 0 to 1, for each text."""
        texts = list(texts)
        names = np.full(len(texts), UNDETERMINED, dtype=object)
        scores = np.zeros(len(texts))
        if not self.languages:
            return names.tolist(), scores.tolist()
        presence = np.empty((min(ROWS_PER_PRODUCT, max(len(texts), 1)), BUCKETS), dtype=np.float32)
        for start in range(0, len(texts), ROWS_PER_PRODUCT):
            block = texts[start : start + ROWS_PER_PRODUCT]
            rows = presence[: len(block)]
            known = np.array([ngram_presence(t, row) for t, row in zip(block, rows)], dtype=bool)
            kernel = rows @ self.weights / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))
            best = kernel.argmax(axis=1)
            positive = np.clip(kernel, 1e-6, None)
            share = positive[np.arange(len(block)), best] / positive.sum(axis=1)
            at = start + np.flatnonzero(known)
            names[at] = np.array(self.languages, dtype=object)[best[known]]
            scores[at] = np.clip(share[known], 0, 1)
        return names.tolist(), scores.tolist()


def _presence_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    flags = np.empty(BUCKETS, dtype=bool)
    for batch in batches:
        rows = [
            (lang, np.packbits(flags).tobytes())
            for lang, text in zip(batch["lang"], batch["text"])
            if ngram_presence(text, flags)
        ]
        yield pd.DataFrame(rows, columns=["lang", "flags"])


def fit_languages(
    labelled: DataFrame, per_language: int = 400, landmarks: int = 256, ridge: float = 1e-3
) -> LanguageModel:
    """Fit on about ``per_language`` texts of every language of ``labelled`` (doc_id, text, lang).

    With very many languages, fewer of each are taken (see ``class_sample``),
    and there are two landmarks for each language at least.

    Executors reduce each sampled text to its n-gram flags (4 KB whatever its
    length), and only those reach the driver. Rows with a null text or language
    are not used. Without any usable row the model knows no language.
    """
    small_batches(labelled.sparkSession)
    usable = labelled.select("doc_id", "text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    sample = class_sample(usable, "lang", "doc_id", per_language).select("lang", "text")
    rows = sample.mapInPandas(_presence_rows, "lang string, flags binary").toPandas()
    if rows.empty:
        return LanguageModel((), np.zeros((BUCKETS, 0), dtype=np.float32))
    rows = rows.sort_values(["lang", "flags"], ignore_index=True)
    packed = np.frombuffer(b"".join(rows["flags"]), dtype=np.uint8).reshape(len(rows), -1)

    def normalized(block: np.ndarray) -> np.ndarray:
        flags = np.unpackbits(block, axis=1).astype(np.float32)
        return flags / np.sqrt(flags.sum(axis=1, keepdims=True))

    languages = tuple(sorted(rows["lang"].unique()))
    landmarks = max(landmarks, 2 * len(languages))
    chosen = np.unique(np.linspace(0, len(rows) - 1, min(landmarks, len(rows))).astype(int))
    marks = normalized(packed[chosen])
    to_marks = np.concatenate([normalized(packed[i : i + 256]) @ marks.T for i in range(0, len(rows), 256)]).astype(float)
    among_marks = (marks @ marks.T).astype(float)
    targets = (rows["lang"].to_numpy()[:, None] == np.array(languages, dtype=object)).astype(float)
    system = to_marks.T @ to_marks + ridge * len(rows) * among_marks + 1e-8 * len(rows) * np.eye(len(marks))
    alpha = np.linalg.solve(system, to_marks.T @ targets)
    return LanguageModel(languages, (marks.T @ alpha).astype(np.float32))


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1) of each whole ``text``.

    ``und`` and 0 for a null text, a text with no letter, or a model that knows
    no language. A prediction reads nothing but the text.
    """
    small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        names, scores = shared.value.predict(texts)
        return pd.DataFrame({"lang_pred": names, "score": scores})

    kept = [c for c in docs.columns if c not in ("lang_pred", "score", "_language")]
    return docs.withColumn("_language", predict("text")).select(*kept, "_language.lang_pred", "_language.score")
