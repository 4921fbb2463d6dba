"""Language identification by naive Bayes over hashed character n-grams.

Texts are lower-cased, everything but letters becomes a space, and the n-grams
of one to three characters are hashed into a fixed number of buckets. A
language is a multinomial distribution over the buckets. The model is a matrix
of log-probabilities, languages by buckets, small enough to ship with the
tasks; scoring looks up and adds the rows of a text's n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.llm.texts import small_batches

UNKNOWN = "und"
MAX_MODEL_BYTES = 1 << 28
WINDOW = 1 << 20
# Odd multipliers that mix the characters of an n-gram, one for each place.
MIX = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], dtype=np.uint32)
ORDERS = (1, 2, 3)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000)


def gram_buckets(text: str, buckets: int) -> Iterator[np.ndarray]:
    """The buckets of a text's n-grams, window by window; none if it has no letter."""
    tail = np.array([ord(" ")], dtype=np.uint32)
    for at in range(0, len(text), WINDOW):
        codes = np.frombuffer(text[at : at + WINDOW].lower().encode("utf-32-le", "replace"), dtype=np.uint32)
        codes = np.where(_letters()[codes], codes, np.uint32(ord(" ")))
        fresh = len(tail)
        codes = np.concatenate([tail, codes])
        keep = np.ones(len(codes), dtype=bool)
        keep[fresh:] = (codes[fresh:] != ord(" ")) | (codes[fresh - 1 : -1] != ord(" "))
        codes = codes[keep]
        found = []
        for n in ORDERS:
            # Only n-grams that end in this window; the tail belongs to the one before.
            first = max(0, fresh - n + 1)
            count = len(codes) - n + 1 - first
            if count <= 0:
                continue
            mixed = np.full(count, n, dtype=np.uint32)
            for place in range(n):
                mixed = (mixed ^ codes[first + place : first + place + count]) * MIX[place]
                mixed ^= mixed >> np.uint32(15)
            found.append(mixed % np.uint32(buckets))
        if len(codes) > fresh and (codes[fresh:] != ord(" ")).any():
            yield np.concatenate(found)
        tail = codes[-(max(ORDERS) - 1) :]


@dataclass(frozen=True)
class LanguageModel:
    """``weights[bucket, language]`` and ``prior[language]`` are natural logarithms."""

    languages: list[str]
    prior: np.ndarray
    weights: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Each text's most probable language and its probability; ``und`` and 0 without letters."""
        names, scores = [], []
        for text in texts:
            total = None
            for grams in gram_buckets(text or "", max(1, len(self.weights))) if self.languages else ():
                counts = np.bincount(grams, minlength=0)
                used = np.flatnonzero(counts)  # the sparse row of the text
                part = counts[used].astype(np.float64) @ self.weights[used]
                total = part if total is None else total + part
            if total is None:
                names.append(UNKNOWN)
                scores.append(0.0)
                continue
            total = total + self.prior
            best = int(total.argmax())
            names.append(self.languages[best])
            scores.append(float(1.0 / np.exp(total - total[best]).sum()))
        return names, scores


def fit_language_model(
    labelled: DataFrame, buckets: int = 1 << 16, smoothing: float = 0.1, max_docs_per_language: int = 3000
) -> LanguageModel:
    """Learn from ``(doc_id, text, lang)``.

    About ``max_docs_per_language`` documents of each language are used, chosen
    by a hash of their ids; that bounds the work of fitting, and more documents
    hardly change the frequencies of character n-grams. Priors come from the
    counts of all rows. Rows with a null text or language teach nothing, and a
    language without any letter in its documents is not learned.
    """
    labelled = small_batches(labelled).where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if len(sizes) * buckets * 8 > MAX_MODEL_BYTES:
        raise ValueError(f"{len(sizes)} languages by {buckets} buckets do not fit into {MAX_MODEL_BYTES} bytes")
    if not sizes:
        return LanguageModel([], np.zeros(0), np.zeros((0, 0)))
    share = F.create_map(*(F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, max_docs_per_language / n))))
    ticket = F.pmod(F.xxhash64(F.col("doc_id"), F.lit("language")), F.lit(1 << 30)) / (1 << 30)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for grams in gram_buckets(text.as_py(), buckets):
                    totals[lang] = totals.get(lang, 0) + np.bincount(grams, minlength=buckets)
        for lang, counts in totals.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(counts[used])],
                names=["lang", "bucket", "n"],
            )

    found = (
        labelled.where(ticket < F.element_at(share, F.col("lang")))
        .select("lang", "text")
        .mapInArrow(count, "lang string, bucket long, n long")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toPandas()  # at most languages x buckets rows
    )
    languages = sorted(found["lang"].unique())
    counts = np.full((buckets, len(languages)), smoothing)
    counts[found["bucket"], np.searchsorted(languages, found["lang"])] += found["n"]
    prior = np.array([sizes[k] for k in languages], dtype=np.float64)
    return LanguageModel(languages, np.log(prior / prior.sum()), np.log(counts / counts.sum(axis=0)))


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every ``(doc_id, text)``.

    Whole texts are read. A null text, an empty one and one without letters are
    ``und`` with score 0. The score is the predicted language's probability.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                names, scores = model.predict(part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                    names=["doc_id", "lang_pred", "score"],
                )

    return small_batches(docs).select(F.col("doc_id").cast("long"), "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double"
    )
