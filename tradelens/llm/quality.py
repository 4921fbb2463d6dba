"""Quality rules for documents: fixed limits, then boosted trees over text statistics.

The trees learn from labelled documents. For symbols, repeated lines and
repeated words they may only lower the score, so no quirk of the sample can
make a document better by adding junk.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.llm.boosting import Forest, fit_forest
from tradelens.llm.texts import small_batches

SYMBOLS = np.frombuffer(b"#*$%&|<>", dtype=np.uint8)
BLANKS = np.frombuffer(b" \t\n\v\f\r", dtype=np.uint8)
WINDOW = 5
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Each feature with the direction in which it may move the score (0: either).
FEATURES = {
    "log_words": 0,
    "word_length": 0,
    "symbols_per_word": -1,
    "repeated_lines": -1,
    "repeated_words": -1,
    "upper_share": 0,
    "digit_share": 0,
    "punctuation_per_word": 0,
    "words_per_line": 0,
}


def _numbered(values: np.ndarray) -> tuple[np.ndarray, int]:
    codes, distinct = pd.factorize(values)
    return codes.astype(np.int64), len(distinct)


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a window of five words that the text holds more than once."""
    if len(words) <= WINDOW:
        return 0
    one, n = _numbered(np.array(words, dtype=object))
    if n == len(words):
        return 0
    two, pairs = _numbered(one[:-1] * n + one[1:])
    four, _ = _numbered(two[:-2] * pairs + two[2:])
    five, _ = _numbered(four[:-1] * n + one[4:])
    starts = np.flatnonzero(np.bincount(five)[five] > 1)
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    edges[starts] += 1
    edges[starts + WINDOW] -= 1
    return int((edges.cumsum() > 0).sum())


def text_statistics(raw: bytes | None) -> tuple[list[int], list[float]]:
    """The ``COUNTS`` and the ``FEATURES`` of a UTF-8 text; a null text counts as empty."""
    raw = raw or b""
    words, lines = raw.split(), [x for x in raw.split(b"\n") if x.strip()]
    seen = np.bincount(np.frombuffer(raw, dtype=np.uint8), minlength=256)
    chars = int(seen.sum() - seen[0x80:0xC0].sum())  # without the further bytes of a character
    n, blanks, symbols = len(words), int(seen[BLANKS].sum()), int(seen[SYMBOLS].sum())
    repeated_lines, repeated = len(lines) - len(set(lines)), repeated_words(words)
    upper, letters, digits = int(seen[65:91].sum()), int(seen[65:91].sum() + seen[97:123].sum()), int(seen[48:58].sum())
    punctuation = int(seen[33:127].sum()) - letters - digits
    some, kept = max(n, 1), max(chars - blanks, 1)
    return [n, chars - blanks, symbols, repeated_lines, repeated], [
        np.log1p(n),
        (chars - blanks) / some,
        symbols / some,
        repeated_lines / max(len(lines), 1),
        repeated / some,
        upper / max(letters, 1),
        digits / kept,
        punctuation / some,
        n / max(len(lines), 1),
    ]


def fails_limits(counts: np.ndarray) -> np.ndarray:
    """Fewer than 10 words, or over a fifth of them in repeated five-word windows."""
    return (counts[:, 0] < 10) | (100 * counts[:, 4] > 20 * counts[:, 0])


def fit_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000) -> Forest:
    """Learn ``quality`` (1: good) of ``labels (doc_id, quality)`` from the texts.

    About ``max_labelled`` labelled documents are used, chosen by a hash of
    their ids; that bounds what reaches the driver. Null labels and texts are
    left out; of several labels for a document the lowest counts.
    """
    labels = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
    rate = min(1.0, max_labelled / max(labels.count(), 1))
    ticket = F.pmod(F.xxhash64(F.col("doc_id"), F.lit("quality")), F.lit(1 << 30)) / (1 << 30)
    chosen = labels.where(ticket < rate).groupBy("doc_id").agg(F.min("quality").cast("double").alias("quality"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_statistics(raw.as_py())[1] for raw in batch.column(0)]
            columns = [pa.array(c, pa.float64()) for c in zip(*found)] if found else [pa.array([], pa.float64())] * len(FEATURES)
            yield pa.RecordBatch.from_arrays([batch.column(1), *columns], names=["quality", *FEATURES])

    sample = (
        small_batches(docs).select("doc_id", "text").where(F.col("text").isNotNull())
        .join(F.broadcast(chosen), "doc_id")  # bounded by max_labelled
        .select(F.col("text").cast("binary"), "quality")
        .mapInArrow(describe, ", ".join(f"{c} double" for c in ("quality", *FEATURES)))
        .toPandas()
        .sort_values(["quality", *FEATURES])
    )
    return fit_forest(sample[list(FEATURES)].to_numpy(), sample["quality"].to_numpy(), list(FEATURES.values()))


def judge_quality(docs: DataFrame, model: Forest, threshold: float = 0.5) -> DataFrame:
    """Counts and verdict for every ``(doc_id, text)``.

    Returns doc_id, the ``COUNTS``, ``base_failed`` (the fixed limits), the
    ``score`` of the trees (0 to 1) and ``kept``: within the limits and scored
    at least ``threshold``. A null or empty text has no words and fails.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            found = [text_statistics(raw.as_py()) for raw in batch.column(1)]
            counts, features = np.array([c for c, _ in found]), np.array([f for _, f in found])
            failed, score = fails_limits(counts), model.probability(features)
            columns = [batch.column(0), *map(pa.array, counts.T), *map(pa.array, (failed, score, ~failed & (score >= threshold)))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", *COUNTS, "base_failed", "score", "kept"])

    counts = ", ".join(f"{c} long" for c in COUNTS)
    return small_batches(docs).select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        judge, f"doc_id long, {counts}, base_failed boolean, score double, kept boolean"
    )
