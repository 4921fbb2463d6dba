"""Mixing sources to target weights by iterative proportional fitting.

Every document has a source, a language and a topic. The tokens of each
combination (cell) are raked until the shares of every dimension meet their
targets, without asking a cell for more tokens than it has. A document is then
sampled with its cell's probability, decided by a hash of its id, so the same
documents are chosen on every run and by every task.

Topics are clusters of the documents' token profiles: spherical k-means over
all documents. Profiles and centres are whole numbers, so sums and similarities
are exact and don't depend on how Spark deals out the documents.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.llm.storage import stored
from tradelens.llm.texts import small_batches
from tradelens.llm.vocabulary import word_encoder

log = logging.getLogger(__name__)

DIMENSIONS = ("source", "lang", "topic")
PROFILE = 256
UNIT = 1 << 14  # the length of a profile
MAX_CELLS = 1_000_000


def token_profile(ids: bytes) -> np.ndarray:
    """How often a text's token ids fall into each of ``PROFILE`` buckets, damped, with length ``UNIT``."""
    return _scaled(np.sqrt(np.bincount(np.frombuffer(ids, dtype="<u4") % PROFILE, minlength=PROFILE)))


def _scaled(vector: np.ndarray) -> np.ndarray:
    return np.rint(vector * (UNIT / max(float(np.linalg.norm(vector)), 1e-9))).astype("<i2")


def _profiles(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype="<i2").reshape(-1, PROFILE).astype(np.float64)


def _hash_share(salt: str) -> Column:
    """A number from 0 to 1 for each document, by its id or, without one, by its text."""
    text = F.when(F.col("doc_id").isNull(), F.col("text"))
    return F.pmod(F.xxhash64(F.col("doc_id"), text, F.lit(salt)), F.lit(1 << 30)) / (1 << 30)


def _next_start(profiles: DataFrame, centres: np.ndarray) -> np.ndarray | None:
    """A document's profile, drawn the more likely the less it is like any of the ``centres``; None if all are alike."""

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = np.linalg.norm(centres, axis=1)
        for batch in batches:
            points, wait = _profiles(batch.column(0)), batch.column(1).to_numpy()
            own = np.linalg.norm(points, axis=1)
            alike = (points @ centres.T / np.maximum(np.outer(own, lengths), 1)).max(axis=1, initial=0)
            far = np.flatnonzero((own > 0) & (alike < 1 - 1e-9))
            if len(far):
                # The first of several random waiting times comes from each in proportion to its rate.
                wait = wait[far] / (1 - alike[far])
                yield pa.RecordBatch.from_arrays([pa.array([wait.min()]), batch.column(0).take(pa.array([far[wait.argmin()]]))], names=["wait", "profile"])

    share = (F.pmod(F.xxhash64("profile", F.lit(len(centres))), F.lit(1 << 30)) + 0.5) / (1 << 30)
    drawn = profiles.select("profile", (-F.log(share)).alias("wait")).mapInArrow(draw, "wait double, profile binary")
    first = drawn.orderBy("wait", "profile").first()
    return first and np.frombuffer(bytes(first["profile"]), dtype="<i2")


def fit_topics(profiles: DataFrame, topics: int = 8, rounds: int = 12) -> np.ndarray:
    """Centres of the topics, a row each, from the column ``profile`` of all documents."""
    centres = np.zeros((0, PROFILE))
    while len(centres) < topics and (start := _next_start(profiles, centres)) is not None:
        centres = np.vstack([centres, start])
    if not len(centres):
        return np.zeros((1, PROFILE))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(centres.shape)
        for batch in batches:
            points = _profiles(batch.column(0))
            near = (points @ centres.T).argmax(axis=1)
            sums += (near == np.arange(len(centres))[:, None]).astype(np.float64) @ points
        place = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(sums.ravel()[place].astype(np.int64))], names=["place", "total"])

    for _ in range(rounds):
        sums = np.zeros(centres.size)
        for place, total in profiles.select("profile").mapInArrow(add_up, "place long, total long").groupBy("place").agg(F.sum("total")).collect():
            sums[place] = total
        moved = np.array([_scaled(new) if new.any() else old for new, old in zip(sums.reshape(centres.shape), centres)], dtype=np.float64)
        if (moved == centres).all():
            break
        centres = moved
    return centres


def measured(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``(doc_id, source, lang, ticket, tokens, profile)``; an end token counts for each document, so none has zero."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            ids = [encoder.encode(raw.as_py()) for raw in batch.column(4)]
            profiles = pa.array([token_profile(x).tobytes() for x in ids], pa.binary())
            columns = [*batch.columns[:4], pa.array([len(x) // 4 + 1 for x in ids], pa.int64()), profiles]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "source", "lang", "ticket", "tokens", "profile"])

    ticket = _hash_share("mixing").alias("ticket")
    return small_batches(docs).select(F.col("doc_id").cast("long"), "source", "lang", ticket, F.col("text").cast("binary")).mapInArrow(
        measure, "doc_id long, source string, lang string, ticket double, tokens long, profile binary"
    )


def with_topics(parts: DataFrame, centres: np.ndarray) -> DataFrame:
    """``parts`` with each document's nearest topic in place of its profile."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            topic = (_profiles(batch.column(5)) @ centres.T).argmax(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(topic, pa.int32())], names=["doc_id", "source", "lang", "ticket", "tokens", "topic"])

    return parts.select("doc_id", "source", "lang", "ticket", "tokens", "profile").mapInArrow(
        assign, "doc_id long, source string, lang string, ticket double, tokens long, topic int"
    )


def tempered(tokens: pd.Series, power: float) -> pd.Series:
    """Target shares that lift small groups: each group's tokens to a power, scaled to sum to 1."""
    raised = tokens.astype(float) ** power
    return raised / raised.sum()


def rake(cells: pd.DataFrame, targets: dict[str, pd.Series], total: float, rounds: int = 200) -> np.ndarray:
    """Tokens to take from each cell so that every dimension's sums meet ``targets`` (shares) of ``total``.

    ``cells`` has a column for each dimension and ``tokens``. No cell gives more
    than it has; where that makes the targets unreachable, the result is the
    closest that the last round comes.
    """
    have = cells["tokens"].to_numpy(dtype=float)
    take = have * min(1.0, total / max(have.sum(), 1.0))
    groups = []
    for name, shares in targets.items():
        codes, values = pd.factorize(cells[name])
        groups.append((codes, total * shares.reindex(values).fillna(0.0).to_numpy()))
    for _ in range(rounds):
        before = take.copy()
        for codes, wanted in groups:
            sums = np.bincount(codes, weights=take, minlength=len(wanted))
            factor = np.divide(wanted, sums, out=np.zeros_like(wanted), where=sums > 0)
            take = np.minimum(take * factor[codes], have)
        if np.abs(take - before).sum() <= 1e-9 * total:
            break
    return take


def reachable_total(cells: pd.DataFrame, targets: dict[str, pd.Series], missing: float = 0.01) -> float:
    """The most tokens of which the groups of every dimension can give their targets, but for a share of ``missing``.

    So a group that is nearly empty doesn't shrink the whole mixture.
    """
    low, high = 0.0, float(cells["tokens"].sum())
    have = {d: cells.groupby(d)["tokens"].sum() for d in targets}

    def lacks(total: float) -> bool:
        return any((total * shares - have[d].reindex(shares.index).fillna(0)).clip(lower=0).sum() > missing * total for d, shares in targets.items())

    for _ in range(40 if lacks(high) else 0):
        middle = (low + high) / 2
        low, high = (low, middle) if lacks(middle) else (middle, high)
    return high


def gaps(cells: pd.DataFrame, take: np.ndarray, targets: dict[str, pd.Series]) -> dict[str, float]:
    """For each dimension the share of the tokens taken that is in the wrong group."""
    shares = {d: pd.Series(take).groupby(cells[d].to_numpy()).sum() / max(take.sum(), 1e-9) for d in targets}
    return {d: float(shares[d].sub(wanted, fill_value=0).abs().sum() / 2) for d, wanted in targets.items()}


def mix_documents(
    docs: DataFrame,
    tokenizer: str,
    keep: float | None = None,
    powers: dict[str, float] | None = None,
    targets: dict[str, dict[str, float]] | None = None,
) -> DataFrame:
    """Sampling probability and decision for every ``(doc_id, text, source, lang)``.

    About ``keep`` of all tokens are taken, or by default as many as the targets
    allow. What still misses a target is logged. ``targets`` gives the wanted shares
    of a dimension's values; a dimension without them gets its own shares
    raised to its power in ``powers``, which lifts small groups. Null sources
    and languages are groups of their own, written as empty strings. Rows with
    the same id share a decision, as do rows without one that have the same
    text. Returns
    ``(doc_id, source, lang, topic, tokens, probability, sampled)``.
    """
    powers = {"source": 0.7, "lang": 0.7, "topic": 0.7} | (powers or {})
    parts = stored(measured(docs, tokenizer), "measured")
    parts = stored(with_topics(parts, fit_topics(parts)), "topics").fillna("", ["source", "lang"])
    sums = parts.groupBy(*DIMENSIONS).agg(F.sum("tokens").alias("tokens"))
    cells = sums.limit(MAX_CELLS + 1).toPandas()
    if len(cells) > MAX_CELLS:
        raise ValueError(f"more than {MAX_CELLS} combinations of source, language and topic: group the sources first")
    cells = cells.sort_values(list(DIMENSIONS)).reset_index(drop=True)
    wanted = {
        d: pd.Series(targets[d], dtype=float) if targets and d in targets else tempered(cells.groupby(d)["tokens"].sum(), powers[d])
        for d in DIMENSIONS
    }
    total = reachable_total(cells, wanted) if keep is None else keep * cells["tokens"].sum()
    take = rake(cells, wanted, total)
    log.info("share of tokens that misses its target: %s", gaps(cells, take, wanted))
    cells["probability"] = take / cells["tokens"] if len(cells) else 0.0
    schema = "source string, lang string, topic int, probability double"
    shares = docs.sparkSession.createDataFrame(cells[[*DIMENSIONS, "probability"]], schema)
    return (
        parts.join(F.broadcast(shares), list(DIMENSIONS))  # bounded by MAX_CELLS
        .withColumn("sampled", F.col("ticket") < F.col("probability"))
        .select("doc_id", *DIMENSIONS, "tokens", "probability", "sampled")
    )
