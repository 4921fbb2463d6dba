"""Words of UTF-8 texts and runs of equal keys in sorted batches.

A word is a run of characters other than the ASCII white space (space, tab,
line feed, vertical tab, form feed, carriage return). ``bytes.split`` splits
exactly there, so texts travel as binary columns and are never decoded.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BATCH_ROWS = 1000
SPACE = re.compile(rb"[ \t-\r]")


def small_batches(docs: DataFrame) -> DataFrame:
    """``docs``, after limiting the session's Arrow batches to ``BATCH_ROWS`` rows.

    Spark's default of 10,000 rows suits numbers; as many long texts would take
    gigabytes in the executor and again in its Python worker.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    rows = int(docs.sparkSession.conf.get(setting))
    if not 0 < rows <= BATCH_ROWS:
        docs.sparkSession.conf.set(setting, str(BATCH_ROWS))
    return docs


def word_lists(raw: bytes, size: int = 1 << 22) -> Iterator[list[bytes]]:
    """The words of a text in order, about ``size`` bytes of text at a time."""
    start = 0
    while len(raw) - start > size:
        gap = SPACE.search(raw, start + size)
        if gap is None:
            break
        yield raw[start : gap.start()].split()
        start = gap.end()
    yield raw[start:].split()


def key_runs(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[dict[str, np.ndarray]]:
    """One dict of column arrays for each run of equal ``keys``.

    The batches hold numbers only and are sorted by the keys; a run may go on
    over several batches.
    """
    held: dict[str, list[np.ndarray]] = {}
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = {n: batch.column(i).to_numpy(zero_copy_only=False) for i, n in enumerate(batch.schema.names)}
        change = np.zeros(batch.num_rows - 1, dtype=bool)
        for k in keys:
            change |= columns[k][1:] != columns[k][:-1]
        cuts = [0, *(np.flatnonzero(change) + 1).tolist(), batch.num_rows]
        for lo, hi in zip(cuts, cuts[1:]):
            if held and any(held[k][0][0] != columns[k][lo] for k in keys):
                yield {n: np.concatenate(parts) for n, parts in held.items()}
                held = {}
            for n, c in columns.items():
                held.setdefault(n, []).append(c[lo:hi])
    if held:
        yield {n: np.concatenate(parts) for n, parts in held.items()}


def joint_runs(batches: Iterable[pa.RecordBatch], keys: list[str], least: int) -> Iterator[dict[str, np.ndarray]]:
    """As ``key_runs``, but neighbouring runs come together until they have ``least`` rows."""
    held: list[dict[str, np.ndarray]] = []
    rows = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = {n: batch.column(i).to_numpy(zero_copy_only=False) for i, n in enumerate(batch.schema.names)}
        change = np.ones(batch.num_rows, dtype=bool)
        change[1:] = np.any([columns[k][1:] != columns[k][:-1] for k in keys], axis=0)
        change[0] = bool(held) and any(held[-1][k][-1] != columns[k][0] for k in keys)
        cuts, start = np.flatnonzero(change), 0
        while (at := np.searchsorted(cuts, start + max(least - rows, 0))) < len(cuts):
            held.append({n: c[start : cuts[at]] for n, c in columns.items()})
            yield {n: np.concatenate([h[n] for h in held]) for n in columns}
            held, rows, start = [], 0, int(cuts[at])
        held.append({n: c[start:] for n, c in columns.items()})
        rows += batch.num_rows - start
    if held:
        yield {n: np.concatenate([h[n] for h in held]) for n in held[0]}
