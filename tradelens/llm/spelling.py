"""Words that are spelling variants of more frequent ones.

Two words are near if one inserted, deleted or replaced character turns one
into the other. That holds exactly if their common beginning and common ending
together reach the longer word's length less one.

Near words share all but a short middle. So every word is filed under some of
its beginnings, each with an ending: near words meet in at least one file, and
a file leaves only a few characters open, which bounds its words whatever the
corpus. In a task, the words of many files form two padded matrices of code
points, aligned left and right. Blocks of their rows are compared at once,
shifted by one row after another.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.llm.storage import stored

WORD = "A-Za-zÀ-ÿ"
FLUSH = 200_000  # distinct words that a task counts before it hands them on
FILES = 8  # files of a word among words of one length
OPEN = 2  # characters that a file leaves open in a short word
TILE = 1 << 22  # code points of a matrix


def word_counts(docs: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """``(word, n)`` for the words of ``text``: runs of letters from A to Z and À to ÿ, A-Z lower-cased."""
    pattern = re.compile(f"[{WORD}]{{{min_length},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()

        def flush() -> pa.RecordBatch:
            found = pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], names=["word", "n"])
            seen.clear()
            return found

        for batch in batches:
            for raw in batch.column(0):
                seen.update(pattern.findall(raw.as_py().lower().decode()))
                if len(seen) > FLUSH:
                    yield flush()
        yield flush()

    texts = docs.where(F.col("text").isNotNull()).select(F.col("text").cast("binary"))
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _files(word: Column) -> Column:
    """The files of a word: ``(longer, low, high, file)``.

    Among words of which the longer has ``longer`` characters, a file holds the
    near pairs whose common beginning has at least ``low`` and fewer than
    ``high`` characters. ``file`` is a hash of what they share.
    """

    def of_length(longer: Column) -> Column:
        shared = longer - 1
        n = F.greatest(F.least(F.ceil(shared / OPEN).cast("int"), F.lit(FILES)), F.lit(1))

        def one(i: Column) -> Column:
            low, high = F.floor(shared * i / n).cast("int"), F.floor(shared * (i + 1) / n).cast("int")
            ending = F.substring(word, F.length(word) - (shared - high) + 1, shared - high)
            return F.struct(
                longer.alias("longer"), low.alias("low"), F.when(i == n - 1, longer).otherwise(high).alias("high"),
                F.xxhash64(longer, low, F.substring(word, F.lit(1), low), ending).alias("file"),
            )

        return F.transform(F.sequence(F.lit(0), n - 1), one)

    return F.concat(of_length(F.length(word)), of_length(F.length(word) + 1))


def _whole_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The sorted rows in tables of about ``TILE`` code points that don't divide a file."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        files = batch.column("file").to_numpy()
        changes = np.flatnonzero(files[1:] != files[:-1]) + 1
        if held and held[-1].column("file")[-1].as_py() != files[0]:
            changes = np.concatenate([[0], changes])
        longest, rows = batch.column("longer")[-1].as_py(), sum(b.num_rows for b in held)
        start = 0
        for cut in changes.tolist():
            if (rows + cut - start) * longest >= TILE:
                yield pa.Table.from_batches([*held, batch.slice(start, cut - start)])
                held, rows, start = [], 0, cut
        held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)


def _shared(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """How many of the first code points of each row are the same in both blocks."""
    differ = one != two
    return np.where(differ.any(axis=1), differ.argmax(axis=1), one.shape[1])


def near_words(words: list[str], n: np.ndarray, longer: np.ndarray, low: np.ndarray, high: np.ndarray, file: np.ndarray):
    """``(positions, near words, position of the most frequent)`` for the words that have near ones in their file."""
    size = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    width = int(size.max(initial=1))
    left = np.array(words, dtype=f"<U{width}")
    right = np.array([w[::-1] for w in words], dtype=f"<U{width}")
    rank = np.empty(len(words), dtype=np.int64)
    rank[np.lexsort((left, -n))] = np.arange(len(words))  # the most frequent first, ties in code-point order
    left, right = (m.view(np.uint32).reshape(len(words), width) for m in (left, right))
    starts = np.flatnonzero(np.concatenate([[True], file[1:] != file[:-1]]))
    last = np.repeat(np.append(starts[1:], len(words)) - 1, np.diff(np.append(starts, len(words))))

    near, best = np.zeros(len(words), dtype=np.int64), np.full(len(words), len(words), dtype=np.int64)
    rows, shift = np.arange(len(words)), 1
    while len(rows := rows[rows + shift <= last[rows]]):
        for block in np.array_split(rows, max(1, len(rows) * width // TILE)):
            other = block + shift
            start = _shared(left[block], left[other])
            long = np.maximum(size[block], size[other])
            fits = (long == longer[block]) & (start >= low[block]) & (start < high[block])
            block, other, start, long = block[fits], other[fits], start[fits], long[fits]
            # The common ending may run into the common beginning, as in "aab" and "aaab".
            fits = start + _shared(right[block], right[other]) >= long - 1
            for a, b in ((block[fits], other[fits]), (other[fits], block[fits])):
                np.add.at(near, a, 1)
                np.minimum.at(best, a, rank[b])
        shift += 1
    found = np.flatnonzero(near)
    return found, near[found], np.argsort(rank)[best[found]]


def _last_forms(forms: DataFrame) -> DataFrame:
    """``(word, root)`` from ``(word, form)``: the forms followed to the last, twice as far on each pass."""
    seen = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        ahead = seen.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = seen.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        seen = stored(further, "forms")
        if seen.where("moved").isEmpty():
            return seen.drop("moved")
        seen = seen.drop("moved")


def spelling_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """Forms for the distinct words of ``(word, n)``, such as those of :func:`word_counts`.

    Returns ``(word, n, n_near, form, form_n, root)``: the number of near
    words, the most frequent of them if it occurs at least ``ratio`` times as
    often (the first in code-point order if several do), its count, and the
    word to which the forms lead in the end. Without a form, form and form_n
    are null and root is the word itself. Rows without a word are left out; a
    null count is zero.
    """
    words = stored(words.where(F.col("word").isNotNull()).select("word", F.coalesce("n", F.lit(0)).cast("long").alias("n")), "words")
    filed = words.select("word", "n", F.explode(_files(F.col("word"))).alias("f")).select("word", "n", "f.*")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_files(batches):
            file = table.column("file").to_numpy()
            same = file[1:] == file[:-1]
            table = table.filter(pa.array(np.concatenate([[False], same]) | np.concatenate([same, [False]])))
            if not table.num_rows:
                continue
            names = table.column("word").to_pylist()
            found, near, best = near_words(names, *(table.column(c).to_numpy() for c in ("n", "longer", "low", "high", "file")))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([names[i] for i in found.tolist()], pa.string()), pa.array(near),
                    pa.array([names[i] for i in best.tolist()], pa.string()), pa.array(table.column("n").to_numpy()[best]),
                ],
                names=["word", "n_near", "best", "best_n"],
            )

    compared = filed.repartition("file").sortWithinPartitions("longer", "file").mapInArrow(compare, "word string, n_near long, best string, best_n long")
    best = F.min(F.struct((-F.col("best_n")).alias("n"), F.col("best").alias("word"))).alias("best")
    near = compared.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
    has_form = -F.col("best.n") >= ratio * F.col("n")
    found = stored(
        words.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(has_form, F.col("best.word")).alias("form"), F.when(has_form, -F.col("best.n")).alias("form_n"),
        ),
        "near",
    )
    roots = _last_forms(found.where(F.col("form").isNotNull()))
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
