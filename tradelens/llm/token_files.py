"""Flat binary token files with 64-bit document offsets.

A token set is a folder of shards in ascending document order. Shard ``x``
has three files without headers, all little-endian:

* ``x.tokens``: the token ids one after the other, as unsigned 16-bit integers
  if every id of the vocabulary fits, else 32-bit;
* ``x.offsets``: for each document the tokens before it in the shard, and at
  the end the shard's total, as unsigned 64-bit integers;
* ``x.documents``: the documents' ids as signed 64-bit integers.

``index`` is a small Parquet table with a row for each shard: its name, id
width, counts, and ``base``, the tokens of all shards before it (a prefix sum),
so a document's place in the whole set is ``base`` plus its offset.

A task writes under a name of its own and reports it; the index lists only
what successful tasks reported. A task that runs again after a lost executor
therefore never disturbs a finished file.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.llm.texts import small_batches
from tradelens.llm.vocabulary import END_ID, word_encoder

BATCH_BYTES = 1 << 24
SHARD = "shard int, name string, width int, documents long, tokens long"


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Encode ``(doc_id, text)`` and write the token set to ``folder``, a new folder.

    ``end_id`` follows each document; a null or empty text has only that. Rows
    without a doc_id have no place in the order and are left out; rows that
    share one follow each other in the order of their texts.
    ``folder`` must be on storage that all executors reach.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, context = word_encoder(tokenizer), TaskContext.get()
        width = 2 if encoder.tokenizer.get_vocab_size() <= 1 << 16 else 4
        end = np.array([end_id], dtype=f"<u{width}").tobytes()
        store, root = pafs.FileSystem.from_uri(folder)
        name = f"{context.partitionId():06d}-{context.taskAttemptId()}"
        total, offsets, ids = 0, [0], []
        store.create_dir(root, recursive=True)
        with store.open_output_stream(f"{root}/{name}.tokens") as out:
            for batch in batches:
                for raw in batch.column(1):
                    found = np.frombuffer(encoder.encode(raw.as_py()), dtype="<u4")
                    out.write(found.astype(f"<u{width}").tobytes() + end)
                    total += len(found) + 1
                    offsets.append(total)
                ids.append(batch.column(0).to_numpy())
        with store.open_output_stream(f"{root}/{name}.offsets") as out:
            out.write(np.array(offsets, dtype="<u8").tobytes())
        with store.open_output_stream(f"{root}/{name}.documents") as out:
            out.write(np.concatenate([np.zeros(0, dtype="<i8"), *ids]).astype("<i8").tobytes())
        row = {"shard": context.partitionId(), "name": name, "width": width, "documents": len(offsets) - 1, "tokens": total}
        types = [pa.int32(), pa.string(), pa.int32(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), types)], names=list(row))

    shards = (
        small_batches(docs).where(F.col("doc_id").isNotNull())
        .select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(write, SHARD)
    )
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row for each shard
    index = shards.withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    index.write.parquet(f"{folder}/index")


def _mapped(store: pafs.FileSystem, path: str, kind: str) -> np.ndarray:
    """A file's numbers, memory-mapped where the storage is mounted."""
    if isinstance(store, pafs.LocalFileSystem):
        return np.memmap(path, dtype=kind, mode="r")
    with store.open_input_file(path) as file:
        return np.frombuffer(file.read(), dtype=kind)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a token set: ``(doc_id, start, n_tokens, ids)``.

    ``start`` counts the tokens of all documents before; ``ids`` are
    little-endian unsigned 32-bit integers whatever the width in the files.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pafs.FileSystem.from_uri(folder)
        for shard in (row for batch in batches for row in batch.to_pylist() if row["documents"]):
            path = f"{root}/{shard['name']}"
            tokens = _mapped(store, f"{path}.tokens", f"<u{shard['width']}")
            offsets = _mapped(store, f"{path}.offsets", "<u8").astype(np.int64)
            documents = _mapped(store, f"{path}.documents", "<i8")
            lo = 0
            while lo < len(documents):
                hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + BATCH_BYTES // 4, side="right")) - 1)
                cuts = zip(offsets[lo:hi].tolist(), offsets[lo + 1 : hi + 1].tolist())
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(documents[lo:hi]),
                        pa.array(offsets[lo:hi] + shard["base"]),
                        pa.array(np.diff(offsets[lo : hi + 1])),
                        pa.array([tokens[a:b].astype("<u4").tobytes() for a, b in cuts], pa.binary()),
                    ],
                    names=["doc_id", "start", "n_tokens", "ids"],
                )
                lo = hi

    index = spark.read.parquet(f"{folder}/index")
    shards = index.count()  # a task for each
    return index.repartitionByRange(max(1, shards), "shard").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids binary"
    )
