"""Merges the small files that continuous ingest leaves in the typed trade table.

Ingest adds a folder with a few small files for every micro-batch and never
touches it again; the live reports rely on that. A merge therefore leaves these
folders as they are. It writes the rows of small files once more into files of
a useful size, in a folder that Spark's readers skip, and then a new list of
the current files, which appears with one rename. :func:`read_current` reads
what the latest list names and the batches that came after it. So a reader sees
every row once: before a merge, during it, after it, and if it is stopped.

A list says for each stream up to which batch it goes, and names folders, not
single files: its size follows the number of years and merges, not of batches.
Files near the target size are never rewritten, so a row is copied only until
its file is full.

Nothing is deleted. :func:`replaced_folders` names the folders that no reader of
the current list needs; whoever keeps the storage may remove them once no
reader of an older list is left and every report stream has read them.
"""

from __future__ import annotations

import json
import math
import uuid
from collections import defaultdict
from dataclasses import asdict, dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.schema import INGESTED_SCHEMA
from tradelens.streaming.ingest import BATCH_COLUMN, STREAM_TABLE_SCHEMA, folder_exists, make_folder

MERGED, LISTS = "_merged", "_lists"
TARGET_BYTES = 256 << 20


@dataclass(frozen=True)
class Folder:
    """The files of one year that one batch or merge wrote; ``path`` is relative to the table."""

    path: str
    year: int
    files: int
    bytes: int


@dataclass
class FileList:
    """Current folders up to a batch of each stream."""

    number: int = 0
    through: dict[str, int] = field(default_factory=dict)
    folders: list[Folder] = field(default_factory=list)


@dataclass(frozen=True)
class YearFiles:
    """How many data files a year had before a merge and has after it."""

    year: int
    before: int
    after: int


def _children(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """Names and sizes of what lies in a folder; none if it doesn't exist."""
    if not folder_exists(spark, path):
        return []
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    found = folder.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(folder)
    return sorted((f.getPath().getName(), f.getLen()) for f in found)


def _year_folders(spark: SparkSession, table: str, parent: str) -> list[Folder]:
    found = []
    for name, _ in _children(spark, f"{table}/{parent}"):
        if name.startswith("year="):
            sizes = [size for file, size in _children(spark, f"{table}/{parent}/{name}") if file[0] not in "._"]
            found.append(Folder(f"{parent}/{name}", int(name[5:]), len(sizes), sum(sizes)))
    return found


def _latest_list(spark: SparkSession, table: str) -> FileList:
    names = [name for name, _ in _children(spark, f"{table}/{LISTS}") if name[0] not in "._"]
    if not names:
        return FileList()
    raw = json.loads(spark.read.text(f"{table}/{LISTS}/{names[-1]}").first()[0])
    return FileList(raw["number"], raw["through"], [Folder(**f) for f in raw["folders"]])


def _batches(spark: SparkSession, table: str) -> list[tuple[str, str, int]]:
    """Folder, stream and number of every batch in the table."""
    prefix = BATCH_COLUMN + "="
    names = [name for name, _ in _children(spark, table) if name.startswith(prefix)]
    return [(name, *_origin(name[len(prefix) :])) for name in names]


def _origin(batch: str) -> tuple[str, int]:
    stream, number = batch.rsplit("-", 1)
    return stream, int(number)


def _later(batches: list[tuple[str, str, int]], current: FileList) -> list[str]:
    return [name for name, stream, number in batches if number > current.through.get(stream, -1)]


def _read(spark: SparkSession, table: str, paths: list[str]) -> DataFrame:
    """The rows in folders of the table, merged ones and batches."""
    parts = []
    for base, chosen in (
        (f"{table}/{MERGED}", [p for p in paths if p.startswith(MERGED)]),
        (table, [p for p in paths if not p.startswith(MERGED)]),
    ):
        if chosen:
            reader = spark.read.schema(STREAM_TABLE_SCHEMA).option("basePath", base)
            parts.append(reader.parquet(*(f"{table}/{p}" for p in chosen)).select(*INGESTED_SCHEMA.fieldNames()))
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], INGESTED_SCHEMA)


def read_current(spark: SparkSession, table_dir: str) -> DataFrame:
    """The typed table that ingest streams feed, from as few files as its merges allow."""
    table = table_dir.rstrip("/")
    current = _latest_list(spark, table)
    return _read(spark, table, [f.path for f in current.folders] + _later(_batches(spark, table), current))


def _to_merge(folders: list[Folder], target: int) -> tuple[list[Folder], int]:
    """Which of a year's folders to merge and into how many files; none if that saves no file."""
    if sum(f.bytes for f in folders) > target:
        folders = [f for f in folders if f.bytes < f.files * target / 2]
    wanted = math.ceil(sum(f.bytes for f in folders) / target)
    return (folders, wanted) if sum(f.files for f in folders) > wanted else ([], 0)


def merge_files(spark: SparkSession, table_dir: str, target_bytes: int = TARGET_BYTES) -> list[YearFiles]:
    """Merge the small files of the typed table at ``table_dir``; returns each year's number of files.

    A year that fits into one file of ``target_bytes`` keeps one, a larger one
    at most about two for each ``target_bytes``. Years without files to merge
    stay as they are, and if there are none, nothing is written. Streams may go
    on meanwhile; run one merge at a time.
    """
    table = table_dir.rstrip("/")
    current, batches = _latest_list(spark, table), _batches(spark, table)
    years = defaultdict(list)
    for folder in current.folders + [f for name in _later(batches, current) for f in _year_folders(spark, table, name)]:
        if folder.files:
            years[folder.year].append(folder)
    plans = {year: _to_merge(folders, target_bytes) for year, folders in sorted(years.items())}
    before = {year: sum(f.files for f in folders) for year, folders in sorted(years.items())}
    merged = [f for folders, _ in plans.values() for f in folders]
    if not merged:
        return [YearFiles(year, n, n) for year, n in before.items()]

    parent = f"{MERGED}/{BATCH_COLUMN}=merge-{uuid.uuid4().hex}"
    # Each file is one task: the year's files are numbered from `first`, and a row's place follows from its key.
    slots, first = [], 0
    for year, (_, files) in plans.items():
        if files:
            slots += [F.lit(year), F.struct(F.lit(first).alias("first"), F.lit(files).alias("files"))]
            first += files
    slot = F.create_map(*slots)[F.col("year")]
    place = slot["first"] + F.pmod(F.xxhash64("file_name", "line_no"), slot["files"]).cast("int")
    rows = _read(spark, table, [f.path for f in merged]).repartitionById(first, place)
    rows.sortWithinPartitions("year", "country_or_area").write.partitionBy("year").parquet(f"{table}/{parent}")

    replaced = {f.path for f in merged}
    kept = [f for folders in years.values() for f in folders if f.path not in replaced]
    through = dict(current.through)
    for _, stream, number in batches:
        through[stream] = max(number, through.get(stream, -1))
    new = FileList(current.number + 1, through, kept + _year_folders(spark, table, parent))
    _publish_list(spark, table, new)
    after = defaultdict(int)
    for folder in new.folders:
        after[folder.year] += folder.files
    return [YearFiles(year, n, after[year]) for year, n in before.items()]


def _publish_list(spark: SparkSession, table: str, files: FileList) -> None:
    """Make ``files`` the latest list with one rename."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    draft, final = path(f"{table}/_staging/{uuid.uuid4().hex}"), path(f"{table}/{LISTS}/{files.number:010d}")
    store = final.getFileSystem(spark._jsc.hadoopConfiguration())
    spark.createDataFrame([(json.dumps(asdict(files)),)], "value string").coalesce(1).write.text(draft.toString())
    make_folder(spark, f"{table}/{LISTS}")
    if store.exists(final) or not store.rename(draft, final):
        raise RuntimeError(f"another merge of {table} came first; nothing was changed")


def replaced_folders(spark: SparkSession, table_dir: str) -> list[str]:
    """Folders of batches and merges that the latest list no longer needs."""
    table = table_dir.rstrip("/")
    current = _latest_list(spark, table)
    batches = _batches(spark, table)
    later, needed = set(_later(batches, current)), {f.path for f in current.folders}
    parents = [name for name, _, _ in batches if name not in later]
    parents += [f"{MERGED}/{name}" for name, _ in _children(spark, f"{table}/{MERGED}")]
    return [f"{table}/{f.path}" for parent in parents for f in _year_folders(spark, table, parent) if f.path not in needed]
