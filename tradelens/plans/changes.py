"""What changed in the current trade table, published for the systems that follow it."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.plans.analyses import mark_restated
from tradelens.plans.lines import parse_all, sound_rows, with_kind
from tradelens.schema import TRADE_COLUMNS
from tradelens.session import staged

START = datetime(1970, 1, 1, tzinfo=timezone.utc)
PREFIX, MOMENT = "changes_", "%Y%m%dT%H%M%S%f"


def table_changes(lines: DataFrame, since: datetime) -> DataFrame:
    """Rows that came into the current trade table since a moment, and rows that left it.

    ``lines`` has file_name, line_no, value and file_time. ``change`` is
    ``added`` for rows that are in the table made from all files but not in the one
    made from files that landed before ``since``, and ``removed`` for the
    opposite. A row that landed since then and was already replaced is in neither.
    """
    rows = sound_rows(staged(parse_all(with_kind(lines))))
    marked = mark_restated(rows, restated_before=F.lit(since))
    before = (F.col("file_time") < F.lit(since)) & F.col("restated_before").isNull()
    after = F.col("restated_by").isNull()
    change = F.when(after & ~before, "added").when(before & ~after, "removed")
    return marked.select(change.alias("change"), "file_name", "line_no", *TRADE_COLUMNS).where(F.col("change").isNotNull())


def _published(spark: SparkSession, output: str) -> dict[datetime, tuple[datetime, str]]:
    """The finished runs below ``output``: where each started, and its end and path."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{output}/{PREFIX}*")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    runs = {}
    for name in (f.getPath().getName() for f in found or []):
        start, end = (datetime.strptime(t, MOMENT).replace(tzinfo=timezone.utc) for t in name[len(PREFIX) :].split("_"))
        runs[start] = end, f"{output}/{name}"
    return runs


def publish_changes(
    spark: SparkSession, lines: DataFrame, output: str, since: datetime | None = None, until: datetime | None = None
) -> str:
    """Publish the changes of one period in a folder of their own below ``output``; returns its path.

    Without ``since``, the period starts where the last finished run ended, or with
    the first file. It ends at ``until``, by default now; files that land later
    are left to the next run. Both are moments with a time zone. The folder
    appears with one rename, so a failed run has published nothing. Repeating a
    finished one returns its folder and publishes nothing again.
    """
    runs = _published(spark, output)
    since = since or max((end for end, _ in runs.values()), default=START)
    until = until or datetime.now(timezone.utc)
    if since in runs:
        return runs[since][1]
    if until < since:
        raise ValueError(f"the period ends at {until}, before it starts at {since}")
    names = "_".join(t.astimezone(timezone.utc).strftime(MOMENT) for t in (since, until))
    path = spark._jvm.org.apache.hadoop.fs.Path
    draft, final = path(f"{output}/_staging/{uuid.uuid4().hex}"), path(f"{output}/{PREFIX}{names}")
    table_changes(lines.where(F.col("file_time") < F.lit(until)), since).write.parquet(draft.toString())
    if not final.getFileSystem(spark._jsc.hadoopConfiguration()).rename(draft, final):
        raise RuntimeError(f"could not publish {final.toString()}")
    return final.toString()
