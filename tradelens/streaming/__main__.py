"""Command line for the streams.

    python -m tradelens.streaming ingest SOURCE TABLE REJECTED CHECKPOINT [--once] [--max-files N] [--max-file-age AGE]
    python -m tradelens.streaming report NAME TABLE RESULT CHECKPOINT [--once]
    python -m tradelens.streaming merge TABLE [--file-mb N]

``--once`` processes what is there and stops (for scheduled runs); otherwise
the query keeps polling until it is stopped. Restarting with the same
checkpoint resumes where the last run stopped. ``merge`` merges the table's
small files and prints each year's number of files before and after.
"""

from __future__ import annotations

import argparse
import sys

from tradelens.session import build_session
from tradelens.streaming import STREAM_REPORTS, start_ingest_stream, start_report_stream
from tradelens.streaming.ingest import ANY_AGE
from tradelens.streaming.merge import TARGET_BYTES, merge_files


def main(argv: list[str]) -> int:
    parser = argparse.ArgumentParser(prog="python -m tradelens.streaming")
    sub = parser.add_subparsers(dest="command", required=True)
    ingest = sub.add_parser("ingest")
    for name in ("source", "table", "rejected", "checkpoint"):
        ingest.add_argument(name)
    ingest.add_argument("--max-files", type=int, default=1000)
    ingest.add_argument("--once", action="store_true")
    ingest.add_argument("--max-file-age", default=ANY_AGE, help="skip files older than this, such as 400d")
    report = sub.add_parser("report")
    report.add_argument("name", choices=sorted(STREAM_REPORTS))
    for name in ("table", "result", "checkpoint"):
        report.add_argument(name)
    report.add_argument("--once", action="store_true")
    merge = sub.add_parser("merge")
    merge.add_argument("table")
    merge.add_argument("--file-mb", type=int, default=TARGET_BYTES >> 20, help="size to aim at for each file")
    args = parser.parse_args(argv)

    spark = build_session(f"tradelens-stream-{args.command}")
    if args.command == "merge":
        for year in merge_files(spark, args.table, args.file_mb << 20):
            print(f"{year.year}\t{year.before}\t{year.after}")
        return 0
    if args.command == "ingest":
        query = start_ingest_stream(
            spark, args.source, args.table, args.rejected, args.checkpoint,
            max_files_per_trigger=args.max_files, available_now=args.once, max_file_age=args.max_file_age,
        )
    else:
        query = start_report_stream(
            spark, args.name, args.table, args.result, args.checkpoint, available_now=args.once
        )
    query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
