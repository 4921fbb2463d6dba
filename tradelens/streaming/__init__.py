"""Structured Streaming: continuous ingest of landed files and live reports."""
from tradelens.streaming.merge import merge_files, read_current

__all__ = [
    "merge_files",
    "read_current",
]
