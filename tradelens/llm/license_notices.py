"""License phrases and short license notices in documents, small changes allowed.

Texts are compared as lower-cased words with single spaces, so line breaks,
comment signs and punctuation don't matter. Phrases must stand there word for
word. A notice may differ in a few characters: it is cut into one piece more
than the differences allowed, so every acceptable copy has at least one piece
unchanged. Where a piece is found and enough of the rest is near, the regex
library looks for the whole notice with bounded errors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Label by phrase; a phrase counts wherever its words stand in a row.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Sentences by which licenses are usually declared, with their labels.
NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under the apache license version 2 0": "apache",
    "you may not use this file except in compliance with the license": "apache",
    "licensed under the gnu general public license": "gpl",
    "you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "you can redistribute it and or modify it under the terms of the gnu lesser general public license": "lgpl",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "licensed under cc by 4 0": "cc-by",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under cc by nd 4 0": "cc-by-nd",
    "licensed under cc by nc sa 4 0": "cc-by-nc-sa",
    "licensed under cc by nc nd 4 0": "cc-by-nc-nd",
    "licensed under a creative commons attribution": "cc-by",
    "this is free and unencumbered software released into the public domain": "unlicense",
}

MAX_ERRORS = 5  # the search for a notice takes about three times as long with each more

_WORD_BYTES = {*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(0x80, 0x100)}
_TO_WORDS = bytes(b if b in _WORD_BYTES else 0x20 for b in bytes(range(256)).lower())


def plain_words(raw: bytes | None) -> bytes:
    """The words of a UTF-8 text, A-Z lower-cased, with one space before, between and after them.

    Words are runs of ASCII letters, digits and all characters beyond ASCII.
    """
    text = b" " + (raw or b"").translate(_TO_WORDS) + b" "
    while b"  " in text:
        text = text.replace(b"  ", b" ")
    return text


def places(text: bytes, part: bytes) -> Iterator[int]:
    """Where ``part`` begins in ``text``, overlapping places included."""
    at = text.find(part)
    while at >= 0:
        yield at
        at = text.find(part, at + 1)


@dataclass(frozen=True)
class Notice:
    """A notice to search for with up to ``errors`` inserted, deleted or replaced characters."""

    text: bytes
    label: str
    errors: int

    @cached_property
    def pattern(self) -> regex.Pattern:
        return regex.compile(b"(?:" + regex.escape(self.text) + b"){e<=%d}" % self.errors, regex.BESTMATCH)

    def pieces(self, n: int) -> list[tuple[int, bytes]]:
        """The notice cut into ``n`` pieces of about the same length, with their offsets."""
        cuts = [len(self.text) * i // n for i in range(n + 1)]
        return [(lo, self.text[lo:hi]) for lo, hi in zip(cuts, cuts[1:])]

    @cached_property
    def seeds(self) -> list[tuple[int, bytes]]:
        return self.pieces(self.errors + 1)

    @cached_property
    def details(self) -> list[bytes]:
        """Smaller pieces, of which a copy lacks at most one for each error."""
        return [piece for _, piece in self.pieces(3 * self.errors + 1)]

    def matches(self, text: bytes) -> set[tuple[int, int, int]]:
        """``(errors, start, end)`` of the best copy around every place with an unchanged piece."""
        # Where the notice begins, give or take the errors.
        starts = {at - offset for offset, piece in self.seeds for at in places(text, piece)}
        found = set()
        for start in starts:
            low = max(0, start - self.errors)
            around = text[low : start + len(self.text) + self.errors]
            if sum(piece not in around for piece in self.details) <= self.errors and (match := self.pattern.search(around)):
                found.add((sum(match.fuzzy_counts), low + match.start(), low + match.end()))
        return found


def best_apart(matches: list[tuple[int, int, int, Notice]]) -> list[tuple[int, int, int, Notice]]:
    """Of matches that overlap, the one with the fewest errors and then the longest; in text order."""
    kept: list[tuple[int, int, int, Notice]] = []
    group: list[tuple[int, int, int, Notice]] = []
    end = -1

    def settle() -> None:
        taken: list[tuple[int, int, int, Notice]] = []
        for m in sorted(group, key=lambda m: (m[0], m[1] - m[2], m[1], m[3].label)):
            if all(m[2] <= t[1] or t[2] <= m[1] for t in taken):
                taken.append(m)
        kept.extend(sorted(taken, key=lambda m: m[1]))

    for match in sorted(matches, key=lambda m: m[1:3]):
        if match[1] >= end:
            settle()
            group = []
        group.append(match)
        end = max(end, match[2])
    settle()
    return kept


def scan(raw: bytes | None, phrases: dict[bytes, str], notices: list[Notice]) -> tuple[int, list[dict]]:
    """The number of words in a text and its findings in order; see :func:`find_licenses`."""
    text = plain_words(raw)
    found = [(at + 1, at + len(p) - 1, label, "phrase", 1.0) for p, label in phrases.items() for at in places(text, p)]
    fuzzy = [(*m, notice) for notice in notices for m in notice.matches(text)]
    found += [(lo, hi, n.label, "notice", 1 - errors / len(n.text)) for errors, lo, hi, n in best_apart(fuzzy)]
    spans, at, word = [], 0, -1
    for lo, hi, label, kind, similarity in sorted(found):
        # A match may begin with the space before its first word or end with the one after its last.
        lo, hi = lo + (text[lo : lo + 1] == b" "), hi - (text[hi - 1 : hi] == b" ")
        word, at = word + text.count(b" ", at, lo), lo
        spans.append(
            {"label": label, "kind": kind, "first_word": word, "last_word": word + text.count(b" ", lo, hi), "similarity": similarity}
        )
    return text.count(b" ") - 1, spans


SPAN = pa.struct(
    [("label", pa.string()), ("kind", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("similarity", pa.float64())]
)


def find_licenses(
    docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES, tolerance: float = 0.1
) -> DataFrame:
    """License phrases and notices in every whole text of ``(doc_id, text)``.

    Returns ``(doc_id, n_words, found)``, one row for each input row. ``found``
    lists ``(label, kind, first_word, last_word, similarity)`` in text order;
    kind is ``phrase`` or ``notice``, words count from 0. Every place of a phrase
    is listed. A notice may differ in ``tolerance`` of its characters, but
    in no more than ``MAX_ERRORS``; of notices that overlap, the closest counts.

    ``phrases`` and ``notices`` give labels by text. A null or empty text has no
    words and nothing found. Other columns are ignored.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        exact = {plain_words(p.encode()): label for p, label in phrases.items()}
        fuzzy = [(plain_words(n.encode())[1:-1], label) for n, label in notices.items()]
        wanted = [Notice(text, label, min(int(tolerance * len(text)), MAX_ERRORS)) for text, label in fuzzy]
        for batch in batches:
            counts, found = zip(*(scan(raw.as_py(), exact, wanted) for raw in batch.column(1))) if batch.num_rows else ((), ())
            columns = [batch.column(0), pa.array(counts, pa.int64()), pa.array(found, pa.list_(SPAN))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "found"])

    span = "struct<label: string, kind: string, first_word: bigint, last_word: bigint, similarity: double>"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        search, f"doc_id long, n_words long, found array<{span}>"
    )
