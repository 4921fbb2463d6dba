"""License notices against a brute-force search with edit distances. The texts are made up for the tests."""

import random
import re

from tradelens.llm.license_notices import MAX_ERRORS, NOTICES, PHRASES, Notice, find_licenses, plain_words, scan

EXACT = {plain_words(p.encode()): label for p, label in PHRASES.items()}


def closest(text, notice):
    """The fewest edits that turn some part of ``text`` into ``notice``."""
    row = [0] * (len(text) + 1)
    for i, c in enumerate(notice, 1):
        new = [i]
        for j, d in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (c != d)))
        row = new
    return min(row)


def changed(rng, text, edits):
    letters = list(text)
    for _ in range(edits):
        at = rng.randrange(len(letters))
        letters[at : at + 1] = rng.choice([[], [letters[at], "x"], ["q"]])
    return "".join(letters)


def test_every_close_notice_is_found():
    rng = random.Random(2)
    for text, label in NOTICES.items():
        notice = Notice(text.encode(), label, min(len(text) // 10, MAX_ERRORS))
        for edits in range(notice.errors + 3):
            raw = f"some words before {changed(rng, text, edits)} and after".encode()
            best = closest(raw, notice.text)
            found = notice.matches(raw)
            assert bool(found) == (best <= notice.errors), (text, raw)
            assert not found or min(found)[0] == best, (text, raw)


def test_words_and_phrases():
    texts = ["MIT License, mit\nlicense", "the GNU General-Public_License v3", "mitlicense permit license", "Été 2024 apache  license~x", "", None, "\n"]
    for text in texts:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        n, found = scan(text.encode() if text is not None else None, EXACT, [])
        want = sorted(
            (i, label) for p, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()
        )
        assert n == len(words)
        assert [(f["first_word"], f["label"]) for f in found] == want, text
        assert all(f["last_word"] - f["first_word"] in (1, 2) for f in found)


def test_spans_labels_and_odd_rows(spark):
    words = "word " * 70_000
    rows = [
        (1, "// Relesed under\n// the MIT license.", "x"),
        (2, words + "Licensed under CC BY-NC 4.0. " + words, "x"),
        (3, "Licensed under CC BY-SA 4.0", "x"),
        (3, None, None),
        (None, "no licence here", "x"),
    ]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_words string")
    got = {(r.doc_id, r.n_words): [tuple(f) for f in r.found] for r in find_licenses(df).collect()}
    assert [f[:4] for f in got[1, 5]] == [("mit", "notice", 0, 4), ("mit", "phrase", 3, 4)]
    assert 0.9 < got[1, 5][0][4] < 1
    assert got[2, 140_007] == [("cc-by-nc", "notice", 70_000, 70_006, 1.0)]
    assert got[3, 7] == [("cc-by-sa", "notice", 0, 6, 1.0)]
    assert got[3, 0] == got[None, 3] == []
    assert find_licenses(df.where("doc_id > 9")).isEmpty()
