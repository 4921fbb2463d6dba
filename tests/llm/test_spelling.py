"""Spelling variants against a comparison of all pairs."""

import random
from collections import Counter

import pytest

from tradelens.llm import spelling
from tradelens.llm.spelling import spelling_variants, word_counts


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(counts):
    forms, sizes = {}, {}
    for w, n in counts.items():
        others = [o for o in counts if near(w, o)]
        sizes[w] = len(others)
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        forms[w] = best if best is not None and counts[best] >= 10 * n else None
    rows = {}
    for w, n in counts.items():
        root = w
        while forms[root]:
            root = forms[root]
        rows[w] = (n, sizes[w], forms[w], counts.get(forms[w]), root)
    return rows


@pytest.mark.parametrize("tile", [1 << 22, 60])
def test_variants_match_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(spelling, "TILE", tile)
    rng = random.Random(4)
    words = {"".join(rng.choice("abé") for _ in range(rng.randrange(1, 9))) for _ in range(250)}
    for _ in range(60):  # long words, some of them near each other
        word = "".join(rng.choice("abcdefghij") for _ in range(rng.randrange(15, 60)))
        at = rng.randrange(len(word))
        words |= {word, word[:at] + word[at + 1 :], word[:at] + "z" + word[at:], word[:at] + "z" + word[at + 1 :]}
    words |= {"a" * n for n in range(1, 30)} | {"", "𝄞clef", "clef"}
    counts = {w: rng.choice([1, 2, 10, 11, 100, 1000, 5000]) for w in sorted(words)}
    df = spark.createDataFrame([*counts.items(), (None, 5)], "word string, n long")
    got = {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in spelling_variants(df.repartition(5)).collect()}
    assert got == plain_variants(counts)


def test_words_of_texts(spark):
    texts = ["Straße STRASSE strasse", "ÉCOLE école-strasse9straße", None, "", "x" * 30_000 + " " + "x" * 30_000]
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n int")
    got = {r.word: r.n for r in word_counts(df, min_length=5, min_count=1).collect()}
    assert got == Counter(["straße"] * 2 + ["strasse"] * 3 + ["École", "école"] + ["x" * 30_000] * 2)
    assert word_counts(df.where("doc_id in (2, 3)")).isEmpty()
    assert spelling_variants(word_counts(df.where("doc_id > 9"))).isEmpty()
    assert spelling_variants(word_counts(df)).where("n_near > 0").isEmpty()
