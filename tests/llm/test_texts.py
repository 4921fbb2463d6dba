"""Tokens, packing, token files, language, quality, mixing, URL rules and quotations."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tradelens.llm import language, mixing, packing, quality, token_files
from tradelens.llm.boosting import fit_forest
from tradelens.llm.quotations import link_quotations
from tradelens.llm.texts import word_lists
from tradelens.llm.url_rules import judge_urls
from tradelens.llm.vocabulary import WordEncoder, default_tokenizer

# Made-up texts: special tokens as text, odd letters and white space, long runs.
ODD = [
    "It's IT'S a.,b don't, x<|endoftext|>. <|ENDOFTEXT|> 12.5, ²", "ΑΣ ΟΔΟΣ. İstanbul É e\u0301, ß.", "a\x1cb \x85q\u00a0r", "漢字, かな", "", " \n\t",
    "word " * 3000, "x" * 5000, "of%%% été.*** İ% İa., \u017f'' 12.5.. e\u0301;; 漢字!! …. '' don't'",
]


def test_word_encoder_equals_whole_texts():
    encoder = WordEncoder(default_tokenizer(), max_words=20)
    for text in ODD + ODD[:3]:
        want = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text.encode()), "<u4").tolist() == want, text[:40]
    assert encoder.encode(None) == b""


def test_words_are_encoded_without_their_punctuation():
    encoder = WordEncoder(default_tokenizer())
    encoder.encode("of%%% été!!".encode())
    assert {"of", "%%%", "été", "!!"} <= {word.decode() for word in encoder.recent}


def test_word_lists_cover_the_text():
    raw = b" a bb\x0bccc  \n d" * 50 + b"e" * 40
    assert sum(word_lists(raw, 16), []) == raw.split()


@pytest.mark.parametrize("n", [0, 1, 30, 5000])
def test_packing_plan_fits(n):
    rng = np.random.default_rng(n)
    lengths = np.clip(np.exp(rng.normal(5, 1.2, n)).astype(int), 1, 1000)
    counts = np.bincount(lengths, minlength=1001)
    plan = packing.PackingPlan(counts, 1000)
    length = np.repeat(np.arange(1001), counts)
    number = np.concatenate([np.arange(c) for c in counts])
    if n:
        sequence, offset = plan.places(length, number)
        ends = {}
        for s, o, k in sorted(zip(sequence.tolist(), offset.tolist(), length.tolist())):
            assert o == ends.get(s, 0)
            ends[s] = o + k
        assert max(ends.values()) <= 1000 and len(ends) == plan.sequences
        assert plan.sequences <= 1.02 * lengths.sum() / 1000 + 1


def _docs(spark):
    rows = list(enumerate([*ODD, None, *ODD[:2]]))
    return spark.createDataFrame(rows, "doc_id long, text string").withColumn("length", F.lit("own column"))


def test_pieces_are_packed_whole(spark):
    pieces = packing.token_pieces(_docs(spark), default_tokenizer(), 512)
    rows = packing.pack_pieces(pieces, 512).orderBy("doc_id", "piece").collect()
    encoder, by_doc = WordEncoder(default_tokenizer()), {}
    for r in rows:
        assert r.start == len(by_doc.get(r.doc_id, b"")) // 4 and r.length == len(r.ids) // 4 <= 512
        by_doc[r.doc_id] = by_doc.get(r.doc_id, b"") + r.ids
    end = (1).to_bytes(4, "little")
    assert by_doc == {r.doc_id: encoder.encode(r.text.encode() if r.text else None) + end for r in _docs(spark).collect()}
    taken = Counter((r.sequence_id, r.offset + i) for r in rows for i in range(r.length))
    assert max(taken.values()) == 1
    assert packing.pack_pieces(pieces.limit(0), 512).count() == 0


def test_token_files_round_trip(spark, run_dir):
    docs = _docs(spark).repartition(3).union(_docs(spark).where("doc_id = 0").withColumn("doc_id", F.lit(None).cast("long")))
    folder = f"file://{run_dir}/tokens"
    token_files.write_token_files(docs, folder, default_tokenizer())
    rows = sorted(token_files.read_token_files(spark, folder).collect())
    encoder, start = WordEncoder(default_tokenizer()), 0
    texts = {r.doc_id: r.text for r in _docs(spark).collect()}
    assert [r.doc_id for r in rows] == sorted(texts)
    for r in rows:
        want = encoder.encode((texts[r.doc_id] or "").encode()) + (1).to_bytes(4, "little")
        assert (r.start, r.n_tokens, zlib.crc32(r.ids)) == (start, len(want) // 4, zlib.crc32(want))
        start += r.n_tokens
    token_files.write_token_files(docs.limit(0), folder + "-empty", default_tokenizer())
    assert token_files.read_token_files(spark, folder + "-empty").count() == 0


def test_language_on_held_out_texts(spark):
    rng = random.Random(1)
    parts = {"aa": ["ka", "ri", "mo"], "bb": ["sch", "ung", "ei"], "cc": ["éa", "oux", "ment"]}
    rows = [(i, " ".join("".join(rng.choices(parts[k], k=3)) for _ in range(6)), k) for i, k in enumerate(sorted(parts) * 40)]
    docs = spark.createDataFrame(rows + [(900, None, "aa"), (901, "kari", None), (902, "12 !?", "dd")], "doc_id long, text string, lang string")
    model = language.fit_language_model(docs.where("doc_id % 5 <> 1 or doc_id > 800"), buckets=4096)
    assert model.languages == ["aa", "bb", "cc"]
    got = {r.doc_id: (r.lang_pred, r.score) for r in language.predict_languages(docs, model).collect()}
    assert all(got[i][0] == k for i, _, k in rows)
    assert got[900] == got[902] == ("und", 0.0) and all(0 <= s <= 1 for _, s in got.values())
    empty = language.fit_language_model(docs.limit(0))
    assert {r.lang_pred for r in language.predict_languages(docs, empty).collect()} == {"und"}


def test_ngrams_do_not_depend_on_the_window(monkeypatch):
    text = "Some words, and 12 more - words é " * 9
    whole = np.sort(np.concatenate(list(language.gram_buckets(text, 999))))
    monkeypatch.setattr(language, "WINDOW", 7)
    assert np.array_equal(np.sort(np.concatenate(list(language.gram_buckets(text, 999)))), whole)


def test_text_statistics_match_their_definition():
    rng = random.Random(6)
    texts = [" ".join(rng.choices(["a", "b#", "cé", "d|", "\n", "x\u00a0y"], k=rng.randrange(60))) for _ in range(200)] + ODD
    for text in texts:
        words = re.findall("[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        covered = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(5)}
        lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0D]", x)]
        want = [len(words), len("".join(words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)]
        assert quality.text_statistics(text.encode())[0] == want, text
    assert quality.text_statistics(None)[0] == [0] * 5


def test_forest_learns_and_keeps_directions():
    rng = np.random.default_rng(0)
    x = rng.random((2000, 3))
    y = ((x[:, 0] > 0.4) ^ (rng.random(2000) < 0.05)).astype(float)
    forest = fit_forest(x[:1500], y[:1500], [1, -1, 0])
    assert ((forest.probability(x[1500:]) > 0.5) == y[1500:]).mean() > 0.9
    grid = np.linspace(-1, 2, 50)
    for feature, sign in ((0, 1), (1, -1)):
        rows = np.repeat(x[:20], 50, axis=0)
        rows[:, feature] = np.tile(grid, 20)
        assert (sign * np.diff(forest.probability(rows).reshape(20, 50)) >= -1e-12).all()
    assert fit_forest(np.zeros((0, 3)), np.zeros(0), [0, 0, 0]).probability(x[:2]).tolist() == [0.5, 0.5]


def test_quality_drops_junk_and_keeps_prose(spark):
    rng = random.Random(8)
    prose = [" ".join("".join(rng.choices("abcdefg", k=5)) for _ in range(40)) for _ in range(80)]
    rows = [(i, t if i % 2 else t.replace(" ", "### ")) for i, t in enumerate(prose)] + [(90, None), (91, "few words")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)] + [(None, 1), (3, None)], "doc_id long, quality int")
    docs = docs.withColumns({"quality": F.lit("own column"), "score": F.lit(1)})
    got = {r.doc_id: r.kept for r in quality.judge_quality(docs, quality.fit_quality(docs, labels)).collect()}
    assert got == {i: bool(i % 2) for i in range(80)} | {90: False, 91: False}


def test_raking_meets_reachable_targets():
    cells = pd.DataFrame({"s": ["a", "a", "b", "b"], "l": ["x", "y", "x", "y"], "tokens": [800, 300, 200, 900]})
    take = mixing.rake(cells, {"s": pd.Series({"a": 0.5, "b": 0.5}), "l": pd.Series({"x": 0.4, "y": 0.6})}, 1000)
    assert np.allclose([take[:2].sum(), take[[0, 2]].sum()], [500, 400], atol=1) and (take <= cells["tokens"]).all()


def test_mixture_takes_what_the_targets_allow():
    cells = pd.DataFrame({"s": list("aabbc"), "l": list("xyxyx"), "tokens": [4000, 4000, 1000, 1000, 1]})
    targets = {"s": pd.Series({"a": 0.5, "b": 0.495, "c": 0.005}), "l": pd.Series({"x": 0.5, "y": 0.5})}
    total = mixing.reachable_total(cells, targets)
    assert 4000 <= total <= 4100  # all of b, though c can't give its share
    gaps = mixing.gaps(cells, mixing.rake(cells, targets, total), targets)
    assert gaps["s"] < 0.02 and gaps["l"] < 0.01
    assert mixing.reachable_total(cells, {"l": pd.Series({"x": 5001 / 10001, "y": 5000 / 10001})}) == 10001


def test_rows_without_an_id_are_sampled_by_their_text(spark):
    rows = [(None, f"text {i}", "a", "x", 1) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, tokens int")
    found = mixing.mix_documents(docs, default_tokenizer(), keep=0.5).collect()
    assert len(found) == 200 and 60 < sum(r.sampled for r in found) < 140


def test_topics_come_from_all_documents(spark):
    rare = F.when(F.col("id") == 2, "quarterly copper exports").when(F.col("id") == 7, "violins play softly tonight")
    texts = rare.otherwise("the cat sat on the mat").alias("text")
    docs = spark.range(20000).select(F.col("id").alias("doc_id"), texts, F.lit("s").alias("source"), F.lit("en").alias("lang"))
    found = mixing.mix_documents(docs, default_tokenizer())
    topics = found.groupBy("topic").agg(F.count("*").alias("n"), F.min("doc_id").alias("first")).collect()
    assert sorted((r["n"], r["first"]) for r in topics) == [(1, 2), (1, 7), (19998, 0)]


def test_mixing_samples_towards_the_targets(spark):
    rows = [(i, f"some text {i}", "big" if i % 10 else "small", "en" if i % 3 else None) for i in range(3000)]
    docs = spark.createDataFrame(rows + [(9000, None, "big", "en")], "doc_id long, text string, source string, lang string")
    found = mixing.mix_documents(docs, default_tokenizer(), keep=0.1, targets={"source": {"big": 0.5, "small": 0.5}}).toPandas()
    assert len(found) == 3001 and found.probability.between(0, 1).all()
    sampled = found[found.sampled]
    assert abs(sampled.tokens.sum() / found.tokens.sum() - 0.1) < 0.03
    assert abs(sampled[sampled.source == "small"].tokens.sum() / sampled.tokens.sum() - 0.5) < 0.1
    assert mixing.mix_documents(docs.limit(0), default_tokenizer()).count() == 0


def test_url_rules(spark):
    rules = spark.createDataFrame(
        [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/ab", "block"), (None, "/", "block")],
        "host string, path string, verdict string",
    )
    urls = {
        "http://a.Example.com/en/1": ("example.com/en/", "block"), "https://www.example.com/en/x?y": ("www.example.com/en/", "allow"),
        "http://badexample.com/en/": ("com/", "allow"), "http://x.net/es/abc/d": ("net/es/ab", "block"), "http://x.net/es/a": (None, "allow"),
        "http://x.com": (None, "allow"), "http://x.com?a://b.net/es/ab": (None, "allow"), "no scheme.com/": (None, "allow"), None: (None, "allow"),
        "http://" + "a." * 3000 + "com/" + "b/" * 3000: ("com/", "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate([*urls, *urls])], "page_id long, url string, verdict string")
    found = judge_urls(pages, rules).collect()
    want = [*urls.values()] * 2
    assert len(found) == len(want) and all((r.rule, r.verdict) == want[r.page_id] for r in found)
    assert {(r.host, r.path) for r in found if r.page_id in (7, 8)} == {("", "")}
    plan = judge_urls(pages, rules)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_quotations_rebuild_conversations(spark):
    # Made-up messages of two conversations that start with the same words.
    rows = [
        (1, "Hello all"), (2, "> Hello all\nFine, thanks"), (3, ">> Hello  ALL\n> Fine, thanks\nGood to hear"), (4, "Hello all"),
        (5, "> Hello all\nSecond answer"), (6, "> never written\nLost quote"), (7, None), (8, ""), (2, "> Hello all\nFine, thanks"),
        (9, "> > > Hello all\n> > Fine, thanks\n> Good to hear\nLast\n\n> Good to hear\nreally"), (None, "no id"),
    ]
    found = link_quotations(spark.createDataFrame(rows, "message_id long, text string")).collect()
    got = {r.message_id: (r.conversation_id, r.depth, r.answers) for r in found}
    assert got == {
        1: (1, 0, None), 2: (1, 1, 1), 3: (1, 2, 2), 9: (1, 3, 3), 4: (4, 0, None), 5: (4, 1, 4), 6: (6, 0, None), 7: (7, 0, None), 8: (8, 0, None),
    }
    assert {r.message_id: r.text for r in found}[9].split() == ["Last", "really"]
    assert [r.message_id for r in found] == [1, 2, 3, 9, 4, 5, 6, 7, 8]
    assert link_quotations(spark.createDataFrame([], "message_id long, text string")).count() == 0


def test_replies_may_quote_parts_of_a_message(spark):
    # Made-up messages.
    rows = [
        (1, "Dear all,\nthe meeting moves\nto Friday.\n\nWho brings cake?\nWho brings tea?"), (2, "Dear all,\nanother matter"),
        (3, "> Who brings cake?\nI do.\n> Who brings tea?\nNot me."), (4, "> Dear all,\n> the meeting moves to Friday.\nFine"),
        (5, "> Not me.\nThen I will."),
    ]
    found = link_quotations(spark.createDataFrame(rows, "message_id long, text string")).collect()
    assert {r.message_id: (r.conversation_id, r.answers) for r in found} == {1: (1, None), 2: (2, None), 3: (1, 1), 4: (1, 1), 5: (1, 3)}


def test_equal_answers_in_threads_that_overlap(spark):
    # Made-up messages of two threads, sent in turns.
    rows = [
        (1, "Shall we meet?"), (2, "Is the report done?"), (3, "> Shall we meet?\nThanks"), (4, "> Is the report done?\nThanks"),
        (5, "> > Shall we meet?\n> Thanks\nSee you"), (6, "Good\n> Thanks\n> > Shall we meet?"), (7, "> > Is the report done?\n> Thanks\nBye"),
        (8, "> Thanks\nWelcome"),
    ]
    found = link_quotations(spark.createDataFrame(rows, "message_id long, text string")).collect()
    assert {r.message_id: r.answers for r in found} == {1: None, 2: None, 3: 1, 4: 2, 5: 3, 6: 3, 7: 4, 8: 4}


def test_long_threads_lead_back_to_their_first_message(spark):
    # Made-up threads of 1 to 40 messages, each quoting the one before it.
    rows = [(100 * t + i, (f"> {t} says {i - 1}\n" if i else "") + f"{t} says {i}") for t in (1, 2, 5, 40) for i in range(t)]
    found = link_quotations(spark.createDataFrame(rows, "message_id long, text string")).collect()
    assert sorted((r.message_id, r.conversation_id, r.depth) for r in found) == sorted((m, m // 100 * 100, m % 100) for m, _ in rows)


def test_long_quotation_marks_and_a_line_in_every_thread(spark):
    """One line of all marks, and threads with ids far apart that all begin with the same words."""
    marks = [(1, "Start here"), (2, ">" * 200_000 + " x\n> Start here\nYes")]
    threads = [(m, t) for n in range(1, 300) for m, t in ((n << 40, "Hello all"), ((n << 40) + 1, f"> Hello all\nreply {n}"))]
    found = {r.message_id: r for r in link_quotations(spark.createDataFrame(marks + threads, "message_id long, text string")).collect()}
    assert found[2].answers == 1 and found[2].text == "Yes"
    assert all(found[m + 1].answers == m for m, t in threads if t == "Hello all")
