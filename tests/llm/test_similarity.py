"""Near-duplicate groups, repeated passages, components and top-k search against brute force."""

import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from tradelens.llm import near_duplicates as nd
from tradelens.llm.components import smallest_reachable
from tradelens.llm.texts import joint_runs
from tradelens.llm.top_products import sparse_rows, top_inner_products


def _components(nodes, links):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_smallest_reachable(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(40)] + [(rng.randrange(100, 200), rng.randrange(100, 200)) for _ in range(60)] + [(7, 7)]
    links += [(300, i) for i in range(301, 340)]  # one node with many links
    df = spark.createDataFrame(links + links[:5] + [(None, 4)], "a long, b long")
    got = {r.node: r.root for r in smallest_reachable(df).collect()}
    want = _components({n for p in links for n in p}, links)
    assert got == {n: r for n, r in want.items() if n != r}
    assert smallest_reachable(df.where("a < 0")).count() == 0


@pytest.mark.parametrize("crowd,leaf", [(nd.CROWD, nd.LEAF), (nd.CROWD, 20), (50, 20)])
def test_close_fingerprints_are_linked(spark, monkeypatch, crowd, leaf):
    monkeypatch.setattr(nd, "CROWD", crowd)
    monkeypatch.setattr(nd, "LEAF", leaf)
    rng = random.Random(5)
    points = [rng.getrandbits(64) for _ in range(200)] + [rng.getrandbits(48) for _ in range(200)]  # many with one part alike
    for _ in range(200):  # neighbours up to four bits away, some of neighbours
        bits = rng.sample(range(64), rng.randrange(1, 5))
        points.append(rng.choice(points) ^ sum(1 << b for b in bits))
    points = sorted(set(points))
    signed = np.array(points, dtype=np.uint64).view(np.int64).tolist()
    df = spark.createDataFrame(list(zip(signed, range(len(points)))), "fingerprint long, node long")
    near = [(i, j) for i in range(len(points)) for j in range(i) if (points[i] ^ points[j]).bit_count() <= 3]
    want = _components(range(len(points)), near)
    got = {r.node: r.root for r in smallest_reachable(nd.close_pairs(df, 3)).collect()}
    assert {n: got.get(n, n) for n in range(len(points))} == want


@pytest.mark.parametrize("size", [10**5, 10**7])
def test_copies_of_a_fingerprint_do_not_grow(spark, size):
    points = spark.range(size).select(F.xxhash64("id").alias("fingerprint"), F.col("id").alias("node"))
    assert nd.buckets(points, 3).count() == 4 * size


def test_joint_runs_keep_runs_whole():
    rng = np.random.default_rng(1)
    keys = np.sort(rng.integers(0, 60, 1000))
    cuts = [0, 0, 1, 130, 131, 700, 1000]
    batches = [pa.RecordBatch.from_arrays([pa.array(keys[a:b])], names=["k"]) for a, b in zip(cuts, cuts[1:])]
    for least in (1, 40, 5000):
        parts = [g["k"] for g in joint_runs(batches, ["k"], least)]
        assert np.concatenate(parts).tolist() == keys.tolist()
        assert all(a[-1] != b[0] for a, b in zip(parts, parts[1:])) and all(len(p) >= least for p in parts[:-1])


def test_near_duplicate_groups_with_odd_rows(spark):
    rows = [(5, "a b c d"), (3, "A B C D"), (9, None), (8, ""), (7, "other words are here now"), (None, "a b c d"), (5, "a b c d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("fingerprint", F.lit("own column"))
    got = {(r.doc_id, r.component_id) for r in nd.near_duplicate_groups(docs).collect()}
    assert got == {(5, 3), (3, 3), (9, 8), (8, 8), (7, 7), (None, 3)}
    assert nd.near_duplicate_groups(docs.limit(0)).count() == 0


def _words(rng, n):
    return [f"{rng.choice('abcdefgh')}{rng.randrange(5000)}" for _ in range(n)]


def test_top_inner_products(spark):
    rng = np.random.default_rng(4)
    vectors = [(i, rng.integers(-3, 4, 6).astype(float).tolist()) for i in range(70)]
    odd = [(100, None), (101, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (102, [float("nan")] * 6), (103, [float("inf")] * 6), (None, [1.0] * 6), (104, []), vectors[3]]
    df = spark.createDataFrame(vectors + odd, "vec_id long, v array<double>")
    rows = sparse_rows(df, "vec_id", "v", scale=1)
    found = top_inner_products(rows.where("id % 10 = 0"), rows, k=5, query_block=3, candidate_block=16).collect()
    full = dict(vectors) | {104: [0.0] * 6}
    for q in range(0, 70, 10):
        scores = sorted((-int(np.dot(full[q], v)), i) for i, v in full.items() if i != q)[:5]
        got = sorted((r["rank"], r["id"], r["score"]) for r in found if r.query_id == q)
        assert got == [(n + 1, i, -s) for n, (s, i) in enumerate(scores)]
    assert top_inner_products(rows.limit(0), rows).count() == 0
    one = rows.where("id in (1, 2)")
    assert top_inner_products(one, one, k=5).count() == 2
