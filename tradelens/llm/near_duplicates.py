"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

Documents with the same fingerprint are one point. Points within ``radius`` bits
of each other agree in at least one of ``radius`` + 1 parts of the fingerprint.
So every point is dealt to one bucket for each part, which takes the same number
of copies at any size of the corpus, and close pairs meet in a bucket.

A bucket is divided by a vantage-point tree: each node has a vantage point and a
distance, nearer points go left and farther ones right. By the triangle
inequality, two points within ``radius`` bits that fall on different sides both
lie within ``radius`` bits of the border, so copying the farther side's border
points to the left as well makes every close pair meet in a leaf. Leaves are
searched exhaustively. Each class of linked points is reported as links to its
smallest member, never as all pairs. The links of all buckets are joined into
components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tradelens.llm.components import smallest_reachable
from tradelens.llm.storage import stored
from tradelens.llm.texts import joint_runs, small_batches, word_lists

SEED = 42
LEAF = 2048  # points that are compared with each other directly
CROWD = 1 << 18  # points of a bucket that a task takes


def simhash(raw: bytes | None, shingle: int = 3) -> int:
    """The signed 64-bit fingerprint of a UTF-8 text.

    A-Z are lower-cased. A bit is 1 if more than half of the XXH64 hashes of
    the text's word shingles, repeats included, have it set. A text with fewer
    words is one shingle; one without words has fingerprint zero.
    """
    ones, total, tail = np.zeros(64, dtype=np.int64), 0, []
    for words in word_lists((raw or b"").lower()):
        words = tail + words
        parts = zip(*(words[i:] for i in range(shingle)))
        hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, parts), repeat(SEED)), dtype="<u8")
        total += len(hashes)
        for at in range(0, len(hashes), 1 << 15):
            bits = np.unpackbits(hashes[at : at + (1 << 15)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            ones += bits.sum(axis=0, dtype=np.int64)
        tail = words[len(words) - shingle + 1 :] if len(words) >= shingle else words
    if not total and tail:
        return int(np.uint64(xxh64_intdigest(b" ".join(tail), SEED)).view(np.int64))
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``(doc_id, fingerprint)`` of every whole text of ``(doc_id, text)``."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [simhash(raw.as_py(), shingle) for raw in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], names=["doc_id", "fingerprint"])

    return small_batches(docs).select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        compute, "doc_id long, fingerprint long"
    )


def distances(points: np.ndarray, vantage: np.uint64) -> np.ndarray:
    return np.bitwise_count(points ^ vantage)


def best_split(points: np.ndarray, radius: int) -> tuple[np.uint64, int] | None:
    """The vantage point and distance that leave the least work, or None if no split helps.

    The work of a side is taken as the square of its points. Candidates are a
    few points spread over the array.
    """
    best, least = None, 0.9 * len(points) ** 2
    for vantage in points[:: max(1, len(points) // 8)][:8]:
        below = np.cumsum(np.bincount(distances(points, vantage), minlength=65 + radius))
        left, right = below[radius : 64 + radius].astype(float), len(points) - below[:64].astype(float)
        work = left**2 + right**2
        at = int(work.argmin())
        if work[at] < least:
            best, least = (vantage, at), work[at]
    return best


def _scan(points: np.ndarray, nodes: np.ndarray, radius: int, out: list[tuple[np.ndarray, int]]) -> None:
    """Link each point to the smallest node of its class by growing one class after another."""
    order = np.argsort(nodes)
    points, nodes = points[order], nodes[order]
    # Most points have no other one near; they are told apart in bulk.
    blocks = (points[at : at + 128, None] ^ points for at in range(0, len(points), 128))
    near = np.concatenate([np.zeros(0, bool), *((np.bitwise_count(x) <= radius).sum(axis=1) > 1 for x in blocks)])
    points, nodes = points[near], nodes[near]
    while len(points):
        root, front = int(nodes[0]), points[:1]
        points, nodes = points[1:], nodes[1:]
        while len(front) and len(points):
            near = distances(points, front[0]) <= radius
            front = front[1:]
            if near.any():
                out.append((nodes[near], root))
                front = np.concatenate([front, points[near]])
                points, nodes = points[~near], nodes[~near]


def close_links(points: np.ndarray, nodes: np.ndarray, radius: int) -> list[tuple[np.ndarray, int]]:
    """Links (nodes, node) that connect all points within ``radius`` bits of each other."""
    out: list[tuple[np.ndarray, int]] = []
    work = [(points, nodes)]
    while work:
        points, nodes = work.pop()
        split = best_split(points, radius) if len(points) > LEAF else None
        if split is None:
            _scan(points, nodes, radius, out)
            continue
        far = distances(points, split[0])
        left, right = far <= split[1] + radius, far > split[1]
        work += [(points[left], nodes[left]), (points[right], nodes[right])]
    return out


def buckets(points: DataFrame, radius: int) -> DataFrame:
    """``points`` with a ``bucket`` for each of ``radius`` + 1 parts of the fingerprint."""
    width = -(-64 // (radius + 1))

    def part(i: int) -> Column:
        rest = F.shiftrightunsigned("fingerprint", i * width)
        return F.xxhash64(F.lit(i), rest.bitwiseAND((1 << width) - 1) if width < 64 else rest)

    return points.withColumn("bucket", F.explode(F.array(*(part(i) for i in range(radius + 1)))))


def close_pairs(points: DataFrame, radius: int = 3) -> DataFrame:
    """Links ``(a, b)`` that connect the nodes of ``(fingerprint, node)`` within ``radius`` bits.

    Fingerprints are distinct. Every two points within the radius are connected
    by the returned links, directly or through others; there is at most one
    link for a point and leaf.
    """

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Small buckets are searched together.
        for group in joint_runs(batches, ["bucket", "i", "j"], LEAF):
            for nodes, root in close_links(group["fingerprint"].view(np.uint64), group["node"], radius):
                yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(np.full(len(nodes), root))], names=["a", "b"])

    dealt = buckets(points.select("fingerprint", F.col("node").cast("long").alias("node")), radius)
    # A crowded bucket is searched in blocks, each pair of blocks in a task.
    counts = dealt.groupBy("bucket").agg(F.ceil(2 * F.count("*") / CROWD).cast("int").alias("blocks"))
    crowded = {r["bucket"]: r["blocks"] for r in counts.where(F.col("blocks") > 2).collect()}  # few: each has over CROWD points
    blocks = F.lit(1)
    if crowded:
        blocks = F.coalesce(F.create_map(*(F.lit(x) for pair in crowded.items() for x in pair))[F.col("bucket")], blocks)
    own = F.pmod(F.xxhash64("fingerprint"), blocks).cast("int")
    dealt = (
        dealt.withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select("bucket", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "fingerprint", "node")
    )
    return dealt.repartition("bucket", "i", "j").sortWithinPartitions("bucket", "i", "j").mapInArrow(link, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every ``(doc_id, text)``.

    Documents whose fingerprints differ in at most ``radius`` bits are linked;
    ``component_id`` is the smallest doc_id reachable over links, the document
    itself included. Null and empty texts have fingerprint zero and are linked
    like any others. A row without a doc_id belongs to a group but never names
    it. Fingerprints are signed 64-bit integers.
    """
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    points = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).where(F.col("node").isNotNull())
    points = stored(points, "points")
    roots = smallest_reachable(close_pairs(points, radius))
    groups = stored(
        points.join(roots, "node", "left").select("fingerprint", F.coalesce("root", "node").alias("component_id")),
        "groups",
    )
    return prints.join(groups, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")
