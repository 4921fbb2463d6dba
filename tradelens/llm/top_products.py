"""Exact search for the rows with the largest inner products.

Rows are sparse: parallel arrays of terms and integer weights. Queries and
candidates are dealt by a hash of their ids into blocks of bounded size, and
every query block meets every candidate block in one task. There, each term of
a query adds its weighted posting list to a dense array with one score per
candidate; a partial selection keeps the best ``k`` of the block, and a window
merges the blocks' winners.

Nothing is pruned, so the result is exact, zero and negative scores included.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RESULT = "query_id long, id long, score long"


def sparse_rows(df: DataFrame, id_col: str, vector_col: str, scale: int = 1024) -> DataFrame:
    """Rows ``(id, terms, weights)`` of dense vectors: each component is floor(scale * x).

    Rows without an id are left out, and so are vectors that are null or hold
    a null, NaN or infinite component. Rows that repeat an id count once, with
    the smallest of their vectors.
    """
    x = F.col(vector_col)
    sound = x.isNotNull() & ~F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))

    def weight(v: Column, i: Column) -> Column:
        return F.struct(i.cast("int").alias("term"), F.floor(v.cast("double") * scale).cast("long").alias("weight"))

    entries = F.filter(F.transform(x, weight), lambda e: e["weight"] != 0)
    return (
        df.where(F.col(id_col).isNotNull() & sound)
        .select(F.col(id_col).cast("long").alias("id"), entries.alias("entries"))
        .groupBy("id")
        .agg(F.min("entries").alias("entries"))
        .select("id", F.col("entries.term").alias("terms"), F.col("entries.weight").alias("weights"))
    )


def _postings(rows: pd.DataFrame) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For each term the positions of the rows that hold it, and their weights."""
    lengths = rows["terms"].map(len).to_numpy()
    if not lengths.sum():
        return {}
    terms, weights = np.concatenate(rows["terms"].to_numpy()), np.concatenate(rows["weights"].to_numpy())
    order = np.argsort(terms, kind="stable")
    found, starts = np.unique(terms[order], return_index=True)
    positions = np.repeat(np.arange(len(rows)), lengths)[order]
    return dict(zip(found.tolist(), zip(np.split(positions, starts[1:]), np.split(weights[order], starts[1:]))))


def _best_of_block(k: int):
    def best(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        candidates = candidates.sort_values("id")
        ids, postings = candidates["id"].to_numpy(), _postings(candidates)
        found = []
        for query, terms, weights in zip(queries["id"], queries["terms"], queries["weights"]):
            scores = np.zeros(len(ids), dtype=np.int64)
            for term, weight in zip(terms.tolist(), weights.tolist()):
                if term in postings:
                    positions, theirs = postings[term]
                    scores[positions] += weight * theirs
            others = np.flatnonzero(ids != query)
            scores = scores[others]
            if len(others) > k:
                least = np.partition(scores, len(others) - k)[len(others) - k]
                above = np.flatnonzero(scores > least)
                # Candidates are in order of their ids, so the first ties are the smallest.
                take = np.concatenate([above, np.flatnonzero(scores == least)[: k - len(above)]])
            else:
                take = np.arange(len(others))
            found.append(pd.DataFrame({"query_id": query, "id": ids[others[take]], "score": scores[take]}))
        if not found:
            return pd.DataFrame({"query_id": [], "id": [], "score": []}, dtype="int64")
        return pd.concat(found)

    return best


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int = 10, query_block: int = 1024, candidate_block: int = 16384
) -> DataFrame:
    """The ``k`` candidates with the largest inner product for each query.

    Both inputs have ``(id, terms, weights)`` with distinct ids and, in a row,
    distinct terms. A query never meets the candidate with its own id. Ties go
    to the smaller id; with fewer than ``k`` candidates all are returned.
    Returns ``(query_id, rank, id, score)``, ranks from 1.
    """
    parts = max(1, math.ceil(queries.count() / query_block))
    shards = max(1, math.ceil(candidates.count() / candidate_block))

    def dealt(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        return df.select(
            "*",
            F.pmod(F.xxhash64("id"), F.lit(n)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(m - 1))).alias(other),
        )

    pairs = dealt(queries, "part", parts, "shard", shards).groupBy("part", "shard")
    best = pairs.cogroup(dealt(candidates, "shard", shards, "part", parts).groupBy("part", "shard")).applyInPandas(
        _best_of_block(k), RESULT
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        best.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "id", "score")
    )
