"""Exact top-k search by inner product, one term at a time.

Vectors are sparse integer rows: a term is a component's position, its posting
list holds the vectors in which it is not zero.  Queries and candidates are cut
into blocks; for each pair of blocks a task walks the terms, scatters the weighted
postings into a dense array of scores, and selects each query's best.  The
selections are merged at the end, so a task never holds more than two blocks.

Every query meets every candidate, so the work grows with both.  Blocks are large, and
scores are held for a few queries at a time: up to ``QUERY_BLOCK`` queries, each candidate
is shuffled once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

QUERY_BLOCK = 16384
CANDIDATE_BLOCK = 8192
# Queries of a block whose scores a task holds together.
SCORED_QUERIES = 256


def integer_weights(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of every component; NULL if a component is NULL or not finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(
        vector.isNotNull() & ~bad, F.transform(vector, lambda x: F.floor(x.cast("double") * F.lit(float(scale))).cast("long"))
    )


def _matrix(rows: pd.Series) -> np.ndarray:
    width = max((len(row) for row in rows), default=0)
    out = np.zeros((len(rows), width), dtype=np.int64)
    for at, row in enumerate(rows):
        out[at, : len(row)] = row
    return out


def accumulate(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Scores of all queries against all candidates, gathered term by term."""
    scores = np.zeros((len(queries), len(candidates)), dtype=np.int64)
    for term in range(min(queries.shape[1], candidates.shape[1])):
        asking = np.flatnonzero(queries[:, term])
        postings = np.flatnonzero(candidates[:, term])
        weighted = np.outer(queries[asking, term], candidates[postings, term])
        if len(asking) == len(queries) and len(postings) == len(candidates):
            scores += weighted
        else:
            scores[np.ix_(asking, postings)] += weighted
    return scores


def select_best(scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties to the earlier position."""
    if len(scores) <= k:
        return np.arange(len(scores))
    least = np.partition(scores, len(scores) - k)[len(scores) - k]
    above = np.flatnonzero(scores > least)
    return np.concatenate([above, np.flatnonzero(scores == least)[: k - len(above)]])


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """Return ``query_id, rank, vec_id, score``: the ``k`` best candidates of each query.

    Both inputs have ``vec_id`` and ``weights`` (array of long; further columns are
    ignored).  Shorter rows count as zero beyond their end.  A query is not compared
    with candidates of its own id.  Ties go to the smaller id; repeated candidate
    rows count once each.  Rows whose id or weights are NULL take no part; without queries
    or candidates the result is empty.
    """
    queries, candidates = (
        x.select("vec_id", "weights").where(F.col("vec_id").isNotNull() & F.col("weights").isNotNull())
        for x in (queries, candidates)
    )
    n_query_blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    n_candidate_blocks = max(1, -(-candidates.count() // CANDIDATE_BLOCK))

    def dealt(rows: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        # Hashing the whole row spreads repeated ids too.
        own_block = F.pmod(F.xxhash64("vec_id", F.monotonically_increasing_id()), F.lit(n_own)).cast("int")
        return rows.withColumn(own, own_block).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))))

    def search(asked: Iterator[pd.DataFrame] | pd.DataFrame, given: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(given):
            given = given.sort_values("vec_id", kind="stable")
            ids, postings = given["vec_id"].to_numpy(), _matrix(given["weights"])
            for first in range(0, len(asked), SCORED_QUERIES):
                part = asked.iloc[first : first + SCORED_QUERIES]
                scores = accumulate(_matrix(part["weights"]), postings)
                for query_id, row in zip(part["vec_id"].to_numpy(), scores, strict=True):
                    others = np.flatnonzero(ids != query_id)
                    best = others[select_best(row[others], k)]
                    found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[best], "score": row[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    asked = dealt(queries, "query_block", n_query_blocks, "candidate_block", n_candidate_blocks)
    given = dealt(candidates, "candidate_block", n_candidate_blocks, "query_block", n_query_blocks)
    partial = (
        asked.groupBy("query_block", "candidate_block")
        .cogroup(given.groupBy("query_block", "candidate_block"))
        .applyInPandas(search, "query_id long, vec_id long, score long")
    )
    best_first = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        partial.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
