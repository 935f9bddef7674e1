"""Exact search for the vectors with the highest inner product.

Vectors are whole numbers, so scores are exact. Queries and candidates meet in
groups of bounded size: candidates are dealt over G groups and queries over H,
and each pair of groups is one task's work. In a group, candidates lie in
vertical layout, one array per dimension, the dimensions with the most mass
first. Scores are added up one block of dimensions at a time. After each block
the rest of a score can differ from zero by no more than the product of the
remaining lengths of the two vectors (Cauchy-Schwarz). Candidates that cannot
reach the k-th best score any more are dropped, and the arrays of the others
are compacted. Ties are never dropped.

Defined results: vectors that are null, empty or hold null, NaN or infinite
components take no part; vectors are compared only with those of equal length;
rows with the query's own id are no candidates; repeated query rows are
answered once; equal scores rank by smaller id; other columns are ignored.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from barsmith.sources.tables import read_table

FOUND = "query_id long, vec_id long, score long"


def whole_numbers(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """vec_id and each component as floor(scale * x), without rows that take no part."""
    parts = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("x"))
    usable = F.forall("x", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(math.inf)))
    return parts.filter(F.col("vec_id").isNotNull() & (F.size("x") > 0) & usable).select(
        "vec_id", F.transform("x", lambda v: F.floor(v * scale)).alias("v")
    )


def best_in_group(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int, block: int) -> pd.DataFrame:
    """The ``k`` best candidates of a group for each query, by branch and bound over blocks of dimensions."""
    largest = max(float(np.abs(queries).max(initial=0)), float(np.abs(vectors).max(initial=0)), 1.0)
    exact = np.float64 if largest * largest * vectors.shape[1] < 2**52 else np.int64
    order = np.argsort(-np.square(vectors.astype(np.float64)).sum(axis=0), kind="stable")
    columns = np.ascontiguousarray(vectors[:, order].T).astype(exact)
    queries = queries[:, order].astype(exact)

    def remaining(squares: np.ndarray) -> np.ndarray:
        """Length of what is left of each vector before every block, rounded up a little."""
        tail = np.cumsum(squares[::-1], axis=0)[::-1]
        return np.sqrt(np.vstack([tail[::block], np.zeros(tail.shape[1])])) * (1 + 1e-9) + 1e-9

    left = remaining(np.square(columns.astype(np.float64)))
    query_left = remaining(np.square(queries.astype(np.float64)).T)
    first = queries[:, :block] @ columns[:block]
    out = []
    for q, query in enumerate(queries):
        alive = np.flatnonzero(ids != query_ids[q])
        score = first[q, alive]
        for b, start in enumerate(range(block, len(columns), block), 1):
            if len(alive) > k:
                slack = left[b, alive] * query_left[b, q]
                least = np.partition(score - slack, len(alive) - k)[len(alive) - k]
                keep = score + slack >= least
                alive, score = alive[keep], score[keep]
            score = score + query[start : start + block] @ columns[start : start + block, alive]
        best = np.lexsort((ids[alive], -score))[:k]
        out.append(pd.DataFrame({"query_id": query_ids[q], "vec_id": ids[alive[best]], "score": score[best].astype(np.int64)}))
    return pd.concat(out)


def top_scores(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    block: int = 16,
    group_vectors: int = 20_000,
    group_queries: int = 2_000,
) -> DataFrame:
    """The ``k`` highest inner products of each query among all vectors.

    Both inputs have vec_id and v, a list of whole numbers. Returns query_id,
    rank, vec_id and score. ``group_vectors`` and ``group_queries`` bound what
    a task holds; the number of groups follows from the size of the inputs.
    """
    queries = queries.dropDuplicates(["vec_id"])
    across = max(1, math.ceil(vectors.count() / group_vectors))
    down = max(1, math.ceil(queries.count() / group_queries))

    def dealt(rows: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        return rows.select(
            "vec_id",
            "v",
            F.size("v").alias("dims"),
            F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("long").alias(own),
            F.explode(F.expr(f"sequence(0L, {others - 1}L)")).alias(other),
        )

    keys = ["dims", "across", "down"]
    asked = dealt(queries, "down", down, "across", across).groupBy(*keys)
    held = dealt(vectors, "across", across, "down", down).groupBy(*keys)

    def search(q: pd.DataFrame, v: pd.DataFrame) -> pd.DataFrame:
        if q.empty or v.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        return best_in_group(np.stack(q["v"]), q["vec_id"].to_numpy(), np.stack(v["v"]), v["vec_id"].to_numpy(), k, block)

    found = asked.cogroup(held).applyInPandas(search, FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches among all embeddings for every fiftieth one."""
    vectors = whole_numbers(read_table(spark, tables_dir, "embeddings"))
    return top_scores(vectors.filter(F.col("vec_id") % 50 == 0), vectors)
