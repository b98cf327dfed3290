"""Exact top-k search by inner product with Fagin's threshold algorithm.

The candidates are split into blocks. A block keeps one list per dimension, sorted by value.
For a query, all lists are read from their best end in parallel; every vector met is scored
in full. The values at the current depth bound the score of all vectors not yet met, and
the search of a block stops once that bound lies below the k-th best score.

Components are turned into the integers floor(256 * x), so scores are exact. Vectors without
an id, null vectors and vectors with a null or non-finite component take no part, nor do those
whose scores might not fit 64 bits: components from 2**23 / sqrt(dimensions) on, which is over a
million for 64 dimensions. Rows that repeat an id count once, with the greatest vector. Only vectors of the
same length are compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

CANDIDATES, QUERIES = 4096, 1024


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                 k: int) -> list[tuple[int, int, int]]:
    """(query, candidate, score) of each query's ``k`` best candidates in a block; ties to the smaller id."""
    order = np.argsort(vectors, axis=0)
    values = np.take_along_axis(vectors, order, axis=0)
    found = []
    for query_id, query in zip(query_ids, queries, strict=True):
        dims = np.flatnonzero(query)
        rising = query[dims] > 0
        met = ids == query_id
        top, scores = np.zeros(0, np.int64), np.zeros(0, vectors.dtype)
        depth, step = 0, max(8, k)
        while depth < len(ids) and not met.all():
            until = min(depth + step, len(ids))
            places = np.arange(depth, until)[:, None]
            places = np.where(rising, len(ids) - 1 - places, places)
            fresh = np.zeros(len(ids), bool)
            fresh[order[places, dims] if len(dims) else slice(None)] = True
            fresh = np.flatnonzero(fresh & ~met)
            met[fresh] = True
            top = np.concatenate((top, fresh))
            scores = np.concatenate((scores, vectors[fresh] @ query))
            best = np.lexsort((ids[top], -scores))[:k]
            top, scores = top[best], scores[best]
            bound = values[places[-1], dims] @ query[dims] if len(dims) else 0.0
            if len(top) == k and scores[-1] > bound:
                break
            depth, step = until, step * 2
        found += [(int(query_id), int(ids[i]), int(s)) for i, s in zip(top, scores, strict=True)]
    return found


def _matrix(table: pa.Table) -> np.ndarray:
    flat = table.column("codes").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(table.num_rows, -1)


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best other vectors for each query row.

    ``vectors`` needs ``vec_id`` (long) and ``embedding`` (array of numbers); ``is_query`` may
    use ``vec_id``.
    """
    fits = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < 2**23 / F.sqrt(F.size("embedding")), F.lit(False)))
    codes = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    coded = (vectors.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & fits)
             .select("vec_id", codes.alias("codes")).groupBy("vec_id").agg(F.max("codes").alias("codes"))
             .withColumn("dims", F.size("codes")).where("dims > 0"))
    size = coded.agg(F.count("*").alias("n"), F.count_if(is_query).alias("q")).first()
    blocks, groups = -(-size["n"] // CANDIDATES) or 1, -(-size["q"] // QUERIES) or 1

    def split(column: str, n: int) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    # each block of candidates meets each group of queries once
    left = coded.withColumn("block", split("vec_id", blocks)).withColumn("group", every(groups))
    right = coded.where(is_query).withColumn("group", split("vec_id", groups)).withColumn("block", every(blocks))

    def run(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        found = []
        if candidates.num_rows and queries.num_rows:
            left, right = _matrix(candidates), _matrix(queries)
            # floating-point products are faster, and exact below 2**53
            if float(np.abs(left).max()) * float(np.abs(right).max()) * left.shape[1] < 2**53:
                left, right = left.astype(float), right.astype(float)
            found = search_block(candidates.column("vec_id").to_numpy(), left, queries.column("vec_id").to_numpy(), right, k)
        columns = list(zip(*found, strict=True)) or [[], [], []]
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("query_id", "vec_id", "score"), columns, strict=True)})

    keys = ["dims", "block", "group"]
    best = (left.groupBy(*keys).cogroup(right.groupBy(*keys))
            .applyInArrow(run, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
