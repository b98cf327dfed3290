"""Exact k nearest neighbours as a blocked similarity join.

Each group's queries are dealt into blocks. A task holds one block with the nearest rows found so far,
while the group's reference rows stream past in the order of their keys. The number of blocks follows
the number of cores, not that of the rows, so the references are copied only a few times and no
candidates have to be merged afterwards. No task holds a whole group, and a hot group is spread over
many tasks.

Distances are first estimated in single precision by a matrix product. Only pairs whose estimate,
less its largest possible error, lies within the k-th distance found so far are computed exactly.

If a sample shows that the data is clustered, large groups are cut into cells around pivots, which are reference rows
picked by hash. The triangle inequality bounds how near a cell's rows can be to a query: no nearer
than the pivot's distance less the cell's radius. It also bounds the k-th neighbour from above, by
the distance to a pivot plus that from the pivot to its nearest members. A query skips all cells
that lie beyond its bound. The result is exact either way.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import sys

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faultline.operators._util import spread
from faultline.session import materialize, store_table

# the task kernels below run on executors that need not have this package installed
cloudpickle.register_pickle_by_value(sys.modules[__name__])


#: Queries per block at most, and the sides of the tiles in which pairs are estimated.
QUERY_ROWS = 65_536
TILE_QUERIES, TILE_REFERENCES = 256, 2048


def _keys(column: pa.Array) -> np.ndarray:
    return np.array(column.to_pylist(), dtype=object) if column.null_count else column.to_numpy(zero_copy_only=False)


class _Nearest:
    """The ``k`` nearest references of a block of queries, among those shown so far in key order."""

    def __init__(self, queries: np.ndarray, keys: np.ndarray, k: int, exclude_self: bool):
        self.queries, self.keys, self.k, self.exclude_self = queries, keys, k, exclude_self
        self.distance = np.full((len(keys), k), np.inf)
        self.neighbor = None
        # distances don't change when both sides move; near the origin the estimate is most precise
        self.centre = queries.mean(axis=0) if len(queries) else np.zeros(queries.shape[1])
        moved = queries - self.centre
        self.norm = np.einsum("ij,ij->i", moved, moved)
        self.left = np.concatenate([-2.0 * moved, np.ones((len(moved), 1))], axis=1).astype(np.float32)
        width = queries.shape[1]
        # used again for every tile, since fresh memory takes as long as the product itself
        self.estimates = np.empty(TILE_QUERIES * TILE_REFERENCES, dtype=np.float32)
        self.beyond = np.empty(TILE_QUERIES * TILE_REFERENCES, dtype=bool)
        self.error = 4.0 * (width + 4) * float(np.finfo(np.float32).eps)
        self.moving = 8.0 * np.finfo(float).eps * np.sqrt(width) * float(np.sqrt(self.centre @ self.centre))

    def _exact(self, q: np.ndarray, references: np.ndarray, r: np.ndarray) -> np.ndarray:
        out = np.empty(len(q))
        for i in range(0, len(q), 100_000):
            gap = self.queries[q[i:i + 100_000]] - references[r[i:i + 100_000]]
            out[i:i + 100_000] = np.sqrt(np.einsum("ij,ij->i", gap, gap))
        return out

    def show(self, references: np.ndarray, keys: np.ndarray) -> None:
        if self.neighbor is None:
            self.neighbor = np.zeros(self.distance.shape, dtype=keys.dtype)
        elif self.neighbor.dtype != keys.dtype:
            self.neighbor = self.neighbor.astype(object)
        with np.errstate(over="ignore", invalid="ignore"):  # what overflows in single precision is computed exactly
            moved = references - self.centre
            norm = np.einsum("ij,ij->i", moved, moved)
            right = np.concatenate([moved, (norm * (1.0 - self.error))[:, None]], axis=1).astype(np.float32).T
            for start in range(0, len(self.queries), TILE_QUERIES):
                self._compare(slice(start, start + TILE_QUERIES), references, keys, right)

    def _compare(self, part: slice, references: np.ndarray, keys: np.ndarray, right: np.ndarray) -> None:
        left, reach = self.left[part], self.distance[part, -1]
        if np.isinf(reach).any():
            reach = np.minimum(reach, self._first_reach(part, references, right[:, :TILE_REFERENCES]))
        reach = reach * (1.0 + 1e-6) + self.moving
        limit = (reach ** 2 - self.norm[part] * (1.0 - self.error)).astype(np.float32)[:, None]
        found = []
        for start in range(0, len(keys), TILE_REFERENCES):
            tile = right[:, start:start + TILE_REFERENCES]
            size = len(left) * tile.shape[1]
            estimate, beyond = (x[:size].reshape(len(left), -1) for x in (self.estimates, self.beyond))
            np.greater(np.matmul(left, tile, out=estimate), limit, out=beyond)
            near = np.flatnonzero(np.logical_not(beyond, out=beyond))  # with the pairs that can't be estimated
            if len(near):
                q, r = np.divmod(near, min(TILE_REFERENCES, len(keys) - start))
                q, r = q + part.start, r + start
                away = self._exact(q, references, r)
                keep = away < self.distance[q, -1]  # on a tie the lower key stays, which came first
                if self.exclude_self:
                    keep &= self.keys[q] != keys[r]
                found.append((q[keep], away[keep], keys[r[keep]]))
        if found:
            self._merge(*map(np.concatenate, zip(*found)))

    def _first_reach(self, part: slice, references: np.ndarray, right: np.ndarray) -> np.ndarray:
        """No less than each query's k-th distance: the largest to any k references, here to near ones."""
        want, n = self.k + self.exclude_self, len(self.left[part])
        if right.shape[1] <= want:
            return np.full(n, np.inf)
        some = np.argpartition(self.left[part] @ right, want - 1, axis=1)[:, :want]
        q = np.repeat(np.arange(n) + part.start, want)
        return self._exact(q, references, some.ravel()).reshape(n, want).max(axis=1)

    def _merge(self, q: np.ndarray, away: np.ndarray, keys: np.ndarray) -> None:
        touched = np.unique(q)
        q = np.concatenate([np.repeat(touched, self.k), q])
        away = np.concatenate([self.distance[touched].ravel(), away])
        keys = np.concatenate([self.neighbor[touched].ravel(), keys])
        order = np.lexsort((away, q))  # stable, so ties stay in the order of their keys
        first = np.searchsorted(q[order], touched)
        best = order[first[:, None] + np.arange(self.k)]
        self.distance[touched], self.neighbor[touched] = away[best], keys[best]

    def lists(self, by: dict[str, pa.Scalar], q_key: str, types: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
        """One row per query, its neighbours from near to far."""
        for start in range(0, len(self.keys) if self.neighbor is not None else 0, 2000):
            part = slice(start, start + 2000)
            found = np.isfinite(self.distance[part])
            some = found.any(axis=1)
            ends = pa.array(np.concatenate([[0], found[some].sum(axis=1).cumsum()]).astype(np.int32))
            yield pa.RecordBatch.from_pydict({
                **{c: pa.repeat(value, int(some.sum())) for c, value in by.items()},
                q_key: pa.array(self.keys[part][some], type=types[0]),
                "neighbors": pa.ListArray.from_arrays(ends, pa.array(self.neighbor[part][found], type=types[1])),
                "distances": pa.ListArray.from_arrays(ends, pa.array(self.distance[part][found]))})


def _search(by: list[str], block: list[str], q_key: str, features: list[str], k: int, exclude_self: bool):
    """Over rows sorted by block, queries before references, and references by key."""
    together = [*by, *block, "_reference"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, waiting, nearest, types = None, [], None, []

        def found() -> Iterator[pa.RecordBatch]:
            return nearest.lists(dict(zip(by, at)), q_key, types) if nearest else iter(())

        for batch in batches:
            if not batch.num_rows:
                continue
            types = [batch.schema.field(c).type for c in ("_qk", "_rk")]
            new = np.zeros(batch.num_rows, dtype=bool)
            for c in together:
                column = batch.column(c)
                new[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
            cuts = [0, *np.flatnonzero(new), batch.num_rows]
            values = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False) for c in features]).astype(np.float64)
            complete = np.isfinite(values).all(axis=1)
            for start, end in zip(cuts, cuts[1:]):
                here = [batch.column(c)[start] for c in together]
                if at != here[:-1]:
                    yield from found()
                    at, waiting, nearest = here[:-1], [], None
                usable = np.flatnonzero(complete[start:end]) + start
                rows = values[usable]
                if not here[-1].as_py():
                    waiting.append((rows, _keys(batch.column("_qk").take(pa.array(usable)))))
                    continue
                if nearest is None and waiting:
                    nearest = _Nearest(*map(np.concatenate, zip(*waiting)), k, exclude_self)
                    waiting = []
                if nearest and len(rows):
                    nearest.show(rows, _keys(batch.column("_rk").take(pa.array(usable))))
        yield from found()

    return run


def _nearest_in_blocks(q: DataFrame, r: DataFrame, by: list[str], block: list[str], q_key: str, features: list[str],
                       k: int, exclude_self: bool) -> DataFrame:
    """``(by..., q_key, neighbors, distances)`` among the references that share a query's ``block``."""
    values = [F.col(c).cast("double").alias(c) for c in features]
    keys = [*by, *block]
    rows = (q.select(*keys, F.lit(False).alias("_reference"), F.col(q_key).alias("_qk"), F.lit(None).cast(r.schema["_rk"].dataType).alias("_rk"), *values)
            .unionAll(r.select(*keys, F.lit(True), F.lit(None).cast(q.schema[q_key].dataType), "_rk", *values)))
    schema = T.StructType([*_types(q, [*by, q_key]), T.StructField("neighbors", T.ArrayType(r.schema["_rk"].dataType)),
                           T.StructField("distances", T.ArrayType(T.DoubleType()))])
    return (spread(rows, keys).sortWithinPartitions(*keys, "_reference", "_rk")
            .mapInArrow(_search(by, block, q_key, features, k, exclude_self), schema))


#: Up to so many reference blocks, comparing all pairs costs less than choosing among them.
FEW_BLOCKS = 8
#: Cells are used if no more than this share of the pairs lies within their reach.
CLUSTERED = 0.25
#: Blocks of queries per core, shared out by the number of pairs.
BLOCKS_PER_CORE = 2
#: Pivots per group at most. Cells with more rows than a block are cut by hash.
PIVOTS = 256


def _types(df: DataFrame, columns: Sequence[str]) -> list[T.StructField]:
    return [T.StructField(c, df.schema[c].dataType) for c in columns]


def _distances(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.stack([np.sqrt(((rows - p) ** 2).sum(axis=1)) for p in pivots], axis=1)


def _nearest_pivot(feats: list[str], columns: list[str]):
    def run(rows: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
        if len(rows) == 0 or len(index) == 0:
            return pd.DataFrame({c: [] for c in [*columns, "_rc", "_away"]})
        away = _distances(rows[feats].to_numpy(dtype=np.float64), np.stack(index["_pivots"].iloc[0]))
        return rows[columns].assign(_rc=away.argmin(axis=1), _away=away.min(axis=1))

    return run


def _cells_within_reach(feats: list[str], columns: list[str], k: int):
    """For each query its nearest cell and all cells that may hold one of its ``k`` neighbours."""
    def run(rows: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
        if len(rows) == 0 or len(index) == 0:
            return pd.DataFrame({c: [] for c in [*columns, "_qc", "_rc"]})
        cells = index["_cells"].iloc[0]
        number = np.array([c["_rc"] for c in cells])
        radius = np.array([c["radius"] for c in cells])
        near = [np.asarray(c["near"], dtype=np.float64) for c in cells]
        away = _distances(rows[feats].to_numpy(dtype=np.float64), np.stack(index["_pivots"].iloc[0])[number])
        own, reach = number[away.argmin(axis=1)], []
        for i in range(0, len(rows), 256):
            few = away[i:i + 256]
            known = np.concatenate([few[:, [j]] + x for j, x in enumerate(near)], axis=1)
            bound = np.partition(known, k - 1, axis=1)[:, [k - 1]] if known.shape[1] >= k else np.inf
            slack = 1e-9 * (few + radius) + 1e-12  # more than the rounding of these sums
            reach += [number[x] for x in few - radius - slack <= bound]
        return rows[columns].assign(_qc=own, _rc=reach)

    return run


def _beside(rows: DataFrame, index: DataFrame, by: list[str], fn, schema: list[T.StructField]) -> DataFrame:
    """Apply ``fn`` to the blocks of each group's rows, each together with the group's ``index`` row."""
    keys = [*by, "_b"]
    index = index.join(rows.select(*keys).distinct(), on=by)
    index = index.toDF(*index.columns)  # fresh columns, since both sides come from the same rows
    return (spread(rows, keys).groupBy(*keys).cogroup(spread(index, keys).groupBy(*keys))
            .applyInPandas(fn, T.StructType(schema)))


def near_blocks(q: DataFrame, r: DataFrame, sizes: DataFrame, by: Sequence[str], q_key: str, features: Sequence[str],
                k: int, block_rows: int) -> tuple[DataFrame, DataFrame]:
    """Query and reference rows, each repeated for every pair of blocks (``PAIR``) to compare.

    ``r`` has its key in ``_rk``; ``sizes`` has the numbers of blocks of each group, ``_qbn`` and ``_rbn``.
    """
    by, feats = list(by), list(features)
    q_cols, r_cols = [*by, q_key, *feats], [*by, "_rk", *feats]
    r = r.join(sizes, on=by).withColumn("_b", F.pmod(F.xxhash64("_rk"), F.col("_rbn")).cast("int"))
    order = F.xxhash64(F.lit(7), "_rk")
    pivots = (r.groupBy(*by, F.pmod(order, F.least(F.col("_rbn"), F.lit(PIVOTS))).alias("_p"))
              .agg(F.min_by(F.array(*[F.col(c).cast("double") for c in feats]), F.struct(order, F.col("_rk"))).alias("_pivot"))
              .groupBy(*by).agg(F.sort_array(F.collect_list("_pivot")).alias("_pivots")))
    pivots = materialize(pivots)
    cell, away = T.StructField("_rc", T.IntegerType()), T.StructField("_away", T.DoubleType())
    r = materialize(_beside(r.select(*r_cols, "_b"), pivots, by, _nearest_pivot(feats, r_cols), [*_types(r, r_cols), cell, away]))

    first = Window.partitionBy(*by, "_rc").orderBy("_away")
    near = (r.select(*by, "_rc", "_away").withColumn("_n", F.row_number().over(first)).where(F.col("_n") <= k)
            .groupBy(*by, "_rc").agg(F.collect_list("_away").alias("near")))
    cells = materialize(r.groupBy(*by, "_rc").agg(F.max("_away").alias("radius"), F.ceil(F.count("*") / block_rows).cast("int").alias("_parts"))
                        .join(near, on=[*by, "_rc"]))
    index = pivots.join(cells.groupBy(*by).agg(F.collect_list(F.struct("_rc", "radius", "near")).alias("_cells")), on=by)
    q = q.join(sizes, on=by).withColumn("_b", F.pmod(F.xxhash64(F.col(q_key)), F.col("_qbn")).cast("int"))
    reach = [T.StructField("_qc", T.IntegerType()), T.StructField("_rc", T.ArrayType(T.IntegerType()))]
    q = materialize(_beside(q.select(*q_cols, "_b"), index, by, _cells_within_reach(feats, q_cols, k), [*_types(q, q_cols), *reach]))

    parts = q.groupBy(*by, "_qc").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("_n"))
    q = (q.join(parts, on=[*by, "_qc"]).withColumn("_qb", F.pmod(F.xxhash64(F.lit(3), F.col(q_key)), F.col("_n")).cast("int"))
         .withColumn("_rc", F.explode("_rc")))
    pairs = q.select(*by, "_qc", "_qb", "_rc").distinct()
    split = cells.select(*by, "_rc", "_parts")
    q = q.join(split, on=[*by, "_rc"]).withColumn("_rb", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
    r = (r.join(split, on=[*by, "_rc"]).withColumn("_rb", F.pmod(F.xxhash64(F.lit(3), "_rk"), F.col("_parts")).cast("int"))
         .join(pairs, on=[*by, "_rc"]))
    return q.select(*q_cols, *PAIR), r.select(*r_cols, *PAIR).toDF(*r_cols, *PAIR)


#: A pair of blocks: cell and part of the queries, cell and part of the references.
PAIR = ["_qc", "_qb", "_rc", "_rb"]


def _pairs_within_reach(by: list[str], feats: list[str], k: int, pivots: int):
    def run(q: pd.DataFrame, r: pd.DataFrame) -> pd.DataFrame:
        if len(q) == 0 or len(r) <= k:
            return pd.DataFrame({"near": [float(len(q) * len(r))], "pairs": [float(len(q) * len(r))]})
        rows, queries = r[feats].to_numpy(dtype=np.float64), q[feats].to_numpy(dtype=np.float64)
        centres = rows[:pivots]
        away = _distances(rows, centres)
        cell, n = away.argmin(axis=1), len(centres)
        radius, size = np.zeros(n), np.bincount(cell, minlength=n)
        np.maximum.at(radius, cell, away.min(axis=1))
        bound = np.partition(_distances(queries, rows), k - 1, axis=1)[:, [k - 1]]
        near = ((_distances(queries, centres) - radius <= bound) * size).sum()
        return pd.DataFrame({"near": [float(near)], "pairs": [float(len(q) * len(r))]})

    return run


def share_within_reach(q: DataFrame, r: DataFrame, sizes: DataFrame, by: list[str], q_key: str, feats: list[str], k: int,
                       block_rows: int) -> float:
    """The share of pairs that cells would leave to compare, from some 4,096 references and 256 queries of
    each group."""
    def some(df: DataFrame, key: str, count: str, n: int) -> DataFrame:
        step = F.ceil(F.col(count) / n)
        return df.join(sizes, on=by).where(F.pmod(F.xxhash64(F.lit(5), F.col(key)), step) == 0).select(*by, *feats)

    largest = sizes.agg(F.max("_nr")).first()[0]
    thinner = -(-largest // 4096)
    run = _pairs_within_reach(by, feats, -(-k // thinner), min(PIVOTS, -(-largest // block_rows)))
    found = (some(q, q_key, "_nq", 256).groupBy(*by).cogroup(some(r, "_rk", "_nr", 4096).groupBy(*by))
             .applyInPandas(run, "near double, pairs double").agg(F.sum("near"), F.sum("pairs")).first())
    return found[0] / found[1] if found[1] else 1.0


def knn_join(query: DataFrame, reference: DataFrame, by: Sequence[str], q_key: str, r_key: str,
             features: Sequence[str], k: int, exclude_self: bool = False,
             block_rows: int = 2048) -> DataFrame:
    """Rows ``(by..., q_key, rank, neighbor, distance)``: for each query row its k nearest
    reference rows of the same group by Euclidean distance over ``features``; ranks
    from 1, ties to the lower reference key. ``exclude_self`` drops the pair whose keys
    are equal (fitting on the reference set itself)."""
    found = nearest_lists(query, reference, by, q_key, r_key, features, k, exclude_self, block_rows)
    return (found.select(*by, q_key, F.posexplode(F.arrays_zip("neighbors", "distances")).alias("_at", "_near"))
            .select(*by, q_key, (F.col("_at") + 1).alias("rank"), F.col("_near.neighbors").alias("neighbor"),
                    F.col("_near.distances").alias("distance")))


def nearest_lists(query: DataFrame, reference: DataFrame, by: Sequence[str], q_key: str, r_key: str,
                  features: Sequence[str], k: int, exclude_self: bool = False, block_rows: int = 2048) -> DataFrame:
    """As ``knn_join``, with one row ``(by..., q_key, neighbors, distances)`` per query: two arrays in the
    order of the ranks, which take a fraction of the space of single rows."""
    by = list(by)
    feats = list(features)
    # fresh aliases: query and reference may be the same DataFrame (a self-join)
    q = query.select(*[F.col(c).alias(c) for c in [*by, q_key, *feats]])
    r = reference.select(*[F.col(c).alias(c) for c in by], F.col(r_key).alias("_rk"),
                         *[F.col(c).alias(c) for c in feats])
    nq = q.groupBy(*by).agg(F.count(F.lit(1)).alias("_nq"))
    nr = r.groupBy(*by).agg(F.count(F.lit(1)).alias("_nr"))
    # one row per group: the numbers of queries and references, and of their blocks around pivots
    # as a file, whose size is known, so that Spark need not shuffle the readings to join it
    sizes = store_table(nq.join(nr, on=by, how="inner").select(
        *by, "_nq", "_nr", F.ceil(F.col("_nq") / block_rows).cast("int").alias("_qbn"),
        F.ceil(F.col("_nr") / block_rows).cast("int").alias("_rbn")), "group_sizes")
    pairs, most = sizes.agg(F.sum(F.col("_nq").cast("double") * F.col("_nr")), F.max("_rbn")).first()
    blocks = BLOCKS_PER_CORE * query.sparkSession.sparkContext.defaultParallelism
    if (most or 0) > FEW_BLOCKS:
        share = share_within_reach(q, r, sizes, by, q_key, feats, k + exclude_self, block_rows)
        # many small blocks would copy the rows more often than few large ones
        if share <= CLUSTERED and share * most <= blocks:
            qb, rb = near_blocks(q, r, sizes.select(*by, "_qbn", "_rbn"), by, q_key, feats, k + exclude_self, block_rows)
            near = F.slice(F.array_sort(F.flatten(F.collect_list(F.arrays_zip("distances", "neighbors")))), 1, k)
            return (_nearest_in_blocks(qb, rb, by, PAIR, q_key, feats, k, exclude_self)
                    .groupBy(*by, q_key).agg(near.alias("_near"))
                    .select(*by, q_key, F.col("_near.neighbors").alias("neighbors"), F.col("_near.distances").alias("distances")))
    share = F.col("_nq").cast("double") * F.col("_nr") / F.lit(pairs or 1.0)
    parts = sizes.select(*by, F.greatest(F.ceil(share * blocks), F.ceil(F.col("_nq") / QUERY_ROWS)).cast("int").alias("_n"))
    qb = q.join(parts, on=by).withColumn("_b", F.pmod(F.xxhash64(F.col(q_key)), F.col("_n")).cast("int"))
    rb = r.join(parts, on=by).withColumn("_b", F.explode(F.sequence(F.lit(0), F.col("_n") - 1)))
    return _nearest_in_blocks(qb, rb, by, ["_b"], q_key, feats, k, exclude_self)
