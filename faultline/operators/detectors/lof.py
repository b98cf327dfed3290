"""Local outlier factor (novelty mode) from neighbour lists.

k_distance(o) is the distance to o's k-th neighbour; reach(p, o) = max(d(p, o),
k_distance(o)); lrd(p) = 1 / (mean reach over p's neighbours + 1e-10); LOF(p) = mean
lrd of p's neighbours / lrd(p). Fitting excludes each training row from its own
neighbours; scoring does not.

Each row keeps its neighbours in one list, which is never taken apart into rows. To look up what is
known of the neighbours, lists are dealt into blocks and the group's table, two or three numbers a
row, streams past each block. So the shuffled data grows with the lists and not with
several copies of every pair, and no task holds a whole group.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faultline.operators._util import spread
from faultline.operators.detectors.knn import BLOCKS_PER_CORE, QUERY_ROWS, nearest_lists
from faultline.session import store_table

# the task kernels below run on executors that need not have this package installed
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EPS = 1e-10
DEFAULT_CUTOFF = 1.5


def neighbour_count(train: DataFrame, by: Sequence[str], k: int, exclude_self: bool = True) -> DataFrame:
    """Per group the number of neighbours used: max(1, min(k, n - 1)) when fitting on the
    training rows themselves, min(k, n) otherwise."""
    n = train.groupBy(*list(by)).agg(F.count(F.lit(1)).alias("_n"))
    eff = F.greatest(F.lit(1), F.least(F.lit(k), F.col("_n") - 1)) if exclude_self else F.least(F.lit(k), F.col("_n"))
    return n.select(*list(by), eff.cast("int").alias("n_neighbors"))


def limit_neighbours(nb: DataFrame, k_table: DataFrame, by: Sequence[str]) -> DataFrame:
    """Cut the lists to the group's ``n_neighbors`` (k_table may add more key columns, e.g.
    a sweep of k). A stored ``k_table`` spares a shuffle of the lists."""
    cut = {c: F.slice(c, F.lit(1), F.col("n_neighbors")) for c in ("neighbors", "distances")}
    return nb.join(k_table, on=list(by)).withColumns(cut).drop("n_neighbors")


class _Block:
    """Some rows' neighbours and the figures found for them so far."""

    def __init__(self, lists: list[pa.RecordBatch], figures: list[str]):
        rows = pa.Table.from_batches(lists).combine_chunks()
        keys, near = (rows.column(c).combine_chunks() for c in ("_k", "neighbors"))
        keys = keys.dictionary_encode(null_encoding="encode")
        self.keys = keys.dictionary
        self.owner = np.repeat(keys.indices.to_numpy(), pc.list_value_length(near).to_numpy())
        near = near.flatten().dictionary_encode(null_encoding="encode")
        self.wanted, self.neighbor = near.dictionary, near.indices.to_numpy()
        self.distance = rows.column("distances").combine_chunks().flatten().to_numpy() if "k_distance" in figures else None
        self.known = np.zeros(len(self.wanted), dtype=bool)
        self.figures = {c: np.zeros(len(self.wanted)) for c in figures}

    def show(self, table: list[pa.RecordBatch]) -> None:
        rows = pa.Table.from_batches(table).combine_chunks()
        at = pc.fill_null(pc.index_in(rows.column("_rk"), value_set=self.wanted, skip_nulls=True), -1).to_numpy()
        hit = at >= 0
        self.known[at[hit]] = True
        for c, values in self.figures.items():
            values[at[hit]] = rows.column(c).to_numpy()[hit]

    def means(self, by: dict[str, pa.Scalar], key: str) -> pa.RecordBatch:
        known = self.known[self.neighbor]
        owner, neighbor = self.owner[known], self.neighbor[known]
        n = np.bincount(owner, minlength=len(self.keys))
        some = np.flatnonzero(n)
        out = {**{c: pa.repeat(value, len(some)) for c, value in by.items()}, key: self.keys.take(pa.array(some))}
        for c, values in self.figures.items():
            each = values[neighbor]
            if c == "k_distance":
                each = np.maximum(each, self.distance[known])
            out[f"_{c}"] = np.bincount(owner, weights=each, minlength=len(self.keys))[some] / n[some]
        return pa.RecordBatch.from_pydict(out)


def _look_up(by: list[str], key: str, figures: list[str]):
    """Over rows sorted by group and block, lists before the table."""
    together = [*by, "_b", "_known"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, lists, table, block = None, [], [], None

        def compare() -> None:
            nonlocal lists, table, block
            if lists:
                block, lists = _Block(lists, figures), []
            if block and table:
                block.show(table)
            table = []

        def found() -> Iterator[pa.RecordBatch]:
            compare()
            if block:
                means = block.means(dict(zip(by, at)), key)
                yield from (means.slice(i, 10_000) for i in range(0, means.num_rows, 10_000))

        for batch in batches:
            new = np.zeros(batch.num_rows, dtype=bool)
            for c in together:
                column = batch.column(c)
                new[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
            cuts = [0, *np.flatnonzero(new), batch.num_rows] if batch.num_rows else []
            for start, end in zip(cuts, cuts[1:]):
                here = [batch.column(c)[start] for c in together]
                if at != here[:-1]:
                    yield from found()
                    at, block = here[:-1], None
                (table if here[-1].as_py() else lists).append(batch.slice(start, end - start))
                if sum(x.num_rows for x in table) >= QUERY_ROWS:
                    compare()
        yield from found()

    return run


def neighbour_means(lists: DataFrame, table: DataFrame, by: Sequence[str], key: str, table_key: str,
                    figures: Sequence[str], counted: DataFrame | None = None) -> DataFrame:
    """``(by..., key, _<figure>...)``: each figure of ``table``, averaged over a row's neighbours. A neighbour's
    ``k_distance`` counts as the reach, no less than the distance to it.

    Groups are sized by ``counted``, for lists that are not stored yet.
    """
    by, figures = list(by), list(figures)
    counted = lists if counted is None else counted
    sizes = store_table(counted.groupBy(*by).agg(F.count(F.lit(1)).alias("_rows")), "group_sizes")
    blocks = BLOCKS_PER_CORE * lists.sparkSession.sparkContext.defaultParallelism
    share = F.col("_rows") / F.lit(sizes.agg(F.sum("_rows")).first()[0] or 1)
    parts = sizes.select(*by, F.greatest(F.ceil(share * blocks), F.ceil(F.col("_rows") / QUERY_ROWS)).cast("int").alias("_n"))
    arrays = ["neighbors", "distances"] if "k_distance" in figures else ["neighbors"]
    none = [F.lit(None).cast("double").alias(c) for c in figures]
    empty = [F.array().cast(lists.schema[c].dataType).alias(c) for c in arrays]  # passed on much faster than nulls
    key_type, table_type = lists.schema[key].dataType, table.schema[table_key].dataType
    left = lists.join(parts, on=by).select(
        *by, F.pmod(F.xxhash64(key), F.col("_n")).cast("int").alias("_b"), F.lit(False).alias("_known"),
        F.col(key).alias("_k"), *arrays, F.lit(None).cast(table_type).alias("_rk"), *none)
    right = table.join(parts, on=by).select(
        *by, F.explode(F.sequence(F.lit(0), F.col("_n") - 1)).alias("_b"), F.lit(True).alias("_known"),
        F.lit(None).cast(key_type).alias("_k"), *empty, F.col(table_key).alias("_rk"), *figures)
    schema = T.StructType([*(T.StructField(c, lists.schema[c].dataType) for c in [*by, key]),
                           *(T.StructField(f"_{c}", T.DoubleType()) for c in figures)])
    keys = [*by, "_b"]
    return (spread(left.unionAll(right), keys).sortWithinPartitions(*keys, "_known")
            .mapInArrow(_look_up(by, key, figures), schema))


def lof_model(train_nb: DataFrame, by: Sequence[str], key: str) -> DataFrame:
    """(by..., key, k_distance, lrd, lof) from stored neighbour lists of the training rows, limited to k."""
    by = list(by)
    last = F.element_at("distances", -1)
    kdist = store_table(train_nb.where(F.size("distances") > 0).groupBy(*by, key).agg(F.max(last).alias("k_distance")), "k_distances")
    reach = neighbour_means(train_nb, kdist, by, key, key, ["k_distance"])
    lrd = store_table(reach.select(*by, key, (1.0 / (F.col("_k_distance") + EPS)).alias("lrd")), "densities")
    near = neighbour_means(train_nb, lrd, by, key, key, ["lrd"])
    return (kdist.join(lrd, on=[*by, key]).join(near, on=[*by, key])
            .select(*by, key, "k_distance", "lrd", (F.col("_lrd") / F.col("lrd")).alias("lof")))


def lof_scores(query_nb: DataFrame, model: DataFrame, by: Sequence[str], key: str,
               model_key: str | None = None, counted: DataFrame | None = None) -> DataFrame:
    """(by..., key, lrd, anomaly_score) for query rows from their neighbour lists (limited
    to k) and the fitted model; ``counted`` as for ``neighbour_means``."""
    means = neighbour_means(query_nb, model, by, key, model_key or key, ["k_distance", "lrd"], counted)
    lrd = 1.0 / (F.col("_k_distance") + EPS)
    return means.select(*by, key, lrd.alias("lrd"), (F.col("_lrd") / lrd).alias("anomaly_score"))


def fit_lof(train: DataFrame, by: Sequence[str], key: str, features: Sequence[str], k: int,
            block_rows: int = 2048) -> tuple[DataFrame, DataFrame]:
    """Fit on ``train``; returns (model, k_table)."""
    k_table = store_table(neighbour_count(train, by, k, exclude_self=True), "neighbour_counts")
    nb = store_table(nearest_lists(train, train, by, key, key, features, k, exclude_self=True, block_rows=block_rows), "neighbours")
    return lof_model(nb, by, key), k_table


def score_lof(query: DataFrame, train: DataFrame, model: DataFrame, k_table: DataFrame, by: Sequence[str],
              q_key: str, r_key: str, features: Sequence[str], k: int, block_rows: int = 2048) -> DataFrame:
    nb = nearest_lists(query, train, by, q_key, r_key, features, k, exclude_self=False, block_rows=block_rows)
    counts = store_table(k_table, "neighbour_counts")
    return lof_scores(limit_neighbours(nb, counts, by), model, by, q_key, r_key, query)
