"""Score rows with the model of their group, where the rows lie.

Models are small and readings are many, so the models travel. If all of them fit ``held_bytes``,
every task holds them and the rows aren't shuffled at all. Otherwise the rows of a group are
hashed into buckets of bounded size, and each bucket meets its model in a ``cogroup`` task.
Both ways give the same scores.

``by`` may name columns that the rows lack, such as the seed of a forest. A row is then
scored by every model that agrees with it on the columns they share, in one pass.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faultline.operators._util import join_on, spread

# the task kernels below run on executors that need not have this package installed
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HELD_BYTES = 64 * 2**20


def score_groups(rows: DataFrame, models: DataFrame, by: Sequence[str], key: str, features: Sequence[str],
                 prepare: Callable[[pd.DataFrame], object], score: Callable[[object, np.ndarray], np.ndarray],
                 model_bytes: Column, out: str = "score", held_bytes: int = HELD_BYTES,
                 bucket_rows: int = 50_000) -> DataFrame:
    """``(by..., key, out)`` for every row that has a model.

    ``prepare`` turns a group's rows of ``models`` into the state that ``score`` applies to a matrix of
    features. ``model_bytes`` is the size of one row of ``models``.
    """
    by, features = list(by), list(features)
    shared = [c for c in by if c in rows.columns]
    types = {f.name: f.dataType for f in [*models.schema.fields, *rows.schema.fields]}
    schema = T.StructType([*[T.StructField(c, types[c]) for c in [*by, key]], T.StructField(out, T.DoubleType())])
    rows = rows.select(*shared, key, *features).dropna(subset=shared) if shared else rows.select(key, *features)

    def states(table: pd.DataFrame) -> list[tuple]:
        return [(group, prepare(part)) for group, part in table.groupby(by, sort=False)]

    def scored(part: pd.DataFrame, fitted: list[tuple]) -> Iterator[list[np.ndarray]]:
        """A list of columns for each model."""
        X = part[features].to_numpy(dtype=np.float64)
        for group, state in fitted:
            yield [*(np.full(len(part), value, dtype=object) for value in group), part[key].to_numpy(), score(state, X)]

    def frame(columns: Sequence[np.ndarray]) -> pd.DataFrame:
        # with their own types: pandas would keep text in pieces, which Arrow's structs don't take
        return pd.DataFrame({c: pd.Series(v, dtype=v.dtype) for c, v in zip(schema.names, columns)})

    if (models.agg(F.sum(model_bytes)).first()[0] or 0) <= held_bytes:
        fitted: dict[tuple, list] = {}
        for group, state in states(models.toPandas()):
            fitted.setdefault(tuple(v for c, v in zip(by, group) if c in shared), []).append((group, state))
        held = rows.sparkSession.sparkContext.broadcast(fitted)

        def in_place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for group, part in batch.groupby(shared, sort=False) if shared else [((), batch)]:
                    yield from map(frame, scored(part, held.value.get(group, [])))

        return rows.mapInPandas(in_place, schema)

    def in_bucket(part: pd.DataFrame, table: pd.DataFrame) -> pd.DataFrame:
        results = list(scored(part, states(table))) if len(part) and len(table) else []
        return frame([np.concatenate(pieces) for pieces in zip(*results)]) if results else pd.DataFrame(columns=schema.names)

    buckets = rows.groupBy(*shared).agg(F.ceil(F.count(F.lit(1)) / bucket_rows).cast("int").alias("_nb"))
    dealt = join_on(rows, buckets, shared).withColumn("_b", F.pmod(F.xxhash64(key), F.col("_nb")).cast("int")).drop("_nb")
    copies = (join_on(models, buckets.where("_nb > 0"), shared)
              .withColumn("_b", F.explode(F.sequence(F.lit(0), F.col("_nb") - 1))).drop("_nb"))
    keys = [*shared, "_b"]
    return (spread(dealt, keys).groupBy(*keys).cogroup(spread(copies, keys).groupBy(*keys))
            .applyInPandas(in_bucket, schema))
