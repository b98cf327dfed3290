"""Near-duplicate documents by SimHash: fingerprints that differ in few of their 64 bits.

A text's words (A to Z in lower case) give four-word shingles, repeats included; a text of one
to three words is one shingle. A bit of the fingerprint is set if it is set in more than half of
the shingles' XXH64 values (seed 42). Texts without words have fingerprint zero.

The search follows the generalised pigeonhole principle. The bits are dealt into parts, with
correlated bits together. If every part ``i`` gets a threshold ``t_i`` and the ``t_i + 1`` add up to the
limit plus one, then fingerprints within the limit are within ``t_i`` in some part. The number of
parts and their thresholds are chosen by dynamic programming, so that the estimated number of
probes and comparisons is least: few bits and threshold 0 for small tables, more bits with
probes of neighbouring values for large ones. The choice changes the cost, never the result.

Fingerprints that share a probed value are compared bit by bit. Values with more than ``CROWD``
fingerprints would need too many comparisons; for their members, every value within half the
limit of a fingerprint becomes a meeting point instead. Two fingerprints are within the limit
exactly if they meet, so this costs a fixed number of rows per fingerprint.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from faultline.llm.components import connected_components
from faultline.llm.storage import store

BITS = 64
WIDTH = 4
LIMIT = 4
CROWD = 1 << 15
#: A row that is shuffled and sorted costs about as much as this many comparisons.
ROW_COST = 50
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(itertools.islice(words, i, None) for i in range(min(WIDTH, len(words))))))
    counts, total = np.zeros(BITS, np.int64), 0
    while part := b"".join([xxhash.xxh64_digest(shingle, 42) for shingle in itertools.islice(shingles, 1 << 14)]):
        values = np.frombuffer(part, np.uint8).reshape(-1, 8)
        counts += np.unpackbits(values, axis=1).sum(axis=0, dtype=np.int64)
        total += len(values)
    return int.from_bytes(np.packbits(2 * counts > total).tobytes(), "big", signed=True)


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = [fingerprint(text.as_py()) for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints, pa.int64())], ["doc_id", "print"])


def _bits(prints: np.ndarray) -> np.ndarray:
    return (prints.view(np.uint64)[:, None] >> np.arange(BITS, dtype=np.uint64) & np.uint64(1)).astype(np.float32)


def _pairs_of_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many fingerprints have both bits set, for each pair of bits."""
    both = np.zeros((BITS, BITS), np.int64)
    for batch in batches:
        bits = _bits(batch.column("print").to_numpy())
        both += (bits.T @ bits).astype(np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(range(BITS * BITS), pa.int32()), pa.array(both.ravel())], ["cell", "n"])


def group_bits(correlation: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the bits into parts of nearly equal size, each with bits that go together."""
    free, groups = list(range(BITS)), []
    strength = np.abs(correlation)
    for i in range(parts):
        group = [max(free, key=lambda b: strength[b, free].sum())]
        free.remove(group[0])
        while len(group) < (BITS + i) // parts:
            group.append(max(free, key=lambda b: strength[b, group].sum()))
            free.remove(group[-1])
        groups.append(sorted(group))
    return groups


def _within(differ: np.ndarray, limit: int) -> np.ndarray:
    """The chance that at most 0, 1, ... ``limit`` of some bits differ, given the chance of each."""
    chance = np.zeros(limit + 1)
    chance[0] = 1
    for p in differ:
        chance = chance * (1 - p) + np.concatenate(([0], chance[:-1])) * p
    return chance.cumsum()


def choose_parts(both: np.ndarray, n: int, limit: int = LIMIT) -> list[tuple[list[int], int]]:
    """(bits, threshold) for each part to probe, for ``n`` fingerprints.

    ``both`` counts the fingerprints that have both bits of a pair set.
    """
    share = both.diagonal() / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    correlation = (both / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread)
    differ = 2 * share * (1 - share)
    best = None
    for parts in range(1, limit + 2):
        groups = group_bits(correlation, parts)
        plans = {0: (0.0, [])}  # by the thresholds plus one that are used up: cost and plan
        for group in groups:
            chance = _within(differ[group], limit)
            longer = {}
            for used, (cost, plan) in plans.items():
                for t in range(-1, limit - used + 1):
                    probes = sum(math.comb(len(group), k) for k in range(t + 1))
                    more = cost + (n * probes * ROW_COST + n * n / 2 * chance[t] if t >= 0 else 0)
                    if used + t + 1 not in longer or more < longer[used + t + 1][0]:
                        longer[used + t + 1] = more, plan + ([(group, t)] if t >= 0 else [])
            plans = longer
        if best is None or plans[limit + 1][0] < best[0]:
            best = plans[limit + 1]
    return best[1]


def _flips(bits: list[int], most: int) -> np.ndarray:
    """Masks that flip up to ``most`` of the given bits, the one without flips first."""
    return np.array([sum(1 << b for b in chosen) for k in range(most + 1) for chosen in itertools.combinations(bits, k)], np.uint64)


def _probes(parts: list[tuple[list[int], int]]):
    """Each fingerprint under its own value of every part, and under the values to probe."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column("print").to_numpy().view(np.uint64)
            for i, (bits, threshold) in enumerate(parts):
                own = prints & np.uint64(sum(1 << b for b in bits))
                for flips in _flips(bits, threshold):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(own), i, np.int32)), pa.array((own ^ flips).view(np.int64)),
                         pa.array(np.full(len(own), not flips)), batch.column("print")], ["part", "value", "home", "print"])
    return run


def _compare(limit: int):
    """Links between fingerprints under the same value; the rows come sorted by part and value."""
    def links(part, value, home, prints) -> pa.RecordBatch:
        found = []
        here = np.arange(len(prints))
        for ahead in range(1, len(prints)):
            here = here[here + ahead < len(prints)]
            here = here[(part[here] == part[here + ahead]) & (value[here] == value[here + ahead])]
            if not len(here):
                break
            there = here + ahead
            near = np.bitwise_count((prints[here] ^ prints[there]).view(np.uint64)) <= limit
            near &= (home[here] | home[there]) & (prints[here] != prints[there])
            found.append(np.stack((prints[here[near]], prints[there[near]])))
        a, b = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("part", "value", "home", "print")]
            if rest is not None:
                rows = [np.concatenate(pair) for pair in zip(rest, rows, strict=True)]
            # the last value may go on in the next batch
            last = np.flatnonzero((rows[0] != rows[0][-1:]) | (rows[1] != rows[1][-1:]))
            cut = last[-1] + 1 if len(last) else 0
            rest = [x[cut:] for x in rows]
            if cut:
                yield links(*(x[:cut] for x in rows))
        if rest is not None:
            yield links(*rest)
    return run


def _surroundings(limit: int):
    """Every value within half the limit of each fingerprint."""
    flips = _flips(list(range(BITS)), limit // 2)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column("print").to_numpy()
            for few in range(0, len(prints), 256):
                own = prints[few:few + 256]
                yield pa.RecordBatch.from_arrays(
                    [pa.array((own.view(np.uint64)[:, None] ^ flips).ravel().view(np.int64)), pa.array(np.repeat(own, len(flips)))],
                    ["meeting", "print"])
    return run


def near_fingerprints(prints: DataFrame, limit: int = LIMIT, crowd: int = CROWD) -> DataFrame:
    """Links (a, b) that join all distinct values of ``print`` (long) within ``limit`` differing bits.

    ``limit`` must be even. Values that are linked through others may lack a link of their own.
    """
    if limit % 2:
        raise ValueError("meeting points lie half the limit away, so the limit must be even")
    prints = store(prints.select("print").distinct(), "prints")
    cells = prints.mapInArrow(_pairs_of_bits, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    both = np.zeros(BITS * BITS)
    for cell, n in cells:
        both[cell] = n
    parts = choose_parts(both.reshape(BITS, BITS), prints.count(), limit)

    probes = store(prints.mapInArrow(_probes(parts), "part int, value long, home boolean, print long"), "probes")
    crowded = store(probes.groupBy("part", "value").agg(F.count("*").alias("n")).where(F.col("n") > crowd), "crowded")
    others = probes.join(crowded, ["part", "value"], "left_anti")
    compared = (others.repartition("part", "value").sortWithinPartitions("part", "value")
                .mapInArrow(_compare(limit), "a long, b long"))

    members = probes.join(crowded, ["part", "value"], "left_semi").select("print").distinct()
    # no more fingerprints than the surroundings of one value can meet there
    met = (members.mapInArrow(_surroundings(limit), "meeting long, print long")
           .groupBy("meeting").agg(F.collect_list("print").alias("prints")).where(F.size("prints") > 1))
    return compared.unionByName(met.select(F.explode("prints").alias("a"), F.col("prints")[0].alias("b")).where("a <> b"))


def link_documents(docs: DataFrame, limit: int = LIMIT) -> DataFrame:
    """One row per row of ``docs``: doc_id, fingerprint (16 hex digits), component_id.

    ``docs`` needs ``doc_id`` (long) and ``text`` (null counts as empty). The component is the smallest
    id that can be reached over links; documents with the same fingerprint are linked. A row
    without an id belongs to the component of its fingerprint, which is null if no row there has one.
    """
    printed = store(docs.select("doc_id", "text").mapInArrow(_fingerprints, "doc_id long, print long"), "fingerprints")
    groups = connected_components(near_fingerprints(printed, limit), "a", "b")
    first = printed.groupBy("print").agg(F.min("doc_id").alias("doc_id"))
    grouped = store(first.join(groups, F.col("print") == F.col("node"), "left")
                    .select("print", "doc_id", "component"), "groups")
    smallest = (grouped.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("least")))
    component = grouped.join(smallest, "component", "left").select("print", F.coalesce("least", "doc_id").alias("component_id"))
    return printed.join(component, "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
