"""Near-duplicate documents by circulant MinHash.

A document's set holds the hashes of its five-word shingles (A to Z in lower case; a text
of one to four words is one shingle). One random permutation scatters the shingles over a
ring, a second one gives every place of the ring a value; signature coordinate k is the
least value found k places further on. So two permutations serve all coordinates, and the
coordinates of a shingle lie side by side in memory. Bands of six coordinates select
candidates: a pair at the threshold 0.75 misses all 70 bands about once in a million. Texts that
share a bucket get a longer signature, one bit per coordinate, which tells a similarity of 0.6
from one of 0.75 before any text is fetched. Parity bits tell more of texts with up to some
hundred shingles, and lose no link: every shingle flips one of 1,024 bits, so two sets differ in at least
as many shingles as in bits.

Documents with equal sets form one class and only its first document is compared. Within a
band's bucket members are checked against one of them at a time; after grouping, only members
of different groups are still compared, so a large group of near copies costs a number of
comparisons in proportion to its size. Every link is confirmed by the exact Jaccard
similarity of the full sets.

Texts that are null or without words have no set and link with nothing. Rows without an id
are returned with a null component and are kept. Rows that repeat an id count as one
document, which links by any of their texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from faultline.llm import text
from faultline.llm.components import bucket_links, connected_components
from faultline.llm.storage import store

WIDTH = 5
RING = 1 << 20
BANDS, ROWS = 70, 6
#: The longer signature in words of 64 bits. At 0.75 a pair differs in an eighth of all bits on average;
#: the bound lies five standard deviations above.
SKETCH_WORDS = 16
MOST_DIFFERING = int(8 * SKETCH_WORDS + 5 * (7 * SKETCH_WORDS) ** 0.5)


@cache
def _ring() -> np.ndarray:
    """The second permutation, continued past its end so that every shift is one slice."""
    values = np.random.default_rng(20_011).permutation(RING).astype(np.uint32)
    return np.concatenate((values, values[:max(BANDS * ROWS, 64 * SKETCH_WORDS)]))


def shingle_sets(column: pa.Array, width: int = WIDTH) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for part in text.slices(column):
        found = text.words(part)
        word = text.hashes(part, found, lower=True)
        shingle, start = text.windows(word, found.text, width)
        cut = np.searchsorted(found.text[start], np.arange(part.rows + 1))
        bounds = np.searchsorted(found.text, np.arange(part.rows + 1))
        for i in range(part.rows):
            own = shingle[cut[i]:cut[i + 1]]
            if not len(own) and bounds[i + 1] > bounds[i]:
                few = word[bounds[i]:bounds[i + 1]]
                own = text.mix((few * text.factors(len(few), 13)).sum(keepdims=True, dtype=np.uint64))
            yield np.unique(own)


def signature(shingles: np.ndarray, coordinates: int = BANDS * ROWS) -> np.ndarray:
    """The first coordinates of one non-empty set."""
    ring = np.lib.stride_tricks.sliding_window_view(_ring(), coordinates)
    place = (text.mix(shingles + np.uint64(0x5851F42D4C957F2D)) >> np.uint64(44)).astype(np.int64)
    least = ring[place[:512]].min(axis=0)
    for i in range(512, len(place), 512):
        np.minimum(least, ring[place[i:i + 512]].min(axis=0), out=least)
    return least


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    weights = text.factors(ROWS, 17)
    salt = text.factors(BANDS, 19)
    for batch in batches:
        size, class_hash, bands = [], [], []
        for shingles in shingle_sets(batch.column("text")):
            size.append(len(shingles))
            if not len(shingles):
                class_hash.append(None)
                bands.append(None)
                continue
            own = signature(shingles)
            twice = [int(text.mix(shingles * f).sum(dtype=np.uint64)) for f in weights[:2]]
            class_hash.append(b"".join(x.to_bytes(8, "big") for x in twice))
            rows = own.reshape(BANDS, ROWS).astype(np.uint64)
            bands.append(text.mix((rows * weights).sum(axis=1, dtype=np.uint64) + salt).view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(size, pa.int64()), pa.array(class_hash, pa.binary()),
             pa.array(bands, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "class_hash", "bands"])


def parities(shingles: np.ndarray) -> np.ndarray:
    """The parity bits of one set, in words of 64 bits."""
    flips = np.bincount((text.mix(shingles) >> np.uint64(54)).astype(np.int64), minlength=1024)
    return np.packbits((flips & 1).astype(np.uint8)).view(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        size, sketch, parity = [], [], []
        for shingles in shingle_sets(batch.column("text")):
            size.append(len(shingles))
            bits = text.mix(signature(shingles, 64 * SKETCH_WORDS).astype(np.uint64)) & np.uint64(1) if len(shingles) else []
            sketch.append(np.packbits(np.asarray(bits, np.uint8)).view(np.int64))
            parity.append(parities(shingles))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(size, pa.int64()), pa.array(sketch, pa.list_(pa.int64())),
             pa.array(parity, pa.list_(pa.int64())), batch.column("text")],
            ["id", "n_shingles", "sketch", "parity", "text"])


def _similar(threshold: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(shingle_sets(batch.column("x")), shingle_sets(batch.column("y")), strict=True):
                both = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(both > 0 and 100 * both >= threshold * (len(a) + len(b) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return lambda pairs: (pairs.select("a", "b", F.col("x.text").alias("x"), F.col("y.text").alias("y"))
                          .mapInArrow(run, "a long, b long"))


def near_duplicates(docs: DataFrame, threshold: int = 75) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles, component_id, kept.

    ``docs`` needs ``doc_id`` (long) and ``text``; ``threshold`` is a percentage, 75 at least.
    """
    if threshold < 75:
        raise ValueError("the bands find pairs from a similarity of 0.75 on")
    docs = docs.select("doc_id", "text")
    schema = "doc_id long, n_shingles long, class_hash binary, bands array<long>"
    described = store(docs.mapInArrow(_describe, schema), "signatures")
    named = described.where("doc_id IS NOT NULL AND n_shingles > 0")
    classes = named.groupBy("class_hash").agg(F.min("doc_id").alias("doc_id"))
    heads = store(named.join(classes, ["class_hash", "doc_id"], "left_semi")
                  .dropDuplicates(["class_hash", "doc_id"]),
                  "class-heads")
    alike = (named.select("class_hash", "doc_id").join(classes.withColumnRenamed("doc_id", "b"), "class_hash")
             .select(F.col("doc_id").alias("a"), "b").where("a <> b"))

    buckets = heads.select(F.explode("bands").alias("bucket"), F.col("doc_id").alias("id"))
    names, flips = [f"s{i}" for i in range(SKETCH_WORDS)], [f"p{i}" for i in range(16)]

    def differing(words: list[str]) -> Column:
        return sum((F.bit_count(F.col(f"x.{w}").bitwiseXOR(F.col(f"y.{w}"))) for w in words), F.lit(0))

    plausible = (100 * F.least("x.n_shingles", "y.n_shingles") >= threshold * F.greatest("x.n_shingles", "y.n_shingles")) & (
        differing(names) <= MOST_DIFFERING) & (
        (100 + threshold) * differing(flips) <= (100 - threshold) * (F.col("x.n_shingles") + F.col("y.n_shingles")))

    def content(ids: DataFrame) -> DataFrame:
        texts = docs.withColumnRenamed("doc_id", "id").join(ids, "id", "left_semi").distinct()
        return (texts.mapInArrow(_sketch, "id long, n_shingles long, sketch array<long>, parity array<long>, text string").where("n_shingles > 0")
                .select("id", F.struct("n_shingles", *(F.col("sketch")[i].alias(s) for i, s in enumerate(names)),
                                       *(F.col("parity")[i].alias(p) for i, p in enumerate(flips)), "text").alias("item")))

    links = bucket_links(buckets, content, plausible, _similar(threshold))
    final = connected_components(links.unionByName(alike), "a", "b")

    return (described.select("doc_id", "n_shingles").join(final, F.col("doc_id") == F.col("node"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def drop_near_duplicates(docs: DataFrame, threshold: int = 75) -> DataFrame:
    """``docs`` with one document of each group of near copies, all columns unchanged."""
    gone = near_duplicates(docs, threshold).where("NOT kept").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)
