"""What each of several filters removes from a corpus, for every order of applying them.

Every document becomes a 32-bit word: bit ``s`` tells whether it survives the set ``s`` of
filters. Adding up these words bit by bit gives the survivors of all 32 sets at once, and
they answer every question about any order: what a step removes, what earlier steps had
removed already, and what only one filter catches. The words are added with carry-save
adders, which count all bit positions of many words in a few operations. Only 32 counts
per part and task leave the tasks.

The filters:

* A: fewer than 200 words
* B: fewer than half of the words are distinct
* C: more than 2% of the characters are A to Z
* D: any of ``# $ % & * |``
* E: the text equals that of a document with a smaller id, wherever that one stands

Null texts count as empty. A row without an id has no smaller one, so it never fails E.
Rows that repeat an id are judged one by one.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from faultline.llm.storage import store

FILTERS = "ABCDE"
ALL = 2 ** len(FILTERS) - 1
UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = b"#$%&*|"
#: For each set of failed filters, the word of the filter sets that a document survives.
SURVIVAL = np.array([sum(1 << chosen for chosen in range(ALL + 1) if not chosen & failed)
                     for failed in range(ALL + 1)], np.uint32)


def text_failures(text: str) -> int:
    """The failed filters among A to D, as bits."""
    data = text.encode()
    words = data.split()  # bytes split exactly at the space and the controls 0x09 to 0x0D
    failed = (len(words) < 200, 100 * len(set(words)) < 50 * len(words),
              100 * (len(data) - len(data.translate(None, UPPER))) > 2 * len(text),
              len(data.translate(None, SYMBOLS)) < len(data))
    return sum(x << i for i, x in enumerate(failed))


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        failed, digest = [], []
        for value in batch.column("text"):
            text = value.as_py() or ""
            failed.append(text_failures(text))
            digest.append(hashlib.sha256(text.encode()).digest())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("part"), pa.array(failed, pa.int32()), pa.array(digest, pa.binary())],
            ["doc_id", "part", "failed", "digest"])


def bit_counts(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit words have each bit set, the lowest bit first."""
    counts = np.zeros(32, np.int64)
    weight = 1
    while len(words):
        carries = []
        while len(words) > 2:
            a, b, c = np.append(words, np.zeros(-len(words) % 3, np.uint32)).reshape(3, -1)
            carries.append(a & b | c & (a ^ b))
            words = a ^ b ^ c
        for word in words:
            counts += weight * (word >> np.arange(32, dtype=np.uint32) & np.uint32(1)).astype(np.int64)
        words = np.concatenate(carries) if carries else words[:0]
        weight *= 2
    return counts


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = batch.column("part").dictionary_encode()
        place = parts.indices.to_numpy()
        order = np.argsort(place, kind="stable")
        words = SURVIVAL[batch.column("failed").to_numpy()[order]]
        good, toxic = (batch.column(c).to_numpy(zero_copy_only=False)[order] for c in ("good", "toxic"))
        cuts = np.searchsorted(place[order], np.arange(len(parts.dictionary) + 1))
        for part, start, end in zip(parts.dictionary, cuts[:-1], cuts[1:], strict=True):
            own = slice(start, end)
            columns = [words[own], words[own][good[own]], words[own][toxic[own]]]
            yield pa.RecordBatch.from_arrays(
                [pa.array([part.as_py()] * (ALL + 1)), pa.array(range(ALL + 1), pa.int32()), *map(pa.array, map(bit_counts, columns))],
                ["part", "chosen", "alive", "good", "toxic"])


def _steps() -> list[tuple[str, int, int, int, int]]:
    """(order, step, filter, filters applied before, filters applied after) for all orders."""
    rows = []
    for order in itertools.permutations(range(len(FILTERS))):
        before = 0
        for step, own in enumerate(order, 1):
            rows.append(("".join(FILTERS[i] for i in order), step, own, before, before | 1 << own))
            before |= 1 << own
    return rows


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    order, step, own, before, after = map(np.array, zip(*_steps(), strict=True))
    for batch in batches:
        for row in batch.to_pylist():
            alive, good, toxic = (np.array([x[c] for x in row["survivors"]]) for c in ("alive", "good", "toxic"))
            removed = alive[before] - alive[after]
            shapley = np.zeros(len(FILTERS), np.int64)
            np.add.at(shapley, own, removed)
            columns = {
                "kept": alive[after], "removed": removed, "redundant": alive[0] - alive[1 << own] - removed,
                "unique_fails": alive[ALL ^ 1 << own] - alive[ALL], "good_lost": good[before] - good[after],
                "toxic_lost": toxic[before] - toxic[after], "shapley": shapley[own]}
            yield pa.RecordBatch.from_pydict(
                {"part": pa.array([row["part"]] * len(order)), "filter_order": pa.array(order),
                 "step": pa.array(step, pa.int32())} | {name: pa.array(x, pa.int64()) for name, x in columns.items()})


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """One row per part, order of the filters and step, with counts of documents of the part.

    ``docs`` needs ``doc_id``, ``text`` and the column named by ``part`` (null counts as the empty
    string); ``labels`` needs ``doc_id``, ``quality`` and ``toxic``, and may cover only some
    documents. Returns part, filter_order, step, kept (after the step), removed (by it), redundant
    (failing its filter, but removed earlier), unique_fails (failing no other filter), good_lost and
    toxic_lost (removed by it, by label) and shapley (removed by its filter, added up over all
    orders). An empty table has no parts and gives no rows.
    """
    texts = docs.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), "text")
    judged = store(texts.mapInArrow(_judge, "doc_id long, part string, failed int, digest binary"), "judged")
    # the first document of each text, joined by its id: a text with very many copies is no hot key
    first = (judged.where("doc_id IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
             .withColumn("first", F.lit(True)))
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    copy = F.col("doc_id").isNotNull() & F.col("first").isNull()
    facts = (judged.join(first, ["doc_id", "digest"], "left").join(marks, "doc_id", "left")
             .select("part", (F.col("failed") + F.when(copy, 16).otherwise(0)).alias("failed"),
                     F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic")))
    counts = (facts.mapInArrow(_count, "part string, chosen int, alive long, good long, toxic long")
              .groupBy("part", "chosen").agg(*(F.sum(c).alias(c) for c in ("alive", "good", "toxic"))))
    survivors = counts.groupBy("part").agg(
        F.sort_array(F.collect_list(F.struct("chosen", "alive", "good", "toxic"))).alias("survivors"))
    return survivors.mapInArrow(
        _report, "part string, filter_order string, step int, kept long, removed long, redundant long, "
                 "unique_fails long, good_lost long, toxic_lost long, shapley long")
