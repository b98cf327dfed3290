"""The filter audit against removing documents one filter after the other."""

from __future__ import annotations

import itertools
import re

import numpy as np
import pytest

from faultline.llm import filter_audit

DOCS = "doc_id long, source string, text string, part string"
LABELS = "doc_id long, quality int, toxic int"


def fails(doc_id: int, text: str, docs: list[tuple]) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {name for name, failed in {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": re.search(r"[#$%&*|]", text) is not None,
        "E": any(other < doc_id and (twin or "") == text for other, _, twin, _ in docs),
    }.items() if failed}


def expected(docs: list[tuple], labels: list[tuple]) -> set[tuple]:
    failed = {doc_id: fails(doc_id, text or "", docs) for doc_id, _, text, _ in docs}
    good, toxic = ({row[0] for row in labels if row[i] == 1} for i in (1, 2))
    rows = set()
    for part in {source or "" for _, source, _, _ in docs}:
        own = {doc_id for doc_id, source, _, _ in docs if (source or "") == part}
        shapley = dict.fromkeys("ABCDE", 0)
        steps = []
        for order in map("".join, itertools.permutations("ABCDE")):
            left = set(own)
            for step, name in enumerate(order, 1):
                gone = {x for x in left if name in failed[x]}
                before = {x for x in own - left if name in failed[x]}
                left -= gone
                shapley[name] += len(gone)
                steps.append((part, order, step, len(left), len(gone), len(before),
                              sum(failed[x] == {name} for x in own), len(gone & good), len(gone & toxic), name))
        rows |= {(*row[:-1], shapley[row[-1]]) for row in steps}
    return rows


@pytest.fixture(scope="module")
def docs() -> list[tuple]:
    """Made-up texts that fail different sets of filters."""
    rng = np.random.default_rng(3)
    long = " ".join(f"w{i}" for i in range(250))
    texts = [None, "", " \t\n", "word " * 300, long, long + " #", long.title(), "word " * 300, "A" * 50, long + "\x1cx", "é & ö"]
    return [(i, rng.choice([None, "", "web", "books"]), texts[rng.integers(len(texts))], "x") for i in range(80)]


def test_matches_one_by_one_removal(spark, docs):
    labels = [(i, int(i % 3 == 0), None if i % 5 else 1) for i in range(0, 100, 2)]
    got = filter_audit.audit_filters(spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, LABELS))
    rows = [tuple(row) for row in got.collect()]
    assert len(rows) == len(set(rows)) == 600 * 3
    assert set(rows) == expected(docs, labels)


def test_bit_counts_of_many_words():
    words = np.random.default_rng(1).integers(0, 2**32, 10_001, dtype=np.uint32)
    assert filter_audit.bit_counts(words).tolist() == [int((words >> np.uint32(b) & 1).sum()) for b in range(32)]
    assert filter_audit.bit_counts(words[:0]).tolist() == [0] * 32


def test_rows_without_id_and_empty_tables(spark):
    labels = spark.createDataFrame([], LABELS)
    docs = spark.createDataFrame([(None, "web", "same", "x"), (None, "web", "same", "x"), (4, "web", "same", "x"), (5, "web", "same", "x")], DOCS)
    last = filter_audit.audit_filters(docs, labels).where("filter_order = 'EABCD' AND step = 1").first()
    assert (last["kept"], last["removed"]) == (3, 1)
    assert filter_audit.audit_filters(docs.limit(0), labels).count() == 0
