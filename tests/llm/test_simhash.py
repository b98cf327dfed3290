"""Fingerprints and their links against a comparison of all pairs."""

from __future__ import annotations

import re

import numpy as np
import pytest
import xxhash

from faultline.llm import simhash

DOCS = "doc_id long, text string, print string, component string"


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashed = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashed) > len(hashed))


def components(prints: dict[int, int], limit: int = 4) -> dict[int, int]:
    """The smallest key that each key reaches, by comparing all pairs."""
    least = {key: key for key in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= limit and least[b] < least[a]:
                    least[a], changed = least[b], True
    return least


def near_values(n: int, seed: int) -> list[int]:
    """Random values, each with a chain of neighbours that differ in up to five bits."""
    rng = np.random.default_rng(seed)
    values = []
    for _ in range(n):
        value = int(rng.integers(2**63))
        for _ in range(6):
            values.append(value)
            for bit in rng.choice(64, rng.integers(1, 6), replace=False):
                value ^= 1 << int(bit)
    return values


def test_documents_match_all_pairs(spark):
    rng = np.random.default_rng(5)
    texts = [None, "", " \n", "One", "one two", "ONE two three", "a b c d", "a\tb\vc  d e"]
    for _ in range(12):
        words = rng.choice(5000, 120).astype(str)
        for _ in range(4):
            texts.append(" ".join(words))
            words[rng.integers(120)] = "edited"
    docs = [(3 * i + 1, text, "x", "y") for i, text in enumerate(texts)]
    docs.append(docs[-1])
    got = {row[0]: (row[1], row[2]) for row in simhash.link_documents(spark.createDataFrame(docs, DOCS)).collect()}
    prints = {doc_id: plain_fingerprint(text) for doc_id, text, *_ in docs}
    least = components(prints)
    assert got == {doc_id: (f"{value:016x}", least[doc_id]) for doc_id, value in prints.items()}
    assert len(set(least.values())) < len(set(prints.values()))


@pytest.mark.parametrize("crowd", [simhash.CROWD, 1])
def test_links_lose_nothing_on_either_way(spark, crowd):
    values = near_values(30, 8)
    signed = [(v - 2**64 if v >> 63 else v,) for v in values]
    links = simhash.near_fingerprints(spark.createDataFrame(signed, "print long"), crowd=crowd).collect()
    prints = {v: v for v in values}
    assert all((a ^ b) & (2**64 - 1) and ((a ^ b) & (2**64 - 1)).bit_count() <= 4 for a, b in links)
    from_links = {v: v for v in values}
    for _ in values:
        for a, b in links:
            a, b = a % 2**64, b % 2**64
            from_links[a] = from_links[b] = min(from_links[a], from_links[b])
    assert from_links == components(prints)


@pytest.mark.parametrize("n", [1000, 10**6, 10**9, 10**12])
def test_parts_keep_the_pigeonhole_rule(n):
    bits = np.random.default_rng(2).random((2000, 64)) < np.linspace(0.1, 0.9, 64)
    both = (bits.T.astype(float) @ bits) / 2000 * n
    parts = simhash.choose_parts(both, n)
    chosen = [b for group, _ in parts for b in group]
    assert len(chosen) == len(set(chosen))
    assert sum(threshold + 1 for _, threshold in parts) == simhash.LIMIT + 1


def test_empty_table_and_missing_id(spark):
    docs = spark.createDataFrame([(None, "one two", "x", "y"), (7, "one two", "x", "y"), (None, "three", "x", "y")], DOCS)
    got = sorted(((row[0] or 0, row[2]) for row in simhash.link_documents(docs).collect()), key=str)
    assert got == [(0, 7), (0, None), (7, 7)]
    assert simhash.link_documents(docs.limit(0)).count() == 0
