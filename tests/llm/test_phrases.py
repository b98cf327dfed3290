"""Phrase counts and scores against plain counting, and the filters' round trip."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from faultline.llm import phrases

DOCS = "doc_id long, lang string, text string, phrase string"


def counted(docs: list[tuple]) -> Counter:
    found = Counter()
    for _, lang, text, _ in docs:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            for n in range(1, 6):
                found.update(("und" if lang is None else lang, *words[i:i + n]) for i in range(len(words) - n + 1))
    return found


def expected(docs: list[tuple], min_count: int, top: int) -> list[tuple]:
    found = counted(docs)
    sizes = Counter()
    for key, a in found.items():
        if len(key) == 2:
            sizes[key[0]] += a
    candidates = {key: a for key, a in found.items() if len(key) > 2 and a >= min_count}
    inside = {(key[0], *key[i:j]) for key, a in candidates.items() for i in range(1, len(key)) for j in range(i + 2, len(key) + 1)
              if j - i < len(key) - 1 and a >= found[(key[0], *key[i:j])]}
    rows = []
    for key, a in candidates.items():
        lang, *words = key
        cuts = [(1000 * a * sizes[lang] // (found[key[:k + 1]] * found[(lang, *words[k:])]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        if key not in inside:
            rows.append((lang, -score, -a, " ".join(words).encode(), found[key[:k + 1]], found[(lang, *words[k:])], sizes[lang]))
    rows.sort()
    ranked, place = [], Counter()
    for lang, score, a, phrase, left, right, n in rows:
        place[lang] += 1
        if place[lang] <= top:
            ranked.append((lang, place[lang], phrase.decode(), -a, left, right, n, -score))
    return ranked


@pytest.fixture(scope="module")
def docs() -> list[tuple]:
    """Made-up texts with frequent phrases, odd blanks and stops, and a word of the empty language."""
    rng = np.random.default_rng(9)
    common = ["new york city", "once upon a time there", "Ä b c", "the the the the the the", "of  the\tyear", "x-1/2 (y)"]
    rows = [(1, "en", None, "x"), (2, None, "", "x"), (3, "", "a a a a a a a a. a a", "x"), (4, "fr", " ,;\n\r", "x")]
    for i in range(300):
        words = [common[rng.integers(len(common))] if rng.random() < 0.3 else f"w{int(rng.zipf(1.3)) % 500}" for _ in range(30)]
        words = [word + (str(rng.choice([".", ",", "\n", "\x0b", "\x1f"])) if rng.random() < 0.1 else "") for word in words]
        rows.append((i, [None, "en", "de"][i % 3], " ".join(words).upper() if i % 7 == 0 else " ".join(words), "x"))
    return rows


@pytest.mark.parametrize(("block", "range_keys"), [(phrases.BLOCK_BYTES, phrases.RANGE_KEYS), (300, 500)])
def test_matches_plain_counting(spark, docs, monkeypatch, block, range_keys):
    monkeypatch.setattr(phrases, "RANGE_KEYS", range_keys)
    monkeypatch.setattr(phrases, "BLOCK_BYTES", block)
    got = phrases.collocations(spark.createDataFrame(docs, DOCS).repartition(5), min_count=8, top=40)
    want = expected(docs, 8, 40)
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert {len(row[2].split(" ")) for row in want} >= {2, 3, 5}


def test_empty_table_and_no_candidates(spark, docs):
    few = spark.createDataFrame(docs[:4], DOCS)
    assert phrases.collocations(few).count() == 0
    assert phrases.collocations(few.limit(0)).count() == 0


@pytest.mark.parametrize("shared", [0, 3, 9])
@pytest.mark.parametrize("n", [1, 7, 5000])
def test_filter_round_trip(shared, n):
    rng = np.random.default_rng(n)
    keys = np.unique(rng.integers(1, 2**64, n, dtype=np.uint64))
    prefix = 2**shared - 1
    keys = np.unique(keys >> np.uint64(shared) | np.uint64(prefix << 64 - shared if shared else 0))
    counts = rng.integers(1, 300, len(keys))
    packed = phrases.pack_filter(keys, counts, shared)
    got = phrases.unpack_filter(packed, prefix, shared)
    assert (got[0] == keys).all() and (got[1] == counts).all()
    assert n < 5000 or len(packed) < 10 * n
    assert (phrases.restore(phrases.permute(keys)) == keys).all()
