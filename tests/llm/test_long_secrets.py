"""Secrets in texts with very many matches. All credentials are made up for the tests."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from faultline.llm import secret_scan

BASE = {"assign": (secret_scan.ASSIGN, lambda m: len(m[2]) >= 8), "access": (secret_scan.ACCESS, lambda m: len(m[0]) >= 16),
        "hex": (secret_scan.HEX, lambda m: True)}


def expected_base(text: str) -> set[tuple]:
    return {(kind, m.start(), m.end()) for kind, (pattern, long_enough) in BASE.items()
            for m in re.finditer(pattern, text) if long_enough(m)}


def mixed_text(pieces: int, seed: int) -> str:
    rng = random.Random(seed)
    kinds = [lambda: "".join(rng.choices(secret_scan.ALPHABETS["base62"], k=rng.randint(20, 40))),
             lambda: "password=" + "".join(rng.choices("abcdefgh123", k=rng.randint(6, 12))),
             lambda: "".join(rng.choices(secret_scan.ALPHABETS["hex"], k=36)), lambda: "AKIA" + "Q7" * rng.randint(4, 8),
             lambda: "words", lambda: "\U0001f642"]
    return "".join(rng.choice(kinds)() + rng.choice([" ", " ", "\n", ""]) for _ in range(pieces))


def test_spans_equal_plain_matching(spark):
    texts = [mixed_text(n, n) for n in (1, 50, 127, 128, 129, 700)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for row in secret_scan.scan(rows).collect():
        spans = {(s.kind, s.start, s.end) for s in row.spans}
        base = {s for s in spans if s[0] != "random"}
        assert base == expected_base(texts[row.doc_id])
        assert all(texts[row.doc_id][s.start:s.end] == s.value for s in row.spans)
        assert not any(a < y and x < b for _, a, b in spans - base for _, x, y in base)


def test_free_tokens_touch_no_other_span(spark):
    span = "struct<start:int,end:int,kind:string,value:string>"
    rng = random.Random(3)

    def spans(kind: str, n: int) -> list[tuple]:
        cuts = sorted(rng.sample(range(400), 2 * n))
        return [(a, b, kind, "x") for a, b in zip(cuts[::2], cuts[1::2])]

    rows = [(i, spans("assign", i % 7) + spans("hex", i % 3), spans("random", i % 11)) for i in range(200)]
    found = spark.createDataFrame(rows, f"row long, base array<{span}>, tokens array<{span}>")
    free = {(r.row, r.start, r.end) for r in secret_scan._free_tokens(found).collect()}
    assert free == {(i, a, b) for i, base, tokens in rows for a, b, *_ in tokens
                    if not any(a < y and x < b for x, y, *_ in base)}


def test_a_hundred_thousand_tokens_and_assignments_in_one_text(spark):
    text = mixed_text(300_000, 5)
    found = secret_scan.scan(spark.createDataFrame([(1, text)], "doc_id int, text string"))
    counts = found.select(F.explode("spans").alias("s")).groupBy("s.kind").count().collect()
    assert sum(r["count"] for r in counts if r.kind != "random") == len(expected_base(text))
