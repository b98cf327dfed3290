"""The corpus operators against brute force, on small rows made up here."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from faultline.llm import bpe, line_dedup, mixing, near_dedup, quality_rules, ranking, secret_scan, topk, url_rules, warc

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, source string, ids string, n_words int"


def prose(seed: int, words: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 8))) for _ in range(words)]


def documents() -> list[tuple]:
    """Plain texts, exact and near copies, odd texts, and columns whose names clash with results."""
    base = prose(1, 200)
    texts = [" ".join(base), " ".join(base), " ".join([*base[:150], "changed", *base[151:]]),
             " ".join(base[:100] + prose(2, 100)), "", None, " \t\n ", "one two", "ONE two", "é ß 漢字 🙂 " * 30,
             "same line here\nsame line here\n\nother line", " ".join(prose(3, 20_000)), "#| " * 50,
             *(" ".join(prose(4 + i, 60)) for i in range(5))]
    rows = [(i, t, f"s{i % 3}" if i % 5 else None, "x", 7) for i, t in enumerate(texts)]
    return [*rows, rows[0], (None, "a row without an id " * 3, "s1", None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), DOCS).repartition(3)


def shingles(text: str | None) -> frozenset:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def lowest_reachable(sets: dict) -> dict:
    """Each key's smallest linked key, by comparing all pairs."""
    group = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    return group


def test_near_duplicates_equal_all_pairs(docs):
    sets = {r[0]: shingles(r[1]) for r in documents() if r[0] is not None}
    expected = lowest_reachable(sets)
    rows = near_dedup.near_duplicates(docs).collect()
    assert len(rows) == len(documents())
    for r in rows:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id, r.kept) == (
                len(sets[r.doc_id]), expected[r.doc_id], r.doc_id == expected[r.doc_id])


def test_many_near_copies_form_one_group(spark):
    base = prose(50, 120)
    rows = []
    for i in range(300):
        rng = random.Random(i)
        words = list(base)
        words[rng.randrange(120)] = f"w{i}"
        rows.append((i, " ".join(words)))
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.component_id for r in found.collect()} == {0}


def test_lines_keep_their_first_copy(spark):
    line = " ".join(prose(60, 40))
    near = line[:-3] + "zzz"
    texts = {1: f"{line}\n\nshort", 2: f"own text\n{near}\nshort", 3: f"{line}\n{line}", 4: None, 5: "", 6: " \n "}
    found = line_dedup.drop_repeated_lines(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    assert {r.doc_id: (r.text, r.n_dropped) for r in found.collect()} == {
        1: (texts[1], 0), 2: ("own text", 2), 3: ("", 2), 4: (None, 0), 5: ("", 0), 6: (" \n ", 0)}


def test_short_near_lines_are_found(spark):
    lines = [" ".join(prose(1000 + i, 20))[:30] for i in range(100)]
    rows = [(i, line) for i, line in enumerate(lines)] + [(1000 + i, line[:-1] + "#") for i, line in enumerate(lines)]
    found = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id for r in found.collect() if r.n_dropped} == set(range(1000, 1100))


def test_parity_bits_never_exceed_the_difference(spark):
    lines = [" ".join(prose(90 + i % 3, 40))[i:] + "again " * i for i in range(12)] + ["short", "漢字🙂" * 20]
    table = spark.createDataFrame(list(enumerate(lines)), "id long, line string")
    found = {r.id: r for r in line_dedup.parities(table).collect()}

    def shingles_of(line: str) -> set:
        units = line.encode("utf-16-be")
        return {units[i:i + 24] for i in range(0, max(1, len(units) - 23), 2)}

    sets = {i: shingles_of(line) for i, line in enumerate(lines)}
    for a in sets:
        assert found[a]["size"] == len(sets[a])
        for b in sets:
            bits = sum(((found[a][p] ^ found[b][p]) & (2**64 - 1)).bit_count() for p in line_dedup.PARITIES)
            assert bits <= len(sets[a] ^ sets[b]) and (bits - len(sets[a] ^ sets[b])) % 2 == 0


def test_parities_of_documents_never_exceed_the_difference():
    rng = np.random.default_rng(5)
    every = rng.integers(0, 2**64, 3000, dtype=np.uint64)
    sets = [every[:n] for n in (1, 2, 50, 1000)] + [every[n:n + 400] for n in range(0, 400, 80)]
    for a in sets:
        for b in sets:
            bits = int(np.bitwise_count((near_dedup.parities(a) ^ near_dedup.parities(b)).view(np.uint64)).sum())
            assert bits <= len(np.setxor1d(a, b)) and (bits - len(np.setxor1d(a, b))) % 2 == 0


def test_rule_counts_equal_a_plain_count(docs):
    texts = {r[0]: r[1] or "" for r in documents()}
    found = quality_rules.apply_rules(docs).collect()
    assert len(found) == len(documents())
    for r in found:
        text = texts[r.doc_id]
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        often = Counter(windows)
        covered = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(8)}
        expected = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)),
                    len(covered))
        assert tuple(r[c] for c in quality_rules.COUNTS) == expected
        assert r.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
        assert not (r.base_failed and r.kept)


def test_rules_reject_junk_and_keep_prose(spark):
    clean = [" ".join(prose(70 + i, 80)) for i in range(20)]
    junk = [" ".join(f"{w}###" for w in clean[0].split()), " ".join(f"{w.upper()}!!" for w in clean[1].split()),
            " | ".join(clean[2].split())]
    rows = [(i, t) for i, t in enumerate(clean + junk)]
    found = quality_rules.apply_rules(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id for r in found.collect() if r.kept} == set(range(len(clean)))


def test_ranking_orders_held_out_documents(spark):
    good = {i: " ".join(prose(i, 60)) for i in range(0, 200, 2)}
    bad = {i: " ".join(w + "$$" for w in prose(i, 60)) for i in range(1, 200, 2)}
    docs = spark.createDataFrame([*good.items(), *bad.items(), (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2 == 0) for i in range(100)], "doc_id long, good boolean")
    scores = {r.doc_id: r.score for r in ranking.score(docs, ranking.fit(docs, labels)).collect()}
    assert all((scores[i] >= ranking.CUT_OFF) == (i % 2 == 0) for i in range(100, 200))
    assert 0 <= scores[900] == scores[901] <= 1
    unlearnt = ranking.fit(docs, labels.where("good"))
    assert {r.score for r in ranking.score(docs, unlearnt).collect()} == {0.5}


def test_token_ids_equal_the_whole_text(docs):
    ranks = bpe.read_ranks()
    whole = bpe.encoding(ranks)
    back = bpe.detokenize(bpe.tokenize(docs, ranks), ranks).collect()
    assert len(back) == len(documents())
    for r in back:
        assert r.ids == whole.encode_ordinary(r.text or "")
        assert bytes(r.decoded) == (r.text or "").encode()


@pytest.mark.parametrize("text", ["", " ", "a  b c", "it's 12  <|endoftext|>\n\n x", "x" * 50 + " y z w"])
def test_cutting_long_texts_changes_no_id(text):
    ranks = bpe.read_ranks()
    cut = [i for part in bpe.parts(text * 5, 3) for i in bpe.encoding(ranks).encode_ordinary(part)]
    assert cut == bpe.encoding(ranks).encode_ordinary(text * 5)


def test_archives_return_every_page(spark, tmp_path):
    pages = [(1, "http://a/", "same"), (2, "http://b/\r\nX: y", "same"), (3, None, None), (4, "http://c/", "ü" * 9999),
             (5, "http://d/", ""), (None, "http://e/", "same")]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "w"))
    found = {r.page_id: r for r in warc.read_archives(spark, str(tmp_path / "w")).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("revisit", 5), 4: ("response", None), 5: ("response", None),
        None: ("revisit", 2)}
    assert bytes(found[4].payload).decode() == "ü" * 9999 and found[1].payload_bytes == 4


def test_longest_url_rule_wins(spark):
    rules = [("net/", "block"), ("example.net/en/", "allow"), ("a.example.net/", "block"), (None, "block")]
    cases = {"http://x.example.net/en/1": "allow", "http://EXAMPLE.net/fr": "block", "https://badexample.net/en/": "block",
             "http://a.example.net/en/": "allow", "http://a.example.net/e": "block", "http://net": "allow",
             "http://example.com/?u=://b.net/": "allow", "no scheme": "allow", None: "allow"}
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string")
    found = url_rules.judge_urls(pages, spark.createDataFrame(rules, "rule string, verdict string")).collect()
    assert {r.page_id: r.verdict for r in found} == dict(enumerate(cases.values()))


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = {i: rng.normal(size=6).round(1).tolist() for i in range(300)}
    vectors |= {i: vectors[7] for i in range(300, 340)}
    vectors |= {100: [1e6 + 1 / 256] * 6, 341: [1e6] * 6, 342: [1e6, -1e6, 3.0, 0.0, 1e6, 1e6]}
    odd = [(500, None), (501, [None] * 6), (502, [float("nan")] * 6), (None, [1.0] * 6), (503, [])]
    table = spark.createDataFrame([*vectors.items(), *odd, (7, vectors[7])], "vec_id long, embedding array<double>")
    found: dict = {}
    for r in topk.top_k(table, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    codes = {i: np.floor(256 * np.array(v)).astype(np.int64) for i, v in vectors.items()}
    for q in range(0, 340, 50):
        best = sorted((-int(codes[q] @ c), i) for i, c in codes.items() if i != q)[:5]
        assert found[q] == [(i, -s) for s, i in best]


def test_secrets_have_code_point_spans(spark):
    # the credentials are made up for the test
    noise = "".join(random.Random(9).choices(secret_scan.ALPHABETS["base62"], k=64))
    texts = ["🙂 password = 'hunter2hunter2' x", f"AKIA{'Q7' * 8} {'0f' * 20}", "token: short", None, "",
             *(f"see {noise[i:] + noise[:i]} there" for i in range(20)),
             *(f"the {w * 3} plainwordsjoinedtogetherhere" for w in prose(80, 40) if len(w) > 6)]
    found = secret_scan.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    spans = {r.doc_id: [(s.kind, texts[r.doc_id][s.start:s.end]) for s in r.spans] for r in found}
    assert spans[0] == [("assign", "password = 'hunter2hunter2")]
    assert spans[1] == [("access", f"AKIA{'Q7' * 8}"), ("hex", "0f" * 20)]
    assert spans[2] == spans[3] == spans[4] == []
    assert all(kind == "random" for i in range(5, 25) for kind, _ in spans[i]) and sum(map(len, spans.values())) >= 13
    assert not any(spans[i] for i in range(25, len(texts)))


@pytest.mark.parametrize("encoding", ["upper hex", "base32", "upper base36"])
def test_upper_case_keys_are_found(spark, encoding):
    # the keys are made up for the test
    rng = random.Random(11)
    texts = [f"see {''.join(rng.choices(secret_scan.ALPHABETS[encoding], k=56))}{'=' * (i % 2)} there" for i in range(20)]
    found = secret_scan.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sum(len(r.spans) for r in found) >= 18


def test_few_short_keys_are_found_among_many_words(spark):
    # the keys are made up for the test
    rng = random.Random(12)
    words = ("request response handler message content update number service customer address invoice payment "
             "shipping account history Report Window Server Client Table").split()
    names = ["".join(rng.choices(words, k=4)) for _ in range(4000)]
    keys = ["".join(rng.choices(secret_scan.ALPHABETS["base62"], k=k)) for k in (24, 32) for _ in range(5)]
    rows = list(enumerate(names + keys))
    found = secret_scan.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    hits = {r.doc_id for r in found if r.spans}
    assert len([i for i in hits if i >= len(names)]) >= 9 and len([i for i in hits if i < len(names)]) <= 2


def test_mix_meets_its_targets(spark):
    rows = [(i, " ".join(["w"] * (1 + i % 37)), f"s{i % 4}" if i % 9 else None) for i in range(4000)]
    docs = spark.createDataFrame([*rows, (9000, None, "s1"), (9001, "", "empty")], "doc_id long, text string, source string")
    plan = mixing.plan_mix(docs).collect()
    assert sorted((r.doc_id, r.times) for r in plan) == sorted((r.doc_id, r.times) for r in mixing.plan_mix(docs).collect())
    total = sum(r.size for r in plan)
    targets = {r.source: (r.source_size, r.target) for r in plan}
    assert sum(t for _, t in targets.values()) == pytest.approx(1.5 * total)
    for source, (size, target) in targets.items():
        taken = sum(r.times * r.size for r in plan if r.source == source)
        assert target <= 2 * size and abs(taken - target) <= 37
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.times for r in plan)


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], DOCS)
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    labels = spark.createDataFrame([], "doc_id long, good boolean")
    rules = spark.createDataFrame([("net/", "block")], "rule string, verdict string")
    results = [near_dedup.near_duplicates(docs), line_dedup.drop_repeated_lines(docs), quality_rules.apply_rules(docs),
               ranking.score(docs, ranking.fit(docs, labels)), bpe.tokenize(docs, bpe.read_ranks()), mixing.plan_mix(docs),
               mixing.mix_sources(docs), secret_scan.scan(docs), url_rules.judge_urls(pages, rules),
               topk.top_k(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True))]
    assert [r.count() for r in results] == [0] * len(results)
