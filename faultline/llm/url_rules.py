"""Allow and block rules for hosts and paths, applied by a sort-merge range join.

A host is written with its labels reversed (``a.example.com`` becomes com, example, a), so
a host and all its subdomains form one interval of the sorted keys. Rules and urls are cut
into the same key ranges, sorted, and swept once: the sweep keeps a stack of the rules
whose interval holds the current key. Of the rules that fit, the longest wins (then the
one with the longer host; a rule that both allows and blocks, blocks).

The host is what follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A to Z in
lower case; the path follows up to ``?``, ``#`` or the end. Null urls and urls without
``://`` have an empty host and path. Urls that no rule fits get the default verdict.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MAX_RANGES, SAMPLES = 2000, 20


def host_of(url: Column) -> Column:
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """Reversed labels, each closed by 0x01: a host's key starts the keys of its subdomains."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "\x01"), F.lit("\x01"))


class Sweep:
    """The stack of active rules while keys arrive in order."""

    def __init__(self) -> None:
        self.stack: list[tuple[str, dict[str, tuple[str, str]]]] = []

    def close(self, key: str) -> None:
        while self.stack and not key.startswith(self.stack[-1][0]):
            self.stack.pop()

    def open(self, key: str, host: str, path: str, verdict: str) -> None:
        self.close(key)
        if not self.stack or self.stack[-1][0] != key:
            self.stack.append((key, {}))
        rules = self.stack[-1][1]
        if verdict == "block" or path not in rules:
            rules[path] = (host + path, verdict)

    def judge(self, key: str, path: str) -> tuple[str, str] | None:
        self.close(key)
        best = None
        for _, rules in reversed(self.stack):
            for size in sorted({len(p) for p in rules if len(p) <= len(path)}, reverse=True):
                if hit := rules.get(path[:size]):
                    if best is None or len(hit[0]) > len(best[0]):
                        best = hit
                    break
        return best


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """(page_id, host, path, rule, verdict) for each row of ``pages`` (page_id, url).

    ``rules`` holds ``rule`` (host and path, like ``example.net/en/``) and ``verdict`` (allow or
    block).
    """
    spark = pages.sparkSession
    ranges = min(MAX_RANGES, max(1, int(spark.conf.get("spark.sql.shuffle.partitions"))))
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    # path and page follow the host in the sort key, so one host's pages can span many ranges
    sort_key = F.concat(host_key(F.col("host")), F.lit("\x00"), F.col("path"), F.lit("\x00"),
                        F.hex(F.xxhash64("page_id", "path")))
    urls = urls.select(F.lit(1).alias("kind"), sort_key.alias("key"), "page_id", "host", "path",
                       F.lit(None).cast("string").alias("verdict"))
    sample = urls.select("key").orderBy(F.xxhash64("key")).limit(SAMPLES * ranges).collect()
    keys = sorted(r["key"].encode() for r in sample)
    bounds = keys[SAMPLES::SAMPLES]

    parts = F.regexp_extract("rule", r"(?s)^([^/]*)", 1), F.regexp_extract("rule", r"(?s)^[^/]*(.*)$", 1)
    hosts = F.translate(parts[0], UPPER, LOWER)
    marks = rules.where("rule IS NOT NULL AND verdict IS NOT NULL").select(
        F.lit(0).alias("kind"), host_key(hosts).alias("key"), F.lit(None).cast("long").alias("page_id"),
        hosts.alias("host"), parts[1].alias("path"), "verdict")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = []
            for kind, key in zip(batch.column("kind").to_pylist(), batch.column("key").to_pylist(), strict=True):
                low = bisect_right(bounds, key.encode())
                # a rule goes to every range that its interval touches
                high = low if kind else bisect_right(bounds, key.encode() + b"\xff")
                spans.append(list(range(low, high + 1)))
            yield pa.RecordBatch.from_arrays([pa.array(spans, pa.list_(pa.int32())), *batch.columns],
                                             ["ranges", *batch.schema.names])

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, current = Sweep(), None
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if row["range"] != current:
                    state, current = Sweep(), row["range"]
                if row["kind"] == 0:
                    state.open(row["key"], row["host"], row["path"], row["verdict"])
                else:
                    rule, verdict = state.judge(row["key"], row["path"]) or (None, default)
                    out.append((row["page_id"], row["host"], row["path"], rule, verdict))
            columns = list(zip(*out, strict=True)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [pa.int64(), *[pa.string()] * 4], strict=True)],
                ["page_id", "host", "path", "rule", "verdict"])

    schema = "ranges array<int>, kind int, key string, page_id long, host string, path string, verdict string"
    placed = (urls.unionByName(marks).mapInArrow(place, schema)
              .select(F.explode("ranges").alias("range"), "kind", "key", "page_id", "host", "path", "verdict"))
    return (placed.repartition(ranges, "range").sortWithinPartitions("range", "key", "kind")
            .mapInArrow(sweep, "page_id long, host string, path string, rule string, verdict string"))
