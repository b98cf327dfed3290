"""The corpus operators applied to the tables of a folder, as (spark, folder) -> DataFrame."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from faultline.llm import (
    bpe,
    filter_audit,
    mixing,
    near_dedup,
    phrases,
    quality_rules,
    ranking,
    secret_scan,
    simhash,
    topk,
    url_rules,
    warc,
)
from faultline.llm.line_dedup import drop_repeated_lines
from faultline.session import scratch_path

#: Rules for page addresses: host and path, and what becomes of them.
URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _listed(spans: Column) -> Column:
    """Spans as text, kind:start:end, by start and then by kind."""
    kinds = F.array(*map(F.lit, ["assign", "access", "hex", "random"]))
    order = F.transform(spans, lambda x: F.struct(
        x["start"].alias("start"), F.array_position(kinds, x["kind"]).alias("rank"),
        F.concat_ws(":", x["kind"], x["start"], x["end"]).alias("name")))
    return F.array_join(F.transform(F.sort_array(order), lambda x: x["name"]), ",")


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of each document: counts per pattern, a digest of the pattern matches and all spans."""
    found = secret_scan.scan(_table(spark, folder, "documents"))
    base = F.filter("spans", lambda x: x["kind"] != "random")
    kinds = F.transform("spans", lambda x: x["kind"])
    counts = [(F.size("spans") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores from four fifths of the labels; the rest is marked as held out."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(5)) == 0
    labels = _table(spark, folder, "labels").where(~held_out).select("doc_id", (F.col("quality") == 1).alias("good"))
    scored = ranking.score(docs, ranking.fit(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= ranking.CUT_OFF).cast("int").alias("predicted"))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of each document, and digests of its ids and of the bytes that they decode to."""
    ranks = bpe.read_ranks()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                ids = bpe.encode(text.as_py(), ranks)
                rows.append((len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                             hashlib.sha256(bpe.decode(ids, ranks)).hexdigest()))
            columns = list(zip(*rows, strict=True)) or [[]] * 3
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(columns[0], pa.int64()), *(pa.array(c, pa.string()) for c in columns[1:])],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return (_table(spark, folder, "documents").select("doc_id", "text")
            .mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages into web archives and list the records read back from them."""
    path = scratch_path(spark, "archives")
    warc.write_archives(_table(spark, folder, "pages"), path)
    return (warc.read_archives(spark, path, payloads=False)
            .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"))


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its address."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return url_rules.judge_urls(_table(spark, folder, "pages"), rules)


def filter_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of each document and whether it passes all quality rules."""
    return quality_rules.apply_rules(_table(spark, folder, "documents").select("doc_id", "text")).drop("text")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products for every fiftieth vector, against all others."""
    return topk.top_k(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def deduplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the lines that repeat elsewhere, exactly or nearly."""
    return drop_repeated_lines(_table(spark, folder, "documents")).select("doc_id", "n_dropped", "text")


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies of each document and whether it is the one that stays."""
    return near_dedup.near_duplicates(_table(spark, folder, "documents"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix takes, with its source's size and target."""
    plan = mixing.plan_mix(_table(spark, folder, "documents"))
    return (plan.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select("doc_id", "size", "source_size", "target", (F.col("times") * F.col("size")).alias("taken")))


def mine_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words keep company most."""
    return phrases.collocations(_table(spark, folder, "documents"))


def link_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of each document and the group that nearly equal fingerprints form."""
    return simhash.link_documents(_table(spark, folder, "documents"))


def audit_filters(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each source, for every order of applying them."""
    return filter_audit.audit_filters(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
