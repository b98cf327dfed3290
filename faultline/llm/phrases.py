"""Phrases whose words occur together more often than their parts suggest.

A phrase of two to five words is a candidate if it occurs at least ``min_count`` times within
pieces of text. Every part of a candidate is then as frequent, so phrases are counted by
length: a phrase is counted only where the two phrases that it extends by a word are frequent.
All counts are exact.

Texts are read once, into blocks of one language. Within a block a frequent phrase has a
number, and a longer phrase packs the number of all its words but the last with that of its
last word into 64 bits. An invertible permutation spreads these keys evenly. Each block counts
its keys in a quotient filter: the leading bits of a key (the quotient) are implied by its
place, all other bits (the full remainder) are kept, so nothing is lost and a key with its
count takes about half the space. The filters are cut into ranges of keys, and each range is
merged over all blocks by one task. Frequent keys return to the blocks that hold them.

Texts that are null or without words have no phrases; a null language is called ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from faultline.llm.storage import store

LONGEST = 5
BLOCK_BYTES = 1 << 22
#: A range of keys is cut so that its filters hold about this many keys over all blocks.
RANGE_KEYS = 1 << 21

WORD, BLANK, STOP = 0, 1, 2
KINDS = np.full(256, WORD, np.uint8)
KINDS[list(b" \t")] = BLANK
KINDS[list(b".,;:!?\n\v\f\r")] = STOP
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")

#: Two odd multipliers; with a shift between them they permute the 64-bit numbers.
FACTORS = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)
HALF = np.uint64(32)


def permute(keys: np.ndarray) -> np.ndarray:
    keys = keys * np.uint64(FACTORS[0])
    return (keys ^ keys >> HALF) * np.uint64(FACTORS[1])


def restore(keys: np.ndarray) -> np.ndarray:
    keys = keys * np.uint64(pow(FACTORS[1], -1, 1 << 64))
    return (keys ^ keys >> HALF) * np.uint64(pow(FACTORS[0], -1, 1 << 64))


def pack_filter(keys: np.ndarray, counts: np.ndarray, shared: int) -> bytes:
    """Sorted distinct keys with their counts, as a quotient filter.

    All keys agree in their first ``shared`` bits, which aren't kept. One bit tells for each quotient
    whether it occurs, and one for each key whether it is the last with its quotient. Remainders
    take whole bytes; counts take one byte, or nine from 255 on.
    """
    quotient_bits = max(len(keys).bit_length() - 1, 3)
    size = -(-(64 - shared - quotient_bits) // 8)
    own = keys << np.uint64(shared)
    quotients = (own >> np.uint64(64 - quotient_bits)).astype(np.int64)
    used = np.zeros(1 << quotient_bits, bool)
    used[quotients] = True
    last = np.append(quotients[1:] != quotients[:-1], True)
    remainders = (own << np.uint64(quotient_bits)).astype(">u8").view(np.uint8).reshape(-1, 8)[:, :size]
    large = counts[counts >= 255]
    return b"".join((np.array([len(keys), quotient_bits, len(large)], "<i8").tobytes(), np.packbits(used).tobytes(),
                     np.packbits(last).tobytes(), remainders.tobytes(), np.minimum(counts, 255).astype(np.uint8).tobytes(),
                     large.astype("<i8").tobytes()))


def unpack_filter(data: bytes, prefix: int, shared: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys, which start with the ``shared`` bits of ``prefix``, and their counts."""
    n, quotient_bits, n_large = np.frombuffer(data, "<i8", 3).tolist()
    size = -(-(64 - shared - quotient_bits) // 8)
    raw, at = np.frombuffer(data, np.uint8), 24

    def take(count: int) -> np.ndarray:
        nonlocal at
        at += count
        return raw[at - count:at]

    used = np.flatnonzero(np.unpackbits(take(1 << quotient_bits >> 3)))
    last = np.unpackbits(take(-(-n // 8)), count=n)
    quotients = used[np.cumsum(last) - last].astype(np.uint64)
    remainders = np.zeros((n, 8), np.uint8)
    remainders[:, :size] = take(n * size).reshape(n, size)
    own = quotients << np.uint64(64 - quotient_bits) | remainders.view(">u8").ravel().astype(np.uint64) >> np.uint64(quotient_bits)
    counts = take(n).astype(np.int64)
    counts[counts == 255] = take(8 * n_large).view("<i8") if n_large else []
    if not shared:
        return own, counts
    return np.uint64(prefix << 64 - shared) | own >> np.uint64(shared), counts


def pack_numbers(numbers: np.ndarray) -> bytes:
    """Numbers below 2**32, byte by byte: first all lowest bytes, last the highest, which are mostly 0 and compress well."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def unpack_numbers(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel().astype(np.uint64)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of one language as numbers: each word by its place in the block's word list, 0 for a stop."""
    for batch in batches:
        langs = batch.column("lang").dictionary_encode()
        places = langs.indices.to_numpy()
        for place, lang in enumerate(langs.dictionary):
            own = batch.column("text").filter(pa.array(places == place))
            data = np.frombuffer("\n".join(own.to_pylist()).encode().translate(LOWER) + b"\n", np.uint8)
            while len(data):
                stops = np.flatnonzero(KINDS[data[:BLOCK_BYTES]] == STOP)
                if not len(stops):  # a piece longer than a block stays whole
                    stops = BLOCK_BYTES + np.flatnonzero(KINDS[data[BLOCK_BYTES:]] == STOP)[:1]
                part, data = data[:stops[-1] + 1], data[stops[-1] + 1:]
                kinds = KINDS[part]
                inside = np.concatenate(([False], kinds == WORD))
                starts, ends = np.flatnonzero(~inside[:-1] & inside[1:]), np.flatnonzero(inside[:-1] & ~inside[1:])
                if not len(starts):
                    continue
                offsets = np.concatenate(([0], np.cumsum(ends - starts)))
                words = pa.LargeStringArray.from_buffers(
                    len(starts), pa.py_buffer(offsets), pa.py_buffer(part[inside[1:]])).dictionary_encode()
                codes = words.indices.to_numpy() + 1
                # a stop lies between two words if the stops before them differ in number
                passed = np.cumsum(kinds == STOP)[starts]
                broken = np.flatnonzero(np.diff(passed)) + 1
                ends = [0, len(words.dictionary)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang.as_py()]), pa.array([pack_numbers(np.insert(codes, broken, 0))], pa.binary()),
                     pa.ListArray.from_arrays(ends, words.dictionary.cast(pa.string())),
                     pa.ListArray.from_arrays(ends, pa.array(np.bincount(codes)[1:]))],
                    ["lang", "codes", "words", "counts"])


STATE = "block long, words binary, heads binary, filters array<struct<range:int,filter:binary>>"


def _extend(length: int, shared: int):
    """Number the frequent phrases of ``length`` words in a block and count those one word longer.

    Single words are their own heads.
    """
    def run(key: tuple, block: pa.Table, frequent: pa.Table) -> pa.Table:
        rows = []
        if block.num_rows and frequent.num_rows:
            words = unpack_numbers(block["words"][0].as_py())
            heads = unpack_numbers(block["heads"][0].as_py()) if length > 2 else words
            keys = _keys(heads, words, length) if length > 1 else words
            known, numbers = (frequent[c].combine_chunks().flatten().to_numpy() for c in ("keys", "numbers"))
            known = known.view(np.uint64)
            order = np.argsort(known)
            known, numbers = known[order], numbers[order].astype(np.uint64)
            place = np.minimum(np.searchsorted(known, keys), len(known) - 1)
            heads = np.where((known[place] == keys) & (keys > 0), numbers[place], np.uint64(0))
            if length == 1:
                words = heads
            # words outside all frequent phrases can't be part of a longer one
            covered = np.convolve(heads > 0, np.ones(length, int))[:len(words)] > 0
            kept = covered | np.append(True, covered[:-1])
            words, heads = np.where(covered, words, 0)[kept], heads[kept]
            longer = permute(_keys(heads, words, length + 1))
            longer, counts = np.unique(longer[longer > 0], return_counts=True)
            if len(longer):
                cuts = np.searchsorted(longer, np.arange(1 << shared, dtype=np.uint64) << np.uint64(64 - shared)) if shared else [0]
                filters = [{"range": i, "filter": pack_filter(longer[a:b], counts[a:b], shared)}
                           for i, (a, b) in enumerate(zip(cuts, [*cuts[1:], len(longer)])) if b > a]
                rows = [{"block": key[0].as_py(), "words": pack_numbers(words),
                         "heads": pack_numbers(heads) if length > 1 else None, "filters": filters}]
        return pa.Table.from_pylist(rows, SCHEMA)
    return run


SCHEMA = pa.schema([("block", pa.int64()), ("words", pa.binary()), ("heads", pa.binary()),
                    ("filters", pa.list_(pa.struct([("range", pa.int32()), ("filter", pa.binary())])))])


def _keys(heads: np.ndarray, words: np.ndarray, length: int) -> np.ndarray:
    """The key of the phrase of ``length`` words at each place, 0 where a shorter part isn't frequent.

    ``heads`` numbers the frequent phrases that are one word shorter.
    """
    keys = np.zeros(len(heads), np.uint64)
    if len(heads) >= length:
        n = len(heads) - length + 1
        whole = (heads[:n] > 0) & (heads[1:n + 1] > 0)
        keys[:n] = np.where(whole, heads[:n] << HALF | words[length - 1:], np.uint64(0))
    return keys


def _merge(min_count: int, shared: int):
    """Add up the filters of one range; frequent keys get numbers and go back to their blocks."""
    def run(key: tuple, table: pa.Table) -> pa.Table:
        prefix = key[0].as_py()
        parts = [unpack_filter(x.as_py(), prefix, shared) for x in table["filter"]]
        keys = np.concatenate([x[0] for x in parts])
        distinct, place = np.unique(keys, return_inverse=True)
        totals = np.zeros(len(distinct), np.int64)
        np.add.at(totals, place, np.concatenate([x[1] for x in parts]))
        frequent = totals >= min_count
        numbers = np.cumsum(frequent) - 1 << shared | prefix
        original = restore(distinct).view(np.int64)
        rows = [{"block": None, "keys": original[frequent], "numbers": numbers[frequent] + 1, "totals": totals[frequent]}]
        ends = np.cumsum([len(x[0]) for x in parts])
        for block, start, end in zip(table["block"], [0, *ends], ends):
            own = place[start:end]
            own = own[frequent[own]]
            if len(own):
                rows.append({"block": block.as_py(), "keys": original[own], "numbers": numbers[own] + 1, "totals": None})
        return pa.Table.from_pylist(rows, FREQUENT)
    return run


FREQUENT = pa.schema([("block", pa.int64()), *((c, pa.list_(pa.int64())) for c in ("keys", "numbers", "totals"))])


def frequent_phrases(docs: DataFrame, min_count: int = 100) -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, length, a) for all phrases that occur ``min_count`` times, and (lang, n) with all words."""
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    blocks = store(texts.mapInArrow(_blocks, "lang string, codes binary, words array<string>, counts array<long>")
                   .withColumn("block", F.monotonically_increasing_id()), "blocks")
    listed = blocks.select("block", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("code", "x"))
    listed = listed.select("block", "lang", (F.col("code") + 1).cast("long").alias("code"), "x.words", "x.counts")
    counted = store(listed.groupBy("lang", F.col("words").alias("phrase")).agg(F.sum("counts").alias("a")), "words")
    sizes = counted.groupBy("lang").agg(F.sum("a").alias("n"))
    size = sizes.agg(F.sum("n")).first()[0] or 0
    shared = max(0, (size // RANGE_KEYS).bit_length())
    vocabulary = store(_numbered(counted.where(F.col("a") >= min_count)), "vocabulary")
    known = (listed.join(vocabulary.select("lang", F.col("phrase").alias("words"), "number"), ["lang", "words"])
             .groupBy("block").agg(F.collect_list("code").alias("keys"), F.collect_list("number").alias("numbers")))
    state = blocks.select("block", F.col("codes").alias("words"), F.lit(None).cast("binary").alias("heads"))
    shorter, found = vocabulary, [vocabulary.select("lang", "phrase", F.lit(1).alias("length"), "a")]
    for length in range(1, LONGEST):
        known = known.toDF("held_by", "keys", "numbers")
        moved = state.select("block", "words", "heads")  # without the filters, which need not move again
        state = store(moved.groupBy("block").cogroup(known.groupBy("held_by")).applyInArrow(_extend(length, shared), STATE), "phrases")
        merged = store(state.select("block", F.explode("filters").alias("x")).select("block", "x.range", "x.filter")
                       .groupBy("range").applyInArrow(_merge(min_count, shared), "block long, keys array<long>, "
                                                      "numbers array<long>, totals array<long>"), "frequent")
        known = merged.where("block IS NOT NULL").select("block", "keys", "numbers")
        totals = merged.where("block IS NULL").select(F.explode(F.arrays_zip("keys", "numbers", "totals")).alias("x"))
        words = vocabulary.select(F.col("number").alias("last"), F.col("phrase").alias("word"))
        shorter = store(
            totals.select(F.shiftrightunsigned("x.keys", 32).alias("head"), F.col("x.keys").bitwiseAND(F.lit(2**32 - 1)).alias("last"),
                          F.col("x.numbers").alias("longer"), F.col("x.totals").alias("total"))
            .join(shorter.select(F.col("number").alias("head"), "lang", "phrase"), "head").join(words, "last")
            .select("lang", F.concat_ws(" ", "phrase", "word").alias("phrase"), F.col("total").alias("a"), F.col("longer").alias("number")),
            "phrases")
        found.append(shorter.select("lang", "phrase", F.lit(length + 1).alias("length"), "a"))
    whole = found[0]
    for more in found[1:]:
        whole = whole.unionByName(more)
    return whole, sizes


def _numbered(words: DataFrame) -> DataFrame:
    """``words`` with a ``number`` from 1, unique and small, given in many parts at once."""
    parts = 64
    return (words.withColumn("part", F.pmod(F.xxhash64("phrase", "lang"), F.lit(parts)))
            .withColumn("number", F.row_number().over(Window.partitionBy("part").orderBy("phrase", "lang")))
            .withColumn("number", (F.col("number") - 1) * parts + F.col("part") + 1).drop("part"))


def collocations(docs: DataFrame, min_count: int = 100, top: int = 2000) -> DataFrame:
    """The first ``top`` phrases of each language by score: lang, rank, phrase, a, l, r, n, score.

    ``docs`` needs ``lang`` and ``text``. ``n`` counts the words of the language, ``a`` the phrase. The
    score of a cut into two parts is 1000 * a * n / (l * r), rounded down, where ``l`` and ``r`` count the
    parts; the weakest cut counts. A phrase that occurs only inside a longer one is left out.
    Ties go to the more frequent phrase, then to the one first in byte order.
    """
    found, sizes = frequent_phrases(docs, min_count)
    found = store(found, "counted")
    longer = found.where("length > 1")
    ends = longer.where("length > 2").select("lang", "a", F.explode(F.array(
        F.expr("substring_index(phrase, ' ', length - 1)"), F.expr("substring_index(phrase, ' ', 1 - length)"))).alias("phrase"))
    cuts = longer.join(ends, ["lang", "phrase", "a"], "left_anti").select(
        "lang", "phrase", "length", "a", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", F.expr("substring_index(phrase, ' ', k)").alias("left"),
        F.expr("substring_index(phrase, ' ', k - length)").alias("right"))
    counts = found.select("lang", "phrase", "a")
    scored = (cuts.join(counts.toDF("lang", "left", "l"), ["lang", "left"]).join(counts.toDF("lang", "right", "r"), ["lang", "right"])
              .join(sizes, "lang")
              .withColumn("score", F.expr("(1000 * CAST(a AS DECIMAL(17,0)) * CAST(n AS DECIMAL(17,0))) div "
                                          "(CAST(l AS DECIMAL(17,0)) * CAST(r AS DECIMAL(17,0)))")))
    weakest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (weakest.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
            .withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
