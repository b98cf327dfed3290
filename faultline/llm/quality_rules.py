"""Quality rules over text statistics, run as a short-circuit cascade.

``apply_rules`` first settles the base verdict from counts that every document gets anyway.
The documents that pass it run through further rules one after the other, and a rejected
document meets no later rule. A sample tells each rule's cost and rejection rate, and the
rules run in the order of rejections per second. The order changes the running time only:
a document is kept if no rule rejects it.

Null and empty texts have no words and fail the base verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from faultline.llm import text
from faultline.llm.storage import extended

SYMBOLS = "#*$%&|<>"
WINDOW = 8
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _repeats(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every value: is it there twice or more, and has an earlier place the same value?"""
    order = np.argsort(values, kind="stable")
    same = values[order][1:] == values[order][:-1]
    again, twice = np.zeros(len(values), bool), np.zeros(len(values), bool)
    again[order[1:]] = same
    twice[order] = np.concatenate((same, [False])) | np.concatenate(([False], same))
    return twice[:len(values)], again


def _per_owner(values: np.ndarray, owner: np.ndarray) -> np.ndarray:
    return text.mix(values + text.mix(owner.astype(np.uint64) + np.uint64(1)))


def base_counts(part: text.Slice) -> np.ndarray:
    """The columns of ``COUNTS`` for each text of a slice."""
    out = np.zeros((part.rows, len(COUNTS)), np.int64)
    found = text.words(part)
    if not len(found.start):
        out[:, 2] = text.symbols(part, SYMBOLS)
        return out
    out[:, 0] = np.bincount(found.text, minlength=part.rows)
    chars = np.concatenate(([0], np.cumsum((part.data & 0xC0) != 0x80, dtype=np.int64)))
    out[:, 1] = np.bincount(found.text, chars[found.end] - chars[found.start], minlength=part.rows)
    out[:, 2] = text.symbols(part, SYMBOLS)

    line = text.lines(part)
    _, again = _repeats(_per_owner(text.hashes(part, line), line.text))
    out[:, 3] = np.bincount(line.text[again], minlength=part.rows)

    window, start = text.windows(text.hashes(part, found), found.text, WINDOW)
    if len(start):
        twice, _ = _repeats(_per_owner(window, found.text[start]))
        edge = np.zeros(len(found.start) + 1, np.int64)
        np.add.at(edge, start[twice], 1)
        np.add.at(edge, start[twice] + WINDOW, -1)
        out[:, 4] = np.bincount(found.text[np.cumsum(edge)[:-1] > 0], minlength=part.rows)
    return out


def base_failed(counts: np.ndarray) -> np.ndarray:
    """Under 20 words, or over 30 % of the words in repeated eight-word windows."""
    return (counts[:, 0] < 20) | (100 * counts[:, 4] > 30 * counts[:, 0])


def _word_count(part: text.Slice) -> np.ndarray:
    return np.maximum(np.bincount(text.words(part).text, minlength=part.rows), 1)


def many_symbols(part: text.Slice) -> np.ndarray:
    """More than one markup symbol for every four words: tables and markup debris."""
    return 4 * text.symbols(part, SYMBOLS) > _word_count(part)


def many_exclamations(part: text.Slice) -> np.ndarray:
    """More than one exclamation mark for every three words."""
    return 3 * text.symbols(part, "!") > _word_count(part)


def mostly_capitals(part: text.Slice) -> np.ndarray:
    """Over half of 20 or more Latin letters are capitals."""
    upper = part.per_text((part.data >= ord("A")) & (part.data <= ord("Z")))
    lower = part.per_text((part.data >= ord("a")) & (part.data <= ord("z")))
    return (upper > lower) & (upper + lower >= 20)


def stuttering(part: text.Slice) -> np.ndarray:
    """Over 30 % of the words equal the word before them."""
    found = text.words(part)
    word = text.hashes(part, found)
    same = (word[1:] == word[:-1]) & (found.text[1:] == found.text[:-1])
    return 10 * np.bincount(found.text[1:][same], minlength=part.rows) > 3 * _word_count(part)


Rule = Callable[[text.Slice], np.ndarray]
RULES: dict[str, Rule] = {
    "many_symbols": many_symbols,
    "many_exclamations": many_exclamations,
    "mostly_capitals": mostly_capitals,
    "stuttering": stuttering,
}


def _rejected(rule: Rule, column: pa.Array) -> np.ndarray:
    found = [rule(part) for part in text.slices(column)]
    return np.concatenate(found) if found else np.zeros(0, bool)


def order_rules(docs: DataFrame, rules: dict[str, Rule] | None = None, fraction: float = 0.01,
                seed: int = 3) -> list[str]:
    """Rule names by rejections per second, measured on a random share of ``docs``."""
    rules = rules or RULES
    names = list(rules)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seconds, hits = [0.0] * len(names), [0] * len(names)
        for batch in batches:
            for i, name in enumerate(names):
                began = time.perf_counter()
                hits[i] += int(_rejected(rules[name], batch.column(0)).sum())
                seconds[i] += time.perf_counter() - began
        yield pa.RecordBatch.from_pydict({"name": names, "seconds": seconds, "hits": hits})

    measured = (docs.select("text").sample(fraction, seed)
                .mapInArrow(measure, "name string, seconds double, hits long")
                .groupBy("name").agg((F.sum("hits") / F.greatest(F.sum("seconds"), F.lit(1e-9))).alias("gain")))
    gain = {r["name"]: r["gain"] for r in measured.collect()}  # one row per rule
    return sorted(names, key=lambda name: -gain.get(name, 0.0))


def apply_rules(docs: DataFrame, rules: dict[str, Rule] | None = None) -> DataFrame:
    """``docs`` with the counts of ``COUNTS``, ``base_failed`` and ``kept`` appended.

    Columns of ``docs`` with one of these names are replaced.
    """
    rules = rules or RULES
    order = order_rules(docs, rules)
    added = [*COUNTS, "base_failed", "kept"]
    carried = [c for c in docs.columns if c not in added]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("text")
            counts = np.concatenate([np.zeros((0, len(COUNTS)), np.int64),
                                     *(base_counts(part) for part in text.slices(column))])
            failed = base_failed(counts)
            alive = np.flatnonzero(~failed)
            for name in order:
                if not len(alive):
                    break
                alive = alive[~_rejected(rules[name], column.take(pa.array(alive)))]
            kept = np.zeros(len(failed), bool)
            kept[alive] = True
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in carried), *(pa.array(x) for x in counts.T), pa.array(failed),
                 pa.array(kept)], [*carried, *added])

    source = docs.select(*(f"`{c}`" for c in carried))
    types = [*(f"{name} long" for name in COUNTS), "base_failed boolean", "kept boolean"]
    return source.mapInArrow(judge, extended(source, ", ".join(types)))
