"""Byte-level BPE: texts to token ids and back to bytes.

The merge ranks come from a local rank file, which the driver reads once and sends along
with the tasks (its size is that of a vocabulary, not of the data). Long texts are cut
before a single space between two other characters; a match of the split pattern never
reaches across such a place, so the ids equal those of the whole text. Long runs of white space
skip the pattern, which can't match them: by its rule such a run is one piece, without its last
character if other text follows.

Null texts count as empty and have no ids. Strings that look like special tokens are
ordinary text.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from faultline.llm.storage import extended

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PART_CHARS = 1 << 16

_SAFE = re.compile(r"(?<=\S) (?=\S)")
#: What the split pattern counts as white space, a thousand times or more.
_LONG_BLANK = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")


def read_ranks(path: str | None = None) -> bytes:
    """The rank file's bytes; by default the 50k vocabulary in the folder TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as f:
        return f.read()


@cache
def encoding(ranks: bytes) -> tiktoken.Encoding:
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


def parts(text: str, limit: int = PART_CHARS) -> Iterator[str]:
    """Cut a text at safe places, the first one after every ``limit`` characters."""
    start = 0
    while len(text) - start > limit and (cut := _SAFE.search(text, start + limit)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def encode(text: str | None, ranks: bytes) -> list[int]:
    text, ids, start = text or "", [], 0
    for blank in _LONG_BLANK.finditer(text):
        end = blank.end() if blank.end() == len(text) else blank.end() - 1
        ids += _encode_parts(text[start:blank.start()], ranks)
        ids += encoding(ranks)._encode_single_piece(text[blank.start():end])
        start = end
    return ids + _encode_parts(text[start:], ranks)


def _encode_parts(text: str, ranks: bytes) -> list[int]:
    return [token for part in parts(text) for token in encoding(ranks).encode_ordinary(part)]


def decode(ids: list[int], ranks: bytes) -> bytes:
    return encoding(ranks).decode_bytes(ids)


def tokenize(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``docs`` with the column ``ids`` (array of int) appended, or replaced if it exists.

    Ids that don't decode to their text are an error.
    """
    carried = [c for c in docs.columns if c != "ids"]
    source = docs.select(*(f"`{c}`" for c in carried))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            texts = [x.as_py() or "" for x in batch.column("text")]
            ids = [encode(x, ranks) for x in texts]
            if any(decode(i, ranks) != x.encode() for i, x in zip(ids, texts, strict=True)):
                raise ValueError("the vocabulary doesn't cover all bytes")
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ids, pa.list_(pa.int32()))], [*carried, "ids"])

    return source.mapInArrow(run, extended(source, "ids array<int>"))


def detokenize(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``docs`` with the column ``decoded`` (binary) appended: the bytes behind ``ids``."""
    carried = [c for c in docs.columns if c != "decoded"]
    source = docs.select(*(f"`{c}`" for c in carried))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            data = [decode(x.as_py() or [], ranks) for x in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(data, pa.binary())], [*carried, "decoded"])

    return source.mapInArrow(run, extended(source, "decoded binary"))


def small(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, to bound the results held at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
