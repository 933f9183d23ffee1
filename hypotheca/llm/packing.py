"""Packing tokenised documents into fixed-length sequences, by harmonic classes.

Piece lengths are partitioned into reciprocal-capacity classes: class k holds
lengths up to capacity / k, and each of its sequences takes exactly k pieces, so
a sequence of any class is full by count and nearly full by tokens. Every task
fills its own sequences for every class while it reads its documents; no rows
move between tasks and a task that is run again gives the same sequences.

A document longer than a sequence gives full sequences first. The rest stays
whole where its class has at most ``SLACK`` of room left over for it; otherwise
it is cut at the length that fills a place of the next class, which leaves a
short remainder to be placed likewise. No cut leaves a piece under ``SHORTEST``
tokens. When a task ends, the pieces of its unfinished sequences are put together
longest first.

Token ids are those of the byte-level BPE in a ``tokenizers`` JSON file, whose
special tokens are recognised in texts. They are computed by ``tiktoken`` from the
file's vocabulary, which gives the same ids several times faster. Each document
ends with ``END_ID``.

Defined results for odd input: a null or empty text is the end token alone; null
and repeated identifiers are carried along; an empty table gives an empty result;
other columns are ignored.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hypotheca.sources.tables import read_table

CAPACITY = 2048
END_ID = 1
SLACK = 1 / 40
SHORTEST = 16
TOKENIZER_FILE = "byte_bpe_50k.json"
SCHEMA = ("doc_id string, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
          "sequence_id bigint, offset bigint")
# How a byte-level BPE of this kind splits text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@cache
def encoding(spec: str):
    """Encoder for the vocabulary in ``spec``, the text of a tokenizer file."""
    import tiktoken
    parts = json.loads(spec)
    special = {t["content"]: t["id"] for t in parts["added_tokens"]}
    # Byte-level vocabularies write printable bytes as themselves, others from code point 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in printable}
    byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in parts["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def cuts(tokens: int, capacity: int = CAPACITY) -> list[int]:
    """Lengths of the pieces of a document of ``tokens`` tokens, in order."""
    full, rest = divmod(tokens, capacity)
    pieces = [capacity] * full
    while rest:
        k = capacity // rest
        if capacity // k - rest <= max(SLACK * rest, 1) or rest < 2 * SHORTEST:
            pieces.append(rest)
            break
        piece = min(capacity // (k + 1), rest - SHORTEST)
        pieces.append(piece)
        rest -= piece
    return pieces


class Packer:
    """The open sequences of one task, one per class."""

    def __init__(self, first_id: int, capacity: int = CAPACITY):
        self.next_id, self.capacity = first_id, capacity
        self.open: dict[int, list[tuple]] = {}
        self.done: list[tuple] = []

    def _close(self, pieces: list[tuple]) -> None:
        offset = 0
        for piece in pieces:
            self.done.append((*piece, self.next_id, offset))
            offset += piece[2]
        self.next_id += 1

    def add(self, piece: tuple) -> None:
        """``piece``: doc_id, start, length and whatever else its row carries."""
        k = self.capacity // piece[2]
        pieces = self.open.setdefault(k, [])
        pieces.append(piece)
        if len(pieces) == k:
            self._close(self.open.pop(k))

    def finish(self) -> None:
        """Put the pieces of unfinished sequences together, longest first."""
        rest = sorted((p for pieces in self.open.values() for p in pieces), key=lambda p: -p[2])
        room, bins = np.empty(len(rest), np.int64), []
        for piece in rest:
            fits = np.flatnonzero(room[:len(bins)] >= piece[2])
            if len(fits):
                at = fits[0]
            else:
                at = len(bins)
                bins.append([])
                room[at] = self.capacity
            bins[at].append(piece)
            room[at] -= piece[2]
        for pieces in bins:
            self._close(pieces)
        self.open = {}

    def take(self) -> pd.DataFrame:
        rows, self.done = self.done, []
        return pd.DataFrame(rows, columns=[c.split()[0] for c in SCHEMA.split(", ")])


def with_token_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """The documents with the number of ``tokens`` of their texts, without the end token."""
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("bigint")
    def count(texts: pd.Series) -> pd.Series:
        encoder = encoding(spec.value)
        return pd.Series([len(encoder.encode(text or "", allowed_special="all")) for text in texts], dtype="int64")

    return docs.withColumn("tokens", count("text"))


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece: the document, the piece's start and length in it and the
    CRC-32 of its ids, the document's tokens, and the piece's sequence and offset."""
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = encoding(spec.value)
        packer = Packer(TaskContext.get().partitionId() << 32, capacity)
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.array([*encoder.encode(text or "", allowed_special="all"), END_ID], "<u4")
                start = 0
                for length in cuts(len(ids), capacity):
                    crc = zlib.crc32(ids[start:start + length])
                    packer.add((doc_id, start, length, crc, len(ids)))
                    start += length
            yield packer.take()
        packer.finish()
        yield packer.take()

    # Identifiers travel as text, as pandas would turn large ones beside a null into floating point.
    return (docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text").mapInPandas(run, SCHEMA)
            .withColumn("doc_id", F.col("doc_id").cast("bigint")))


def packed_sequences_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack every stored document. The tokenizer's folder defaults to ``TOKENIZER_DIR``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack(read_table(spark, data_dir, "documents"), path)
