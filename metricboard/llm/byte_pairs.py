"""Byte-level byte-pair encoding and decoding of whole texts.

A text is split into words by a pattern. Each distinct word that a task meets is
encoded once: starting from single bytes, the neighbouring pair with the lowest
rank is merged until no pair has a rank. Ids are packed as little-endian
unsigned 32-bit integers, the layout that training jobs map into memory.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F

from metricboard.llm.tables import limit_batches, read_table

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
#: Memory for encoded words in a task, about, in bytes; it is emptied when it is full.
REMEMBERED_BYTES = 48 * 1024 * 1024
_ENTRY_BYTES = 200


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of base64 tokens; a vocabulary is small enough to broadcast."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one word. A heap of pairs keeps long words at n log n."""
    if word in ranks:
        return [ranks[word]]
    end = list(range(1, len(word) + 1))  # of the part that starts here
    before = list(range(-1, len(word) - 1))
    pair = lambda i: ranks.get(word[i : end[end[i]]]) if end[i] < len(word) else None
    pairs = [(rank, i, end[i + 1]) for i in range(len(word) - 1) if (rank := pair(i)) is not None]
    heapify(pairs)
    while pairs:
        _, i, stop = heappop(pairs)
        if end[i] in (0, len(word)) or end[end[i]] != stop:
            continue  # one of the parts has been merged meanwhile
        gone = end[i]
        end[i], end[gone] = stop, 0
        if stop < len(word):
            before[stop] = i
        for k in (i, before[i]):
            if k >= 0 and (rank := pair(k)) is not None:
                heappush(pairs, (rank, k, end[end[k]]))
    ids, i = [], 0
    while i < len(word):
        ids.append(ranks[word[i : end[i]]])
        i = end[i]
    return ids


class EncodedWords(dict):
    """Packed ids of each word, remembered between texts."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        super().__init__()
        self.ranks, self.held = ranks, 0

    def __missing__(self, word: str) -> bytes:
        packed = np.array(merge(word.encode(), self.ranks), "<u4").tobytes()
        size = _ENTRY_BYTES + len(word) + len(packed)
        if self.held + size > REMEMBERED_BYTES:
            self.clear()
            self.held = 0
        self.held += size
        self[word] = packed
        return packed


def encode_texts(documents: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text",
                 pattern: str = PATTERN, decoded: bool = False) -> DataFrame:
    """Encode each text: `id_col`, `n_tokens` and `token_ids` (packed), one row for each input row.

    A null text counts as empty and has no tokens. Special tokens get no
    meaning of their own. Other columns of the input aren't read. With `decoded`,
    the ids are decoded in the same pass, as `decode_tokens` does it in one of its own.
    """
    source = limit_batches(documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")))
    shared = documents.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, split = EncodedWords(shared.value), regex.compile(pattern).findall
        text_of = decoder(shared.value) if decoded else None
        for batch in batches:
            packed = [b"".join(map(words.__getitem__, split(t.as_py() or ""))) for t in batch.column("text")]
            columns = {"id": batch.column("id"), "n_tokens": pa.array([len(p) // 4 for p in packed], pa.int64()),
                       "token_ids": pa.array(packed, pa.binary())}
            if decoded:
                columns["decoded"] = pa.array(map(text_of, packed), pa.binary())
            yield pa.RecordBatch.from_pydict(columns)

    kind = source.schema["id"].dataType.simpleString()
    schema = f"id {kind}, n_tokens long, token_ids binary" + (", decoded binary" if decoded else "")
    return source.mapInArrow(encode, schema).withColumnRenamed("id", id_col)


def decoder(ranks: dict[bytes, int]) -> Callable[[bytes], bytes]:
    """A function from packed ids to the bytes that they stand for."""
    token = {rank: part for part, rank in ranks.items()}.__getitem__
    return lambda packed: b"".join(map(token, np.frombuffer(packed, "<u4").tolist()))


def decode_tokens(encoded: DataFrame, ranks_path: str, tokens_col: str = "token_ids") -> DataFrame:
    """Add `decoded`, the bytes that the packed ids stand for; null ids give null."""
    shared = encoded.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    at = encoded.columns.index(tokens_col)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_of = decoder(shared.value)
        for batch in batches:
            texts = [text_of(p.as_buffer()) if p.is_valid else None for p in batch.column(at)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, "decoded"])

    schema = encoded.select("*", F.lit(b"").alias("decoded")).schema
    return limit_batches(encoded).mapInArrow(decode, schema)


def tokenized_documents(documents: DataFrame, ranks_path: str) -> DataFrame:
    """Token count and digests of the ids and of what they decode to."""
    return encode_texts(documents, ranks_path, decoded=True).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def default_ranks_path() -> str:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def token_digests(spark: SparkSession, location: str) -> DataFrame:
    """Digests of every document's tokens."""
    return tokenized_documents(read_table(spark, location, "documents"), default_ranks_path())
