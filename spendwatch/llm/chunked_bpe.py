"""Byte-pair encoding that encodes content shared by documents once, and decoding.

Texts are cut into content-defined chunks: a rolling hash over the bytes before
a space decides whether a chunk ends there, so equal passages give equal chunks
wherever they stand. Each task encodes a chunk once and reuses its ids. At each
join the words on both sides are encoded together; if their ids differ from
what the chunks gave, the two chunks are encoded as one, until all joins agree.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from spendwatch.llm.words import byte_characters, load_tokenizer

#: The split pattern of byte-level tokenizers.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ROLLING = 16
CHUNK_WORDS = 64
REMEMBERED_BYTES = 16 << 20


def cut_points(data: np.ndarray) -> np.ndarray:
    """Positions where chunks of a text's bytes begin, except the first: spaces after a byte that is no
    white space, chosen by a hash of the bytes before them; on average one in ``CHUNK_WORDS``."""
    spaces = np.flatnonzero(data == 32)
    spaces = spaces[spaces >= ROLLING]
    if not len(spaces):
        return spaces
    rolled = np.zeros(len(spaces), np.uint32)
    for back in range(1, ROLLING + 1):
        rolled = rolled * np.uint32(0x9E3779B1) + data[spaces - back]
    rolled ^= rolled >> np.uint32(15)
    before = data[spaces - 1]
    return spaces[(rolled % np.uint32(CHUNK_WORDS) == 0) & (before > 32)]


class ChunkEncoder:
    """Encodes whole texts exactly as the byte-level tokenizer of a file does, reusing chunks."""

    def __init__(self, path: str):
        self.encoding = byte_encoding(path)
        self.chunks: dict[bytes, array] = {}
        self.held = 0

    def _encode(self, text: bytes) -> array:
        return array("I", self.encoding.encode(text.decode(), allowed_special="all"))

    def _chunk(self, chunk: bytes) -> array:
        if (ids := self.chunks.get(chunk)) is None:
            ids = self._encode(chunk)
            self.held += 4 * len(chunk)
            if self.held > REMEMBERED_BYTES:
                self.chunks.clear()
                self.held = 4 * len(chunk)
            self.chunks[chunk] = ids
        return ids

    def _agree(self, left: bytes, left_ids: array, right: bytes, right_ids: array) -> bool:
        """Whether the words on both sides of a join, encoded together, give the ids with which the
        left chunk ends and the right one begins."""
        end = right.find(b" ", 1)
        tail, head = left[max(left.rfind(b" "), 0):], right[:end if end > 0 else len(right)]
        both, at, covered = self._encode(tail + head), 0, 0
        while covered < len(tail):
            covered += len(self.encoding.decode_single_token_bytes(both[at]))
            at += 1
        return covered == len(tail) and left_ids[-at:] == both[:at] and right_ids[:len(both) - at] == both[at:]

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        data = text.encode()
        ends = [0, *cut_points(np.frombuffer(data, np.uint8)).tolist(), len(data)]
        done: list[tuple[bytes, array]] = []
        for a, b in zip(ends, ends[1:]):
            part, ids = data[a:b], self._chunk(data[a:b])
            while done and not self._agree(*done[-1], part, ids):
                part = done.pop()[0] + part
                ids = self._encode(part)
            done.append((part, ids))
        packed = b"".join([ids.tobytes() for _, ids in done])
        return np.frombuffer(packed, "=u4").astype("<u4", copy=False).tobytes()


@cache
def byte_table(path: str) -> list[bytes]:
    """Bytes of each id of a byte-level tokenizer file; special tokens stand for their own text."""
    byte_of = {c: b for b, c in byte_characters().items()}
    tokenizer = load_tokenizer(path)
    special = tokenizer.get_added_tokens_decoder()
    tokens = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
    return [t.encode() if i in special else bytes(byte_of[c] for c in t) for i, t in enumerate(tokens)]


@cache
def byte_encoding(path: str) -> tiktoken.Encoding:
    """A fast encoder with the vocabulary of a byte-level tokenizer file, whose ids follow the order of its merges."""
    special = {t.content: i for i, t in load_tokenizer(path).get_added_tokens_decoder().items()}
    ranks = {token: i for i, token in enumerate(byte_table(path)) if i not in special.values()}
    return tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def encoded(text: Column, tokenizer_path: str) -> Column:
    """Ids of each whole text as binary (little-endian unsigned 32-bit); null and empty texts give no ids."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = ChunkEncoder(tokenizer_path)
        for batch in batches:
            yield pa.array([encoder.encode(t.as_py() or "") for t in batch], pa.binary())

    return arrow_udf(run, "binary")(text)


def decoded(ids: Column, tokenizer_path: str) -> Column:
    """Text of each row's ids, special tokens included; null gives an empty text."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = byte_table(tokenizer_path)
        for batch in batches:
            rows = (np.frombuffer(x.as_py() or b"", "<u4").tolist() for x in batch)
            yield pa.array([b"".join([table[i] for i in row]).decode("utf-8", "replace") for row in rows], pa.string())

    return arrow_udf(run, "string")(ids)


def token_count(ids: Column) -> Column:
    return (F.octet_length(ids) / 4).cast("long")
