"""Byte-level byte-pair encoding and decoding of whole texts."""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelspark.llm.texts import per_text

#: Cuts a text into the pieces that are encoded separately.
PIECE = r"""'(?:[stmd]|re|ve|ll)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Bytes of encoded pieces that a task remembers at most, and those that stay for later tasks; Python adds to each piece.
REMEMBERED, KEPT, _OVERHEAD = 180_000_000, 50_000_000, 130

_NONE = 1 << 62


class Encoder(dict):
    """Maps a piece of text to its token ids, packed as little-endian unsigned 32-bit integers.

    Pieces are encoded on first use and remembered, so ``encoder[piece]`` is a lookup for all later ones.
    """

    def __init__(self, vocabulary: bytes):
        super().__init__()
        pairs = (line.split() for line in vocabulary.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        tokens = sorted(self.ranks, key=self.ranks.get)
        self.lengths = np.zeros(max(self.ranks.values()) + 1, dtype=np.int64)
        self.lengths[[self.ranks[token] for token in tokens]] = [len(token) for token in tokens]
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        self.longest = max(map(len, self.ranks))
        self.pieces = regex.compile(PIECE).findall
        self.size = 0

    def forget_rare(self) -> None:
        """Free the memory of all pieces but the first ones, as frequent pieces come early."""
        if self.size > KEPT:
            first = list(islice(self.items(), KEPT // (_OVERHEAD + 20)))
            self.clear()
            self.update(first)
            self.size = sum(len(piece) + len(packed) + _OVERHEAD for piece, packed in first)

    def __missing__(self, piece: str) -> bytes:
        packed = struct.pack(f"<{len(ids := self.merge(piece.encode('utf-8')))}I", *ids)
        if len(piece) <= 100:
            if self.size > REMEMBERED:
                self.forget_rare()
            self.size += len(piece) + len(packed) + _OVERHEAD
            self[piece] = packed
        return packed

    def merge(self, data: bytes) -> list[int]:
        """The ids of one piece: the neighbours whose union has the lowest rank merge first, leftmost on ties.

        A tree over the byte positions holds the rank of the pair that starts at each position and, above, the
        least of each half; a merge changes the leaves of the two pairs that touch it and of the one it removes.
        """
        ranks, longest, n = self.ranks, self.longest, len(data)
        if data in ranks:
            return [ranks[data]]
        rank_of, width = ranks.get, 1 << (n - 1).bit_length()
        pairs = [rank_of(data[i : i + 2], _NONE) for i in range(n - 1)]
        tree = [_NONE] * width + pairs + [_NONE] * (width - n + 1)
        for i in range(width - 1, 0, -1):
            left, right = tree[2 * i], tree[2 * i + 1]
            tree[i] = left if left < right else right
        end = list(range(1, n + 1))  # of the token that starts at a position
        before = list(range(-1, n))  # the start of the token before it

        while (least := tree[1]) != _NONE:
            leaf = 1
            while leaf < width:
                leaf *= 2
                if tree[leaf] != least:
                    leaf += 1
            at = leaf - width
            gone = end[at]
            after = end[at] = end[gone]
            before[after] = at
            changed = [(gone, _NONE), (at, _NONE)]
            if after < n and end[after] - at <= longest:
                changed[1] = (at, rank_of(data[at : end[after]], _NONE))
            if at:
                left = before[at]
                changed.append((left, rank_of(data[left:after], _NONE) if after - left <= longest else _NONE))
            for position, rank in changed:
                leaf = position + width
                tree[leaf] = rank
                while leaf > 1:
                    other = tree[leaf ^ 1]
                    if other < rank:
                        rank = other
                    leaf >>= 1
                    if tree[leaf] == rank:
                        break
                    tree[leaf] = rank

        ids, at = [], 0
        while at < n:
            ids.append(ranks[data[at : end[at]]])
            at = end[at]
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, self.pieces(text)))

    def decode(self, packed: bytes) -> bytes:
        """The bytes of all tokens, gathered at once from the joined vocabulary."""
        ids = np.frombuffer(packed, dtype="<u4")
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        if not len(ids):
            return b""
        places = np.repeat(self.starts[ids] - ends + lengths, lengths) + np.arange(ends[-1])
        return self.bytes[places].tobytes()


@lru_cache(maxsize=4)
def shared_encoder(vocabulary: bytes) -> Encoder:
    """One encoder for each vocabulary and worker process, as reading the vocabulary takes time."""
    return Encoder(vocabulary)


def read_vocabulary(path: str | None = None) -> bytes:
    """A rank file: base64 token and rank on each line; by default ``byte_bpe_50k.tiktoken`` in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, vocabulary: bytes, text: str = "text", into: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of each whole text as ``into``: little-endian unsigned 32-bit integers.

    Special tokens are not recognised: their names are ordinary text.  A null or empty text has no ids (empty
    binary).  A column already named ``into`` is replaced.
    """
    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = shared_encoder(vocabulary)
        try:
            for texts in batches:
                yield pd.Series([encoder.encode((data or b"").decode("utf-8", "replace")) for data in texts], dtype=object)
        finally:
            encoder.forget_rare()  # the worker goes on to other stages

    return docs.withColumn(into, encode(F.col(text).cast("binary")))


def decode_texts(docs: DataFrame, vocabulary: bytes, ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that the packed ``ids`` stand for as ``into``; null or empty ids give empty bytes."""
    return docs.withColumn(into, per_text(lambda packed: shared_encoder(vocabulary).decode(packed), "binary")(F.col(ids)))
