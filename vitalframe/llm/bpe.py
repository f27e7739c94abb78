"""Byte-level BPE encoding and decoding as a tree reduction.

Encodings of neighbouring stretches of text form a monoid. A long stretch is halved until its parts are
short, the parts are encoded, and neighbours are joined by encoding a window around the cut anew. The window
grows until nothing outside it can change:

* Split pieces: the pattern reads at most two characters past a piece, and what it matches from a position on
  depends only on the text from there on. So pieces that end well before the cut stay, and as soon as a new
  piece ends where an old one did, all later ones stay too.
* Tokens of one piece: a sequence is the encoding of its bytes exactly if each pair of neighbours, encoded by
  itself, comes out as the same two tokens. So only the two seams of the window need a test.

The short parts of a whole slice of texts are merged together, each distinct one once, as columns of numbers.

Decoding concatenates the halves' bytes.

Null and empty texts give no tokens and no bytes. The result follows the rank file alone; special tokens are
ordinary text.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from vitalframe.llm.documents import id_and_text, read_documents, slices

# The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"

LOOKAHEAD = 3        # characters before a cut whose pieces may depend on what follows it
LEAF_CHARS = 1 << 15
LEAF_BYTES = 64
CACHED_PAIRS = 1 << 17
APART = 1 << 30      # stands for the rank of two neighbours that are no token together


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes -> rank, from a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class ByteBpe:
    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = np.full(max(ranks.values(), default=-1) + 1, None, dtype=object)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.pattern = regex.compile(PATTERN)
        self._stable: dict[tuple[int, int], bool] = {}
        self._bytes = np.array([ranks.get(bytes([b]), -1) for b in range(256)], dtype=np.int64)
        # All pairs of tokens that are a token together, as sorted numbers, and which one.
        pairs = sorted((ranks[token[:k]] * APART + ranks[token[k:]], rank) for token, rank in ranks.items()
                       for k in range(1, len(token)) if token[:k] in ranks and token[k:] in ranks)
        self._pairs, self._joined = np.array(pairs or [(-1, -1)], dtype=np.int64).T.copy()

    def encode(self, text: str) -> list[int]:
        return self.encode_all([text])[0].tolist()

    def encode_all(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, and where each text ends."""
        numbers: defaultdict = defaultdict()
        numbers.default_factory = numbers.__len__
        rows = [np.fromiter(map(numbers.__getitem__, self.split(text)), np.int64) for text in texts]
        pieces = np.concatenate([*rows, np.empty(0, np.int64)])
        ids, sizes = self._encode_pieces([piece.encode() for piece in numbers])
        times = sizes[pieces]
        ends = np.cumsum(times)
        first = (np.cumsum(sizes) - sizes)[pieces] - (ends - times)
        ids = ids[np.repeat(first, times) + np.arange(times.sum())]
        return ids.astype(np.int32), np.append(0, ends)[np.cumsum([len(row) for row in rows], dtype=np.int64)]

    def _encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pieces in a row, and the number of tokens of each piece."""
        short = [k for k, piece in enumerate(pieces) if len(piece) <= LEAF_BYTES and piece not in self.ranks]
        ids, of = self._merge_all([pieces[k] for k in short])
        others = {k: self.encode_piece(piece) for k, piece in enumerate(pieces) if len(piece) > LEAF_BYTES or piece in self.ranks}
        ids = np.concatenate([ids, *others.values()]).astype(np.int64)
        of = np.concatenate([np.array(short, dtype=np.int64)[of], np.repeat(np.array([*others], dtype=np.int64), [*map(len, others.values())])])
        return ids[np.argsort(of, kind="stable")], np.bincount(of, minlength=len(pieces))

    def decode(self, ids: list[int] | np.ndarray) -> bytes:
        if len(ids) > LEAF_CHARS:
            half = len(ids) // 2
            return self.decode(ids[:half]) + self.decode(ids[half:])
        return b"".join(self.tokens[np.asarray(ids, dtype=np.int64)])

    def split(self, text: str) -> list[str]:
        """Pieces of the text that are encoded separately."""
        if len(text) <= LEAF_CHARS:
            return self.pattern.findall(text)
        half = len(text) // 2
        return self._join_pieces(self.split(text[:half]), self.split(text[half:]))

    def _join_pieces(self, left: list[str], right: list[str]) -> list[str]:
        tail = ""
        while left and len(tail) < LOOKAHEAD:
            tail = left.pop() + tail
        width = 8
        while width < len(right):
            ends, at = {}, len(tail)
            for k in range(width):
                at += len(right[k])
                ends[at] = k + 1
            pieces, at, last = [], 0, at - LOOKAHEAD
            for piece in self.pattern.findall(tail + "".join(right[:width])):
                at += len(piece)
                pieces.append(piece)
                if at in ends and at <= last:
                    return left + pieces + right[ends[at]:]
            width *= 2
        return left + self.pattern.findall(tail + "".join(right))

    def encode_piece(self, piece: bytes) -> list[int]:
        if piece in self.ranks:
            return [self.ranks[piece]]
        if len(piece) <= LEAF_BYTES:
            return self._merge(piece)
        half = len(piece) // 2
        return self._join_tokens(self.encode_piece(piece[:half]), self.encode_piece(piece[half:]))

    def _join_tokens(self, left: list[int], right: list[int]) -> list[int]:
        before = after = 2
        while True:
            start, end = max(0, len(left) - before), min(len(right), after)
            window = self._merge(b"".join(self.tokens[t] for t in left[start:] + right[:end]))
            left_holds = start == 0 or self._holds(left[start - 1], window[0])
            right_holds = end == len(right) or self._holds(window[-1], right[end])
            if left_holds and right_holds:
                return left[:start] + window + right[end:]
            before *= 1 if left_holds else 2
            after *= 1 if right_holds else 2

    def _holds(self, first: int, second: int) -> bool:
        """Whether the two tokens side by side encode to themselves."""
        pair = (first, second)
        if pair not in self._stable:
            if len(self._stable) >= CACHED_PAIRS:
                self._stable.clear()
            self._stable[pair] = self._merge(self.tokens[first] + self.tokens[second]) == [first, second]
        return self._stable[pair]

    def _merge(self, piece: bytes) -> list[int]:
        """Join the neighbours of least rank, leftmost first, until no pair is a token."""
        rank, size = self.ranks.get, len(piece)
        if piece in self.ranks:
            return [self.ranks[piece]]
        following, previous = list(range(1, size + 1)), list(range(-1, size - 1))
        queue = [(r, i, i + 2) for i in range(size - 1) if (r := rank(piece[i:i + 2])) is not None]
        heapq.heapify(queue)
        while queue:
            _, start, end = heapq.heappop(queue)
            middle = following[start]
            if middle < 0 or middle >= size or following[middle] != end:
                continue  # one of the two has been merged since
            following[start], following[middle] = end, -1
            if end < size:
                previous[end] = start
                if (r := rank(piece[start:following[end]])) is not None:
                    heapq.heappush(queue, (r, start, following[end]))
            if (before := previous[start]) >= 0 and (r := rank(piece[before:end])) is not None:
                heapq.heappush(queue, (r, before, end))
        ids, at = [], 0
        while at < size:
            ids.append(self.ranks[piece[at:following[at]]])
            at = following[at]
        return ids

    def _merge_all(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of many short pieces, and the piece of each; in every round each piece joins one pair, as in ``_merge``."""
        ids = self._bytes[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
        of = np.repeat(np.arange(len(pieces)), np.fromiter(map(len, pieces), np.int64, len(pieces)))

        def joined(at: np.ndarray) -> np.ndarray:
            """Rank of what stands at these places together with what follows in the same piece."""
            after = np.minimum(at + 1, len(ids) - 1)
            pair = ids[at] * APART + ids[after]
            place = np.minimum(np.searchsorted(self._pairs, pair), len(self._pairs) - 1)
            return np.where((self._pairs[place] == pair) & (of[at] == of[after]) & (at != after), self._joined[place], APART)

        ranks, done = joined(np.arange(len(ids))), []
        while len(ids):
            starts = np.flatnonzero(np.diff(of, prepend=-1))
            least = np.minimum.reduceat((ranks << 32) + np.arange(len(ids)), starts)   # the leftmost of least rank
            goes_on = least >> 32 < APART
            kept = np.repeat(goes_on, np.diff(starts, append=len(ids)))
            done.append((ids[~kept], of[~kept]))
            at = least[goes_on] & 0xFFFFFFFF
            ids[at] = ranks[at]
            kept[at + 1] = False
            at = (np.cumsum(kept) - 1)[at]
            ids, of, ranks = ids[kept], of[kept], ranks[kept]
            if len(at):
                for changed in (at, np.maximum(at - 1, 0)):
                    ranks[changed] = joined(changed)
        ids, of = (np.concatenate([np.empty(0, np.int64), *column]) for column in (zip(*done) if done else ((), ())))
        if (ids < 0).any():
            raise KeyError("the vocabulary lacks a byte")
        return ids, of


def id_lists(bpe: ByteBpe, texts: pa.Array) -> pa.Array:
    """Token ids of each text."""
    ids, ends = bpe.encode_all([text or "" for text in texts.to_pylist()])
    return pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), ids)


def byte_strings(bpe: ByteBpe, lists: pa.Array) -> pa.Array:
    """Bytes that each list of token ids stands for."""
    return pa.array([bpe.decode(ids.values.to_numpy()) if ids.is_valid else b"" for ids in lists], pa.binary())


def encode(spark: SparkSession, text: Column, rank_path: str) -> Column:
    """Token ids of a text column, as ``array<int>``."""
    ranks = spark.sparkContext.broadcast(load_ranks(rank_path))  # a vocabulary file: its size does not follow the data

    @F.arrow_udf("array<int>")
    def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = ByteBpe(ranks.value)
        for texts in batches:
            yield id_lists(bpe, texts)

    return token_ids(text)


def decode(spark: SparkSession, ids: Column, rank_path: str) -> Column:
    """Bytes that a column of token ids stands for. They need not be valid UTF-8."""
    ranks = spark.sparkContext.broadcast(load_ranks(rank_path))

    @F.arrow_udf("binary")
    def token_bytes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = ByteBpe(ranks.value)
        for lists in batches:
            yield byte_strings(bpe, lists)

    return token_bytes(ids)


def tokenized(docs: DataFrame, rank_path: str) -> DataFrame:
    """doc_id, text, its token ids and the bytes decoded from them; one row per document.

    Both steps run in one Python worker, so that a task holds the vocabulary once.
    """
    ranks, rows = docs.sparkSession.sparkContext.broadcast(load_ranks(rank_path)), id_and_text(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(ranks.value)
        for batch in slices(batches):
            ids = id_lists(bpe, batch["text"])
            yield pa.record_batch([batch["doc_id"], batch["text"], ids, byte_strings(bpe, ids)], names=["doc_id", "text", "tokens", "decoded"])

    return rows.mapInArrow(run, StructType([*rows.schema, StructField("tokens", ArrayType(IntegerType())), StructField("decoded", BinaryType())]))


def token_digests(spark: SparkSession, tables_dir: str, rank_path: str | None = None) -> DataFrame:
    """Number and SHA-256 of each document's token ids, and the SHA-256 of the text decoded from them.

    Two parties can thus compare tokenized corpora without exchanging them. ``rank_path`` defaults to the
    50k-token byte vocabulary in the folder that TOKENIZER_DIR names.
    """
    rank_path = rank_path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    return tokenized(read_documents(spark, tables_dir), rank_path).select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("tokens", " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
