"""Byte-level BPE encoding and decoding of whole texts by a table of merge ranks.

Within a pre-token the pair with the lowest rank is merged first, the leftmost among
equals.  Positions wait in one bucket per rank; a bitmap with three levels of 64-bit
words says which buckets are filled, so the next rank is found by three find-first-set
steps however long the pre-token is.  Entries whose pair has changed meanwhile are
skipped when they come up.  A pre-token of n bytes costs n log n at worst.  Short
pre-tokens share one queue, so that a step merges the same pair in many of them.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.common import documents

# The split pattern the rank files are made for.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED_PIECES = 1_000_000
SHORT_PIECE = 64  # bytes; longer pre-tokens are merged one by one and not remembered
TEXTS_AT_ONCE = 8_000_000  # bytes of texts whose new pre-tokens are merged together


class RankQueue:
    """Positions by rank; the lowest rank comes first and, within it, the lowest position."""

    def __init__(self, ranks: int):
        self.buckets: dict[int, list[int]] = {}
        self.levels = [[0] * ((ranks >> shift) + 1) for shift in (6, 12, 18)]

    def push(self, rank: int, position: int) -> None:
        bucket = self.buckets.get(rank)
        if bucket is None:
            self.fill(rank, [position])
        else:
            heapq.heappush(bucket, position)

    def fill(self, rank: int, positions: list[int]) -> None:
        """Positions, in order, for a rank that has none."""
        self.buckets[rank] = positions
        for words in self.levels:
            filled = words[rank >> 6]
            words[rank >> 6] = filled | 1 << (rank & 63)
            if filled:
                break
            rank >>= 6

    def lowest(self) -> int | None:
        low, mid, top = self.levels
        at = next((i for i, word in enumerate(top) if word), None)
        if at is None:
            return None
        at = at << 6 | (top[at] & -top[at]).bit_length() - 1
        at = at << 6 | (mid[at] & -mid[at]).bit_length() - 1
        return at << 6 | (low[at] & -low[at]).bit_length() - 1

    def take(self, rank: int) -> list[int]:
        """All positions of a rank, in heap order."""
        index = rank
        for words in self.levels:
            words[index >> 6] ^= 1 << (index & 63)
            if words[index >> 6]:
                break
            index >>= 6
        return self.buckets.pop(rank)

    def pop(self) -> tuple[int, int] | None:
        rank = self.lowest()
        if rank is None:
            return None
        bucket = self.buckets[rank]
        return rank, heapq.heappop(bucket) if len(bucket) > 1 else self.take(rank)[0]


class Encoder(dict):
    """Ids (little-endian 32-bit) of pre-tokens, computed once each."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        self.queue = RankQueue(max(ranks.values()) + 1)
        self.pieces = regex.compile(SPLIT_PATTERN).findall
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)])
        # Every way to make a token of two others, as one sorted number per pair.
        self.width = max(ranks.values()) + 2
        pairs = {
            ranks[token[:k]] * self.width + ranks[token[k:]]: rank
            for token, rank in ranks.items() for k in range(1, len(token)) if token[:k] in ranks and token[k:] in ranks
        }
        self.pairs = np.array([*sorted(pairs), np.iinfo(np.int64).max])
        self.merged = np.array([*(pairs[k] for k in self.pairs[:-1].tolist()), -1])

    def merge(self, piece: bytes) -> list[int]:
        """Ids of one pre-token of any length."""
        rank_of, push, pop = self.ranks.get, self.queue.push, self.queue.pop
        n = len(piece)
        end = list(range(1, n + 1))  # the token at i reaches to end[i]
        before = list(range(-1, n))  # where the token before starts
        pair = [rank_of(piece[i : i + 2], -1) for i in range(n)]  # rank of the token at i with the next one
        pair[-1] = -1
        for i, rank in enumerate(pair):
            if rank >= 0:
                push(rank, i)
        while (entry := pop()) is not None:
            rank, i = entry
            if pair[i] != rank:
                continue
            middle = end[i]
            stop = end[i] = end[middle]
            pair[middle] = pair[i] = -1
            if stop < n:
                before[stop] = i
                pair[i] = rank_of(piece[i : end[stop]], -1)
                if pair[i] >= 0:
                    push(pair[i], i)
            left = before[i]
            if left >= 0:
                pair[left] = rank_of(piece[left:stop], -1)
                if pair[left] >= 0:
                    push(pair[left], left)
        ids, i = [], 0
        while i < n:
            ids.append(self.ranks[piece[i : end[i]]])
            i = end[i]
        return ids

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of tokens, -1 where they make none or one of them is missing (-1)."""
        keys = np.where((left < 0) | (right < 0), -1, left * self.width + right)
        at = np.searchsorted(self.pairs, keys)
        return np.where(self.pairs[at] == keys, self.merged[at], -1)

    def merge_many(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of many short pre-tokens, merged side by side from one queue.

        All positions of the lowest rank come up together, and each pre-token merges its
        leftmost one; the others wait in the queue, since that merge may have made a lower rank.
        """
        queue = self.queue
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        starts = np.cumsum(sizes) - sizes
        n = int(sizes.sum())
        # Position n stands for "no token" on either side of a pre-token.
        token = np.append(self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)], -1)
        piece_of = np.repeat(np.arange(len(pieces)), sizes)
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        after[starts + sizes - 1] = after[n] = n
        before[starts] = n
        pair = self._ranks_of(token, token[after])
        order = np.argsort(pair, kind="stable")
        order = order[np.searchsorted(pair[order], 0) :]
        edges = np.flatnonzero(np.diff(pair[order], prepend=-1, append=-1)).tolist()
        for a, b in zip(edges, edges[1:]):
            queue.fill(int(pair[order[a]]), order[a:b].tolist())
        while (rank := queue.lowest()) is not None:
            at = np.array(queue.take(rank))
            at = at[pair[at] == rank]
            if len(at) > 1:
                at.sort()
                leftmost = np.diff(piece_of[at], prepend=-1) != 0
                if not leftmost.all():
                    queue.fill(rank, at[~leftmost].tolist())
                    at = at[leftmost]
            middle = after[at]
            stop, left = after[middle], before[at]
            token[at], token[middle], pair[middle] = rank, -1, -1
            after[at], before[stop] = stop, at
            changed = np.concatenate((at, left))
            pair[changed] = ranks = self._ranks_of(token[changed], token[np.concatenate((stop, at))])
            made = ranks >= 0
            for new, position in zip(ranks[made].tolist(), changed[made].tolist()):
                queue.push(new, position)
        left_over = token[:n] >= 0
        ids = token[:n][left_over].astype("<u4").tobytes()
        ends = (4 * np.cumsum(np.add.reduceat(left_over, starts, dtype=np.int64))).tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of whole texts."""
        if len(self) > REMEMBERED_PIECES:
            self.clear()
        split = [self.pieces(text) for text in texts]
        new = {piece: piece.encode() for piece in set().union(*split) if piece not in self}
        tokens = {piece: self.ranks[value] for piece, value in new.items() if value in self.ranks}
        self.update((piece, rank.to_bytes(4, "little")) for piece, rank in tokens.items())
        short = [piece for piece, value in new.items() if piece not in tokens and len(value) <= SHORT_PIECE]
        if short:
            self.update(zip(short, self.merge_many([new[piece] for piece in short])))
        long = {piece: np.array(self.merge(value), "<u4").tobytes() for piece, value in new.items() if piece not in self}
        ids_of = (lambda piece: long.get(piece) or self[piece]) if long else self.__getitem__
        return [b"".join(map(ids_of, pieces)) for pieces in split]


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file: base64 token and rank per line."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def _portions(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in portions of about TEXTS_AT_ONCE bytes."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + TEXTS_AT_ONCE, "right")))
        yield batch.slice(start, stop - start)
        start = stop


# One per Python worker, so that pre-tokens stay known from task to task.
_encoders: dict[str, Encoder] = {}


def encoded(docs: DataFrame, ranks: dict[bytes, int], name: str = "") -> DataFrame:
    """doc_id and ids (array of int) of every text; a null text counts as empty.

    ``name`` tells tables apart that are used in one session.  The table is broadcast; its
    size is that of the vocabulary.
    """
    table = docs.sparkSession.sparkContext.broadcast(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if name not in _encoders:
            _encoders[name] = Encoder(table.value)
        encoder = _encoders[name]
        for batch in batches:
            for part in _portions(batch):
                ids = encoder.encode([text or "" for text in part.column(1).to_pylist()])
                ends = np.cumsum([0, *map(len, ids)]) // 4
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))
                yield pa.RecordBatch.from_arrays([part.column(0), lists], names=["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id bigint, ids array<int>")


def decoded(tokens: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """The rows of (doc_id, ids) with the bytes their ids stand for as ``decoded``."""
    table = tokens.sparkSession.sparkContext.broadcast(ranks)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = {rank: piece for piece, rank in table.value.items()}.__getitem__
        for batch in batches:
            texts = [b"".join(map(token, ids.values.to_numpy().tolist())) for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], names=["doc_id", "ids", "decoded"])

    return tokens.select("doc_id", "ids").mapInArrow(decode, "doc_id bigint, ids array<int>, decoded binary")


def multilingual_rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its number of tokens, a digest of the ids, and one of the text decoded from them."""
    path = multilingual_rank_file()
    ranks = read_ranks(path)
    texts = decoded(encoded(documents(spark, tables_dir), ranks, path), ranks)
    return texts.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
