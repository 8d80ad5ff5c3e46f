"""Packing tokenised documents into training sequences of fixed length.

Documents are cut into pieces of at most ``capacity`` tokens.  How many pieces there are
of each length is all that packing needs to know, and that histogram has at most
``capacity`` rows whatever the corpus.  On it, lengths are placed longest first, each into
the emptiest sequences that still have room (shortest pack first), many equal sequences
at a time.  The resulting patterns are joined back to the pieces by length and rank, so
every piece finds its sequence without any task seeing more than a share of them.
"""

from __future__ import annotations

import heapq
import os
import string
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.common import documents, in_batches, stored

SEQUENCE_TOKENS = 4_096
END_OF_DOCUMENT = 2
PIECES_PER_TASK = 100_000  # pieces of one length that are numbered together
REMEMBERED_CHUNKS = 500_000

# Byte-level vocabularies write each byte as one character: itself if printable, else the next from 256 on.
_printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_CHARACTERS = {b: 256 + n for n, b in enumerate(b for b in range(256) if b not in _printable)}


class ChunkIds(dict):
    """Token ids of texts without blanks, as little-endian 32-bit integers, computed once each.

    The tokenizer never joins characters across a blank or a line's end, so a text's ids are
    those of its chunks one after the other.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model

    def __missing__(self, chunk: str) -> bytes:
        before = chunk.rstrip(string.punctuation)
        if before != chunk and before[-1:].isalpha() and before[-1] != "\u0130":
            # Letters and punctuation are separate to the tokenizer, so the word before is looked up by itself.
            # Only the dot that a dotted capital I leaves behind would join what follows.
            value = self[chunk] = self[before] + self[chunk[len(before) :]]
            return value
        if chunk.isalpha() and chunk == chunk.lower() and unicodedata.is_normalized("NFC", chunk):
            # One word as the model sees it: no need for the steps that find words in a text.
            ids = [t.id for t in self.model.tokenize(chunk.encode().decode("latin-1").translate(BYTE_CHARACTERS))]
        else:
            ids = self.tokenizer.encode(chunk, add_special_tokens=False).ids
        value = self[chunk] = np.array(ids, "<u4").tobytes()
        return value

    def of(self, text: str) -> bytes:
        if len(self) > REMEMBERED_CHUNKS:
            self.clear()
        if "\u0130" not in text and unicodedata.is_normalized("NFC", text):
            # What the tokenizer does to each character anyway; it knows no final sigma.  Lower-casing a
            # dotted capital I leaves a combining dot, whose order among other marks is settled before.
            text = text.replace("\u03a3", "\u03c3").lower()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


# One per Python worker, so that chunks stay known from task to task.
_known: dict[str, ChunkIds] = {}


def _chunk_ids(tokenizer_json: str) -> ChunkIds:
    if tokenizer_json not in _known:
        _known.clear()
        _known[tokenizer_json] = ChunkIds(tokenizer_json)
    return _known[tokenizer_json]


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """doc_id, start, length, doc_tokens and ids (little-endian 32-bit) of every piece.

    Each document is its text's ids followed by END_OF_DOCUMENT, cut every ``capacity``
    ids.  A null text counts as empty.  The tokenizer file is read here and sent along.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()
    schema = pa.schema(
        [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()), ("ids", pa.binary())]
    )
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _chunk_ids(tokenizer_json)

        def rows():
            for batch in batches:
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    ids = known.of(text.as_py() or "") + end
                    for at in range(0, len(ids), 4 * capacity):
                        piece = ids[at : at + 4 * capacity]
                        yield doc_id, at // 4, len(piece) // 4, len(ids) // 4, piece

        return in_batches(rows(), schema)

    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary")


def packing_patterns(histogram: dict[int, int], capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """(number of sequences, lengths in them) for every pattern; each length adds two patterns at most.

    When no open sequence has room, new ones take as many pieces of the length as fit, so
    that one very frequent length does not open a sequence per piece.
    """
    open_packs: list[tuple[int, int, tuple[int, ...]]] = []  # (-space left, number, lengths): emptiest first
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left and open_packs and -open_packs[0][0] >= length:
            space, number, lengths = heapq.heappop(open_packs)
            used = min(left, number)
            if used < number:
                heapq.heappush(open_packs, (space, number - used, lengths))
            heapq.heappush(open_packs, (space + length, used, (*lengths, length)))
            left -= used
        full, rest = divmod(left, capacity // length)
        for number, copies in ((full, capacity // length), (1, rest)):
            if number and copies:
                heapq.heappush(open_packs, (copies * length - capacity, number, (length,) * copies))
    return [(number, lengths) for _, number, lengths in sorted(open_packs)]


def _places(patterns: list[tuple[int, tuple[int, ...]]]) -> Iterator[tuple[int, int, int, int, int]]:
    """(length, first rank, last rank, sequence of the first rank, offset): where the pieces of a length go."""
    used: dict[int, int] = {}
    sequence = 0
    for number, lengths in patterns:
        offset = 0
        for length in lengths:
            rank = used.get(length, 0)
            yield length, rank, rank + number - 1, sequence, offset
            used[length] = rank + number
            offset += length
        sequence += number


def packed(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """The pieces, all columns as given, with sequence_id and offset.

    ``pieces`` has doc_id, start and length (1 to ``capacity``), and whatever else is to
    travel along.  Sequences are numbered from 0, offsets within one have no gaps.
    """
    spark = pieces.sparkSession
    pieces = stored(pieces, "packing_pieces")
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    shares = spark.createDataFrame([(k, -(-n // PIECES_PER_TASK)) for k, n in histogram.items()], "length bigint, __shares bigint")
    places = spark.createDataFrame(
        list(_places(packing_patterns(histogram, capacity))),
        "length bigint, __from bigint, __to bigint, __sequence bigint, offset bigint",
    )
    # Both tables are broadcast; their rows are bounded by the sequence length, not by the corpus.
    dealt = pieces.join(F.broadcast(shares), "length").withColumn("__share", F.pmod(F.xxhash64("doc_id", "start"), F.col("__shares"))).drop("__shares")
    before = Window.partitionBy("length").orderBy("__share").rowsBetween(Window.unboundedPreceding, -1)
    counts = dealt.groupBy("length", "__share").count()
    offsets = counts.select("length", "__share", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__before"))
    numbered = dealt.withColumn("__rank", F.row_number().over(Window.partitionBy("length", "__share").orderBy("doc_id", "start")) - 1)
    ranked = numbered.join(offsets, ["length", "__share"]).withColumn("__rank", F.col("__rank") + F.col("__before"))
    place = (ranked["length"] == places["length"]) & F.col("__rank").between(F.col("__from"), F.col("__to"))
    return ranked.join(F.broadcast(places), place).select(
        *(pieces[c] for c in pieces.columns), (F.col("__sequence") + F.col("__rank") - F.col("__from")).alias("sequence_id"), "offset"
    )


def word_tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document with its place among the sequences and a checksum of its ids."""
    return training_sequences(documents(spark, tables_dir)).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def training_sequences(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """The pieces of the documents with their token ids and their place among the sequences."""
    pieces = packed(token_pieces(docs, tokenizer_file or word_tokenizer_file()))
    return pieces.select("sequence_id", "offset", "doc_id", "start", "length", "doc_tokens", F.crc32("ids").alias("ids_crc32"), "ids")
