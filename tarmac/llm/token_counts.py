"""Counting the tokens of texts without keeping them.

A piece vocabulary whose pieces never hold a word's end and the blank after it splits
every text at its blanks: the tokens of a text are those of its pre-tokens (a word with the
blanks before it), one by one.  So only lengths need remembering, in two tiers:

* a table of the corpus's commonest pre-tokens with their lengths, broadcast to all tasks.
  Each task counts the pre-tokens of its texts and hands on its commonest ones only, so the
  table has a fixed size;
* a cache in each Python worker, filled with the lengths of all other pre-tokens as they turn up.

Both save time only; the counts are those of the tokenizer for any table and cache.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tarmac.llm.common import documents

TOKEN_LIMIT = 4_096

# Pre-tokens in the broadcast table, those one task hands on for it, and those it counts at a time.
TABLE_SIZE = 100_000
HANDED_ON = 4_000
COUNTED_AT_ONCE = 500_000

# Pre-tokens remembered by one worker, and the longest worth remembering, in characters.
REMEMBERED = 1_000_000
LONGEST_REMEMBERED = 64

# A text starts as if after a blank; the model writes blanks as this mark, which texts may hold too.
BLANK_MARK = "▁"
PRETOKEN = re.compile(" +[^ ]*")


def pretokens(text: str) -> list[str]:
    """The pre-tokens of a text; an empty text has none."""
    return PRETOKEN.findall(" " + text.replace(BLANK_MARK, " ")) if text else []


class TokenLengths(dict):
    """How many tokens each pre-token has, asked of the model once per worker."""

    def __init__(self, model_file: str, table: dict[str, int]):
        super().__init__(table)
        self.table = table
        self.model = SentencePieceProcessor(model_file=model_file)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        if any(BLANK_MARK in piece.lstrip(BLANK_MARK) for piece in pieces):
            raise ValueError(f"{model_file} has pieces that reach over a blank, so texts cannot be counted word by word")

    def learn(self, new: list[str]) -> None:
        # The model puts a blank before each text itself.
        self.update(zip(new, map(len, self.model.encode([p[1:] or " " for p in new], num_threads=1))))

    def of(self, text: str) -> int:
        found = pretokens(text)
        new = [p for p in set(found) if p not in self]
        if new:
            self.learn(new)
        total = sum(map(self.__getitem__, found))
        for long in new:
            if len(long) > LONGEST_REMEMBERED:
                del self[long]
        if len(self) > REMEMBERED + len(self.table):
            self.clear()
            self.update(self.table)
        return total


def common_pretokens(docs: DataFrame, size: int = TABLE_SIZE) -> list[str]:
    """Pre-tokens that are common in the corpus, at most ``size``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(pretokens(text.as_py() or ""))
                if len(counts) > COUNTED_AT_ONCE:
                    counts = Counter(dict(counts.most_common(COUNTED_AT_ONCE // 2)))
        best = [(p, n) for p, n in counts.most_common(HANDED_ON) if len(p) <= LONGEST_REMEMBERED and n > 1]
        if best:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*best)], ["pretoken", "n"])

    counted = docs.select("text").mapInArrow(count, "pretoken string, n bigint").groupBy("pretoken").agg(F.sum("n").alias("n"))
    return [r["pretoken"] for r in counted.orderBy(F.desc("n"), "pretoken").limit(size).collect()]


def token_counts(docs: DataFrame, model_file: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and over_limit of every row of ``docs`` (doc_id, text).

    A null text counts as empty; repeated rows and null ids come out as they went in, other
    columns are dropped.  ``model_file`` must be readable under that path by every worker.
    """
    lengths = TokenLengths(model_file, {})
    common = common_pretokens(docs)
    if common:
        lengths.learn(common)
    table = docs.sparkSession.sparkContext.broadcast(dict(lengths))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = TokenLengths(model_file, table.value)
        for batch in batches:
            counts = [lengths.of(text.as_py()) for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.octet_length(text).cast("bigint").alias("n_bytes"), text.alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(count, f"doc_id {kind}, n_bytes bigint, n_tokens bigint").withColumn("over_limit", F.col("n_tokens") > limit)


def piece_model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def tokens_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many bytes and tokens each document has, and whether it exceeds one training sequence."""
    return token_counts(documents(spark, tables_dir), piece_model_file())
