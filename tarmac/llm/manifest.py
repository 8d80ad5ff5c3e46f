"""A Merkle manifest of a dataset: one root digest, and for every row a witness that it belongs to it.

Rows of one tree are ordered by id.  Every 8 neighbouring digests are hashed into one, level
by level, until a single one remains; the trees' roots are joined in the same way.  A
witness lists the siblings met on the way up, so a row can be checked against the root alone.

Leaves are cut into aligned blocks of whole subtrees.  Within a block they are appended one
by one: a run of siblings that becomes complete extends the witnesses of all leaves below it
and is appended, as one digest, to the level above.  The blocks' own digests are the next
leaves, in fewer blocks, and what is added to a block's witness extends that of its leaves.
"""

from __future__ import annotations

import hashlib
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.common import UPPER, ascii_lower, documents, stored

FAN = 8
BLOCK_LEVELS = 4
BLOCK = FAN**BLOCK_LEVELS

WITNESS = pa.list_(pa.struct([("place", pa.int32()), ("siblings", pa.binary())]))
WITNESS_TYPE = "array<struct<place: int, siblings: binary>>"


def joined_digest(run: list[bytes]) -> bytes:
    """The digest of neighbouring digests, taken over their hexadecimal text."""
    return hashlib.sha256("".join(d.hex() for d in run).encode()).digest()


class Subtrees:
    """Subtrees that grow by appending leaves, with the witness of every leaf so far."""

    def __init__(self):
        # Per level the digests of the open run, each with the range of leaves below it.
        self.open: list[list[tuple[bytes, int, int]]] = [[]]
        self.witnesses: list[list[tuple[int, bytes]]] = []

    def append(self, leaf: bytes) -> None:
        n = len(self.witnesses)
        self.witnesses.append([])
        self._add(0, (leaf, n, n + 1))

    def _add(self, level: int, node: tuple[bytes, int, int]) -> None:
        if level == len(self.open):
            self.open.append([])
        self.open[level].append(node)
        if len(self.open[level]) == FAN:
            self._complete(level)

    def _complete(self, level: int) -> None:
        run, self.open[level] = self.open[level], []
        digests = [digest for digest, _, _ in run]
        for place, (_, first, end) in enumerate(run):
            siblings = b"".join(digests[:place] + digests[place + 1:])
            for leaf in range(first, end):
                self.witnesses[leaf].append((place, siblings))
        self._add(level + 1, (joined_digest(digests), run[0][1], run[-1][2]))

    def close(self, levels: int | None = None) -> bytes:
        """Complete the open runs and return the one digest left, ``levels`` up or at the first that is alone."""
        level = 0
        while level != levels and (levels is not None or len(self.open[level]) != 1 or any(self.open[level + 1:])):
            if self.open[level]:
                self._complete(level)
            level += 1
        return self.open[level][0][0]


def _ranked(leaves: DataFrame) -> DataFrame:
    """Leaves (tree, id, digest, ...) with their place in their tree, from 0, and the tree's size.

    Rows are sorted over the whole cluster and numbered per task; only the tasks' counts are added up.
    """
    order = ["tree", "id", "digest"]
    rows = leaves.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("__row", F.monotonically_increasing_id())
    rows = stored(rows, "manifest_leaves").withColumn("__task", F.shiftright("__row", 33))
    tasks = rows.groupBy("tree", "__task").agg(F.min("__row").alias("__first"), F.count("*").alias("__n"))
    tree = Window.partitionBy("tree")
    before = F.sum("__n").over(tree.orderBy("__task")) - F.col("__n") - F.col("__first")
    tasks = tasks.select("tree", "__task", before.alias("__shift"), F.sum("__n").over(tree).alias("size"))
    return rows.join(tasks, ["tree", "__task"]).withColumn("place", F.col("__row") + F.col("__shift")).drop("__row", "__task", "__shift")


def _grown(nodes: DataFrame) -> DataFrame:
    """Nodes with their ``block``, its digest as ``subtree`` and the witness within it."""

    def grow(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        trees = Subtrees()
        for digest in table["digest"].to_pylist():
            trees.append(digest)
        subtree = trees.close(BLOCK_LEVELS if table["size"][0].as_py() > BLOCK else None)
        flat = [step for witness in trees.witnesses for step in witness]
        steps = pa.StructArray.from_arrays(
            [pa.array([p for p, _ in flat], pa.int32()), pa.array([s for _, s in flat], pa.binary())], fields=list(WITNESS.value_type)
        )
        ends = pa.array([0, *accumulate(map(len, trees.witnesses))], pa.int32())
        table = table.append_column("subtree", pa.array([subtree] * len(table), pa.binary()))
        return table.append_column("witness", pa.ListArray.from_arrays(ends, steps))

    blocks = nodes.withColumn("block", F.floor(F.col("place") / BLOCK))
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in blocks.schema)
    grown = blocks.groupBy("tree", "block").applyInArrow(grow, f"{columns}, subtree binary, witness {WITNESS_TYPE}")
    return stored(grown, "manifest_blocks")


def _blocks_of(grown: DataFrame) -> DataFrame:
    """The blocks as the nodes of the next level."""
    return grown.groupBy("tree", F.col("block").alias("place")).agg(
        F.first("subtree").alias("digest"), F.ceil(F.first("size") / BLOCK).alias("size")
    )


def _to_the_top(nodes: DataFrame) -> DataFrame:
    """tree, place, witness up to the tree's root, root: for every node."""
    grown = _grown(nodes)
    if (grown.agg(F.max("size")).first()[0] or 0) <= BLOCK:
        return grown.select("tree", "place", "witness", F.col("subtree").alias("root"))
    above = _to_the_top(_blocks_of(grown)).select("tree", F.col("place").alias("block"), F.col("witness").alias("more"), "root")
    return grown.join(above, ["tree", "block"]).select("tree", "place", F.concat("witness", "more").alias("witness"), "root")


def manifest(leaves: DataFrame) -> DataFrame:
    """The witness of every leaf, its tree's digest (``subroot``) and that of the dataset (``root``).

    ``leaves`` has tree (string, not null), id, digest (binary) and whatever else is to travel
    along.  Leaves of a tree are ordered by id, null first, then by digest, so repeated rows
    have a defined place; trees are ordered by name.  A witness is a list of steps: the
    digests of the siblings, in order, and how many of them stand before one's own.
    """
    grown = _grown(_ranked(leaves))
    blocks = _to_the_top(_blocks_of(grown))
    subroots = blocks.groupBy("tree").agg(F.first("root").alias("digest"))
    tops = _ranked(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("id"), "digest"))
    over_trees = tops.select("place", F.col("id").alias("name")).join(
        _to_the_top(tops).select("place", F.col("witness").alias("last"), F.col("root").alias("top")), "place"
    )
    # Joined per block first, so no tree's rows meet in one task.
    above = blocks.join(over_trees, blocks["tree"] == over_trees["name"]).select(
        "tree", blocks["place"].alias("block"), F.concat("witness", "last").alias("more"), F.col("root").alias("subroot"), F.col("top").alias("root")
    )
    return grown.join(above, ["tree", "block"]).select(
        *leaves.columns, F.concat("witness", "more").alias("witness"), "subroot", "root"
    )


def hex_text(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def folded(leaf: Column, witness: Column) -> Column:
    """The root digest, as hexadecimal text, that follows from a leaf and its witness."""

    def up(below: Column, step: Column) -> Column:
        siblings, before = hex_text(step["siblings"]), step["place"] * 64
        return F.sha2(F.concat(F.substring(siblings, F.lit(1), before), below, F.substring(siblings, before + 1, F.length(siblings))), 256)

    return F.aggregate(witness, hex_text(leaf), up)


def row_digest(*values: Column) -> Column:
    """The digest of a row: each value as its length in bytes and its text, or a dash for null."""
    texts = [v.cast("string") for v in values]
    return F.unhex(F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256))


def manifest_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest of the documents, one tree per language, tried out on altered documents.

    A third of the documents, chosen by their id, are checked with their text lower-cased:
    ``verified`` is false for exactly those whose text that changes.
    """
    docs = documents(spark, tables_dir)
    digest = lambda text: row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)
    altered = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    leaves = docs.select(
        F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree"), F.col("doc_id").alias("id"), digest(F.col("text")).alias("digest"),
        F.when(altered & F.col("text").rlike(f"[{UPPER}]"), digest(ascii_lower(F.col("text")))).alias("altered"),
    )
    rows = manifest(leaves)
    siblings = F.array_join(F.transform("witness", lambda step: hex_text(step["siblings"])), "")
    return rows.select(
        F.col("id").alias("doc_id"), hex_text(F.col("digest")).alias("leaf"), hex_text(F.col("subroot")).alias("subroot"),
        hex_text(F.col("root")).alias("root"), F.sha2(siblings, 256).alias("proof_sha256"),
        folded(F.coalesce("altered", "digest"), F.col("witness")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
