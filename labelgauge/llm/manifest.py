"""Merkle manifest of a dataset: a root for all rows, and a witness for each.

Each row is a leaf.  The rows of a group, in the order of their ids, are the
leaves of a tree whose nodes join up to eight nodes below them; the roots of
all groups are in turn the leaves of one more tree, whose root stands for the
dataset.  A row's witness holds the nodes beside its path to that root, so the
row can be checked against the root without any other row (``folded``).

The trees grow by appending.  A task appends the leaves of one aligned block in
order: a node that is finished extends the witnesses of all leaves below it by
its siblings.  The roots of the blocks are then appended in the same way, and
their witnesses extend those of the leaves below, until a single root is left.
No task holds more than one block, however large a group is.

A digest is the SHA-256 of its inputs joined, in lower-case hexadecimal; digests
are joined as that text.  Defined results: a NULL value is written ``-``, so it
differs from an empty one; a missing group comes first; rows without an id come
before others, rows that repeat one follow in the order of their digests; a
single row is the root of its own group; an empty table gives no rows.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelgauge.plans.lineage import saved

#: Nodes joined by the one above them.
FAN = 8
#: Levels that one task builds, and the leaves of such a block.
LEVELS = 4
BLOCK = FAN**LEVELS

#: Nodes to the left and to the right of a path, level by level, each side joined.
WITNESS = "array<struct<left: string, right: string>>"


def leaf_digest(*values: Column) -> Column:
    """Digest of a row's values, each written as its length in UTF-8 bytes, a colon and its text."""
    texts = [value.cast("string") for value in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def folded(leaf: Column, witness: Column) -> Column:
    """The root that ``leaf`` leads to along ``witness``."""
    return F.aggregate(witness, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def witness_digest(witness: Column) -> Column:
    """Digest of all nodes of a witness, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(witness, lambda step: F.concat(step["left"], step["right"])), ""), 256)


class Subtree:
    """An append-only tree that keeps a witness for each of its leaves.

    ``open`` holds the unfinished run of each level: its nodes with the first
    leaf below each.  A run that is complete becomes a node of the next level
    and extends the witnesses of its leaves.
    """

    def __init__(self) -> None:
        self.witnesses: list[list[dict]] = []
        self.open: list[list[tuple[str, int]]] = [[]]

    def append(self, leaf: str) -> None:
        self.open[0].append((leaf, len(self.witnesses)))
        self.witnesses.append([])
        level = 0
        while len(self.open[level]) == FAN:
            self._join(level)
            level += 1

    def _join(self, level: int) -> None:
        """Close the run of a level; its node joins the level above."""
        run, self.open[level] = self.open[level], []
        nodes = [node for node, _ in run]
        ends = [first for _, first in run[1:]] + [len(self.witnesses)]
        for k, ((_, first), end) in enumerate(zip(run, ends)):
            step = {"left": "".join(nodes[:k]), "right": "".join(nodes[k + 1 :])}
            for witness in self.witnesses[first:end]:
                witness.append(step)
        if level + 1 == len(self.open):
            self.open.append([])
        self.open[level + 1].append((hashlib.sha256("".join(nodes).encode()).hexdigest(), run[0][1]))

    def root(self, levels: int | None) -> str:
        """Close the runs of the first ``levels`` levels, or of all until one node is left."""
        level = 0
        while (sum(map(len, self.open)) > 1) if levels is None else (level < levels):
            if self.open[level]:
                self._join(level)
            level += 1
        return next(run[0][0] for run in self.open if run)


def _grown(nodes: DataFrame) -> DataFrame:
    """``nodes`` with ``witness`` and ``root``: the way to the root of each node's tree.

    Nodes have ``tree``, ``place`` (from 0 within the tree), ``size`` (nodes of the tree)
    and ``node`` (the digest); other columns stay.
    """
    kept = [c for c in nodes.columns if c != "node"]
    schema = nodes.select(*kept).schema.add("root", "string")
    schema = schema.add("witness", nodes.select(F.lit(None).cast(WITNESS)).schema[0].dataType)
    step = pa.struct([("left", pa.string()), ("right", pa.string())])

    def append(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        subtree = Subtree()
        for node in block.column("node").to_pylist():
            subtree.append(node)
        root = subtree.root(LEVELS if block.column("size")[0].as_py() > BLOCK else None)
        return (
            block.select(kept)
            .append_column("root", pa.array([root] * len(block), pa.string()))
            .append_column("witness", pa.array(subtree.witnesses, pa.list_(step)))
        )

    block = F.floor(F.col("place") / BLOCK)
    within = saved(nodes.groupBy("tree", block).applyInArrow(append, schema), "tree-blocks")
    if not within.filter(F.col("size") > BLOCK).head(1):
        return within
    blocks = within.filter(F.col("place") % BLOCK == 0).select(
        "tree", block.alias("place"), F.ceil(F.col("size") / BLOCK).alias("size"), F.col("root").alias("node")
    )
    above = _grown(blocks).select("tree", F.col("place").alias("block"), F.col("witness").alias("above"), "root")
    extended = within.drop("root").withColumn("block", block).join(above, ["tree", "block"])
    return extended.withColumn("witness", F.concat("witness", "above")).drop("block", "above")


def _placed(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with their ``place`` within their ``tree`` in the given order, and the tree's ``size``.

    Ranges of rows are sorted by one task each; a small table of how many rows of a
    tree each range holds gives the places across ranges.
    """
    ranges = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    # The number grows along the sorted rows: a task's number, then the row's in 33 bits.
    numbered = saved(ranges.withColumn("number", F.monotonically_increasing_id()), "ordered-rows")
    numbered = numbered.withColumn("range", F.shiftright("number", 33))
    spans = numbered.groupBy("tree", "range").agg(F.min("number").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    first = F.col("first") - F.coalesce(before, F.lit(0))
    spans = saved(spans.select("tree", "range", first.alias("first"), F.sum("n").over(tree).alias("size")), "ranges")
    placed = numbered.join(spans, ["tree", "range"])
    return placed.withColumn("place", F.col("number") - F.col("first")).drop("number", "first", "range")


def with_witnesses(rows: DataFrame, group_col: str, id_col: str, leaf_col: str) -> DataFrame:
    """Struct ``row`` for each of ``rows``, the ``subroot`` of its group, its ``witness`` and the ``root``."""
    # Missing groups get the least key, all others one that orders as they do.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    leaves = rows.select(
        tree.alias("tree"), F.col(id_col).alias("id"), F.col(leaf_col).alias("node"),
        F.struct(*[rows[c] for c in rows.columns]).alias("row"),
    )
    groups = _grown(_placed(saved(leaves, "leaves"), "id", "node"))
    subroots = groups.filter("place = 0").select(
        F.lit("").alias("tree"), F.col("tree").alias("group"), F.col("root").alias("node")
    )
    top = _grown(_placed(subroots, "group")).select(
        F.col("group").alias("tree"), F.col("witness").alias("above"), F.col("root").alias("top")
    )
    return groups.join(top, "tree").select(
        "row",
        F.col("root").alias("subroot"),
        F.concat("witness", "above").alias("witness"),
        F.col("top").alias("root"),
    )
