"""A Merkle manifest of a table, with a proof for every row.

Each row has a digest. The digests of a group, in order, are the leaves of a
binary tree; the roots of all groups are the leaves of one more tree, whose root
stands for the whole table. A digest is the SHA-256 of its children's digests,
written as lower-case hexadecimal text.

Leaves are proved in blocks of consecutive positions. A block derives the nodes
between its leaves itself. What it lacks is the same for all of its leaves: one
node for each level above the block. These are the only nodes it asks for; they
are fetched once, and the proof of each leaf is put together inside the block.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.scoring import global_positions
from ..session import checkpoint_root
from ..sources.tables import bounded_broadcast
from .tasks import share_package

PROOF = "array<struct<before:string,after:string>>"


def row_digest(*columns: Column) -> Column:
    """SHA-256 of values as text, each behind its length in bytes and a colon; '-' stands for null."""
    def field(column: Column) -> Column:
        text = column.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, columns)), 256)


def parents(digests: list[str]) -> list[str]:
    """The next level: one digest for every two nodes, and for a last one alone."""
    return [sha256("".join(digests[k:k + 2]).encode()).hexdigest() for k in range(0, len(digests), 2)]


def levels_above(digests: list[str], rise: int) -> list[list[str]]:
    """The digests and the ``rise`` levels that follow from them."""
    levels = [digests]
    for _ in range(rise):
        levels.append(parents(levels[-1]))
    return levels


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def _blocks_to_nodes(nodes: DataFrame, level: int, span: int) -> DataFrame:
    """Nodes up to ``span`` levels above ``level``, derived block by block. Of those above leaves, only the highest."""
    def derive(table: pa.Table) -> pa.Table:
        table = table.sort_by("index")
        tree, height = table["tree"][0].as_py(), table["height"][0].as_py()
        first, rise = table["index"][0].as_py(), min(span, height - level)
        levels = levels_above(table["digest"].to_pylist(), rise)
        found = [(level + k, (first >> k) + i, digest) for k in range(1 if level else rise, rise + 1)
                 for i, digest in enumerate(levels[k])]
        up, index, digest = zip(*found) if found else ((), (), ())
        return pa.table({"tree": pa.array([tree] * len(found), pa.string()), "height": pa.array([height] * len(found), pa.int32()),
                         "level": pa.array(up, pa.int32()), "index": pa.array(index, pa.int64()),
                         "digest": pa.array(digest, pa.string())})

    return (nodes.select("tree", "height", "index", "digest")
            .groupBy("tree", F.shiftright("index", span).alias("block"))
            .applyInArrow(derive, "tree string, height int, level int, index long, digest string"))


def _expand(leaves: pa.Table, fetched: pa.Table, span: int) -> pa.Table:
    """The leaves of one block with their proofs, from the nodes fetched for the block."""
    leaves = leaves.sort_by("index")
    count, height = leaves["leaves"][0].as_py(), leaves["height"][0].as_py()
    first = leaves["index"][0].as_py()
    known = dict(zip(zip(fetched["level"].to_pylist(), fetched["index"].to_pylist()), fetched["digest"].to_pylist()))
    for level, digests in enumerate(levels_above(leaves["digest"].to_pylist(), min(span, height))):
        known.update(((level, (first >> level) + k), digest) for k, digest in enumerate(digests))
    before, after = [], []
    for index in leaves["index"].to_pylist():
        for level in range(height):
            node = index >> level
            # The last node of a level may have no sibling.
            sibling = known[level, node ^ 1] if (node ^ 1) << level < count else ""
            before.append(sibling if node & 1 else "")
            after.append("" if node & 1 else sibling)
    steps = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], ["before", "after"])
    proofs = pa.ListArray.from_arrays(pa.array(range(0, (len(leaves) + 1) * height, height) if height
                                               else [0] * (len(leaves) + 1), pa.int32()), steps)
    root = pa.array([known[height, 0]] * len(leaves), pa.string())
    return leaves.select(["tree", "row", "digest"]).append_column("root", root).append_column("proof", proofs)


def prove(leaves: DataFrame, order: list[Column], span: int = 12) -> DataFrame:
    """tree, row, digest, root and proof of every leaf (tree, row, digest); row may be of any type.

    ``order`` sorts the leaves of a tree; leaves that tie are ordered by their digest.
    A proof lists, from the leaf up, the digest before and after each node on its
    way to the root of its tree; both are empty where a node is alone. A block has
    2 ** span leaves.
    """
    share_package(leaves.sparkSession)
    placed = global_positions(leaves, [F.col("tree"), *order, F.col("digest")])
    trees = (placed.groupBy("tree").agg(F.min("position").alias("start"), F.count(F.lit(1)).alias("leaves"))
             .withColumn("height", F.length(F.bin(F.col("leaves") - 1)) - (F.col("leaves") == 1).cast("int")).checkpoint())
    highest = trees.agg(F.max("height")).first()[0]
    leaves = (placed.join(bounded_broadcast(trees), "tree")
              .select("tree", "row", "digest", "leaves", "height", (F.col("position") - F.col("start")).alias("index")))

    nodes = top = _blocks_to_nodes(leaves, 0, span).checkpoint()
    for level in range(span, highest or 0, span):
        top = _blocks_to_nodes(top.where((F.col("level") == level) & (F.col("height") > level)), level,
                               span).checkpoint()
        nodes = nodes.unionByName(top)

    # The nodes a block lacks: the sibling of its own node on each level, and the root.
    blocks = (trees.where(F.col("height") >= span)
              .select("tree", "leaves", "height",
                      F.explode(F.sequence(F.lit(0), F.shiftright(F.col("leaves") - 1, span))).alias("block"))
              .select("tree", "block", "leaves", "height", F.explode(F.sequence(F.lit(span), "height")).alias("level")))
    own = F.expr(f"shiftright(block, level - {span})")
    wanted = (blocks.withColumn("index", F.when(F.col("level") < F.col("height"), own.bitwiseXOR(F.lit(1))).otherwise(own))
              .where("shiftleft(index, level) < leaves").select("tree", "block", "level", "index"))
    fetched = (wanted.join(nodes.select("tree", "level", "index", "digest"), ["tree", "level", "index"])
               .select(F.col("tree").alias("for_tree"), F.col("block").alias("for_block"), "level", "index", "digest"))
    row_type = leaves.schema["row"].dataType.simpleString()
    return (leaves.groupBy("tree", F.shiftright("index", span).alias("block"))
            .cogroup(fetched.groupBy("for_tree", "for_block"))
            .applyInArrow(lambda own, lacking: _expand(own, lacking, span),
                          f"tree string, row {row_type}, digest string, root string, proof {PROOF}"))


def manifest(rows: DataFrame, digest: Column, group_column: str = "lang", id_column: str = "doc_id",
             keep: dict[str, Column] | None = None, span: int = 12) -> DataFrame:
    """id, leaf, subroot, root and proof of each row, and the columns of ``keep``.

    Each group has a tree over its rows by ascending id (null first), and the
    groups' roots form one more tree, ordered by the groups' names as UTF-8 bytes
    (null first). Rows with equal ids are ordered by their digests, so the manifest
    doesn't depend on the order of the input; equal rows count as often as they
    occur. An empty table has an empty manifest.
    """
    checkpoint_root(rows.sparkSession)
    group = F.col(f"`{group_column}`").cast("string")
    names = ["id", *(keep or {})]
    row = F.struct(F.col(f"`{id_column}`").alias("id"), *[c.alias(n) for n, c in (keep or {}).items()])
    # The first letter keeps null apart from every name, and before it.
    tree = F.coalesce(F.concat(F.lit("="), group), F.lit(""))
    leaves = rows.select(tree.alias("tree"), row.alias("row"), digest.alias("digest")).checkpoint()
    proved = prove(leaves, [F.col("row.id").asc_nulls_first()], span).checkpoint()
    subroots = proved.groupBy("tree").agg(F.first("root").alias("digest"))
    subroots = subroots.select(F.lit("").alias("tree"), F.struct("tree").alias("row"), "digest")
    tops = (prove(subroots, [F.col("row.tree")], span)
            .select(F.col("row.tree").alias("tree"), F.col("root").alias("top"), F.col("proof").alias("above")).checkpoint())
    return (proved.join(bounded_broadcast(tops), "tree")
            .select(*[F.col("row").getField(n).alias(n) for n in names], F.col("digest").alias("leaf"),
                    F.col("root").alias("subroot"), F.col("top").alias("root"),
                    F.concat("proof", "above").alias("proof")))
