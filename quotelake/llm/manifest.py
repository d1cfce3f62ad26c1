"""A Merkle manifest of a dataset: one digest that vouches for every row, and a check of single rows against it.

Rows are leaves. Each group of rows, such as a source, has a tree of its own, and the trees' roots are the leaves
of the tree above them. Every parent hashes up to three children. It keeps a copy of its hash state before each
child, so that checking a changed child resumes there and reads only that child and those to its right.

A task builds blocks of 729 neighbouring nodes, so no tree has to fit into one task.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quotelake.session import checkpoint_root

CHILDREN = 3
LEVELS = 6
BLOCK = CHILDREN**LEVELS

_NODE = "tree string, place bigint, size bigint, digest string"
_PATH = "tree string, place bigint, lefts array<string>, rights array<string>, subroot string, root string"
_PATH_TYPE = pa.schema([("tree", pa.string()), ("place", pa.int64()), ("lefts", pa.list_(pa.string())),
                        ("rights", pa.list_(pa.string())), ("subroot", pa.string()), ("root", pa.string())])


def row_digest(*fields: Column) -> Column:
    """SHA-256 of a row: each field as its length in bytes, a colon and its text, or ``-`` where it is null."""
    text = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in text]).cast("binary"), 256)


class Parent:
    """A node that keeps, for each child, its hash state before that child and the children to the right."""

    def __init__(self, children: list[str]):
        state = hashlib.sha256()
        self.children, self.states = children, []
        for child in children:
            self.states.append(state.copy())
            state.update(child.encode())
        self.digest = state.hexdigest()
        self.lefts = ["".join(children[:k]) for k in range(len(children))]
        self.rights = ["".join(children[k + 1:]) for k in range(len(children))]

    def replace(self, slot: int, child: str) -> str:
        """The digest that this node would have with another child in ``slot``."""
        state = self.states[slot].copy()
        state.update((child + self.rights[slot]).encode())
        return state.hexdigest()


def build_block(digests: list[str], size: int) -> tuple[list[list[Parent]], str]:
    """The parents of a block by level, lowest first, and its top digest. ``size`` counts the whole tree's nodes."""
    levels = []
    while len(levels) < LEVELS and size > 1:
        levels.append([Parent(digests[k:k + CHILDREN]) for k in range(0, len(digests), CHILDREN)])
        digests, size = [p.digest for p in levels[-1]], -(-size // CHILDREN)
    return levels, digests[0]


def number_nodes(nodes: DataFrame, *order: str) -> DataFrame:
    """Add each row's place in its ``tree`` in the given order, from 0, and the tree's ``size``.

    Rows are sorted by ranges over all tasks, so a tree may span any number of them.
    """
    checkpoint_root(nodes.sparkSession)
    part = F.shiftright("_at", 33).alias("_part")
    rows = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).withColumn(
        "_at", F.monotonically_increasing_id()).checkpoint()
    runs = rows.groupBy("tree", part).agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("_rows").over(tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = runs.select("tree", "_part", (before - F.col("_first")).alias("_shift"), F.sum("_rows").over(tree).alias("size"))
    return rows.withColumn("_part", part).join(starts, ["tree", "_part"]).withColumn(
        "place", F.col("_at") + F.col("_shift")).drop("_at", "_part", "_shift")


def _by_block(nodes: DataFrame):
    return nodes.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block"))


def build_trees(nodes: DataFrame) -> list[DataFrame]:
    """From (tree, place, size, digest) up to one node for each tree: the nodes given, then each block's top, and so on."""
    def top(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        block, size = block.sort_by("place"), block["size"][0].as_py()
        return pa.table({"tree": [key[0].as_py()], "place": [key[1].as_py()], "size": [-(-size // BLOCK)],
                         "digest": [build_block(block["digest"].to_pylist(), size)[1]]})

    stages = [nodes.select("tree", "place", "size", "digest")]
    largest = nodes.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        stages.append(_by_block(stages[-1]).applyInArrow(top, _NODE).checkpoint())
        largest = -(-largest // BLOCK)
    return stages


def _with_siblings(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """For each node its siblings on every level up to the root, from those of the block that it is in."""
    def siblings(key: tuple[pa.Scalar, ...], block: pa.Table, path: pa.Table) -> pa.Table:
        block, size, top = block.sort_by("place"), block["size"][0].as_py(), path.to_pylist()[0]
        levels, rows = build_block(block["digest"].to_pylist(), size)[0], []
        for at, place in enumerate(block["place"].to_pylist()):
            steps = [(level[at // CHILDREN**(k + 1)], at // CHILDREN**k % CHILDREN) for k, level in enumerate(levels)]
            rows.append(top | {"place": place, "lefts": [p.lefts[slot] for p, slot in steps] + top["lefts"],
                               "rights": [p.rights[slot] for p, slot in steps] + top["rights"]})
        return pa.Table.from_pylist(rows, _PATH_TYPE)

    return _by_block(nodes).cogroup(above.groupBy("tree", "place")).applyInArrow(siblings, _PATH)


def _siblings(stages: list[DataFrame], above: DataFrame) -> DataFrame:
    for nodes in reversed(stages):
        above = _with_siblings(nodes, above)
    return above


def check_rows(rows: DataFrame, group: str, row_id: str, digest: str = "digest", found: str = "found") -> DataFrame:
    """Build the manifest of ``rows`` and check a digest found later for each row against it.

    ``digest`` is a row's digest when the manifest was made, ``found`` the one to check. Rows of a group stand in
    the order of ``row_id``, those without one first and repeated ones by digest; groups stand in the order of
    their names' bytes, null first. Returns for each row (row_id, digest, subroot, root, proof, folded):
    the roots of its group and of everything, the digest of its siblings on all levels, from the lowest and from
    the left, and the root that follows from ``found`` and these siblings. It equals ``root`` if nothing changed.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = number_nodes(rows.select(name.alias("tree"), F.col(row_id).alias("row_id"), F.col(digest).alias("digest"),
                                      F.col(found).alias("found")), "row_id", "digest", "found")
    stages = build_trees(leaves)
    groups = number_nodes(stages[-1].select(F.lit("").alias("tree"), F.col("tree").alias("own"), "digest"), "own")
    upper = build_trees(groups)
    none = F.array().cast("array<string>")
    top = upper[-1].select("tree", "place", none.alias("lefts"), none.alias("rights"), F.lit(None).cast("string").alias(
        "subroot"), F.col("digest").alias("root"))
    roots = _siblings(upper[:-1], top).drop("tree", "subroot").join(groups.select(
        F.col("own").alias("tree"), "place", F.col("digest").alias("subroot")), "place").select(
        "tree", F.lit(0).cast("long").alias("place"), "lefts", "rights", "subroot", "root")
    above = _siblings(stages[1:-1], roots)

    def fold(key: tuple[pa.Scalar, ...], block: pa.Table, path: pa.Table) -> pa.Table:
        block, size, top = block.sort_by("place"), block["size"][0].as_py(), path.to_pylist()[0]
        levels = build_block(block["digest"].to_pylist(), size)[0]
        higher = [(hashlib.sha256(a.encode()), b) for a, b in zip(top["lefts"], top["rights"])]
        rest = "".join(a + b for a, b in zip(top["lefts"], top["rights"])).encode()
        proofs, folded = [], []
        for at, value in enumerate(block["found"].to_pylist()):
            proof = hashlib.sha256()
            for level in levels:
                at, slot = divmod(at, CHILDREN)
                proof.update((level[at].lefts[slot] + level[at].rights[slot]).encode())
                value = level[at].replace(slot, value)
            for before, right in higher:
                state = before.copy()
                state.update((value + right).encode())
                value = state.hexdigest()
            proof.update(rest)
            proofs.append(proof.hexdigest())
            folded.append(value)
        same = lambda name: pa.array([top[name]] * len(block), pa.string())
        return pa.table({"row_id": block["row_id"], "digest": block["digest"], "subroot": same("subroot"),
                         "root": same("root"), "proof": proofs, "folded": folded})

    kind = leaves.schema["row_id"].dataType.simpleString()
    return _by_block(leaves).cogroup(above.groupBy("tree", "place")).applyInArrow(
        fold, f"row_id {kind}, digest string, subroot string, root string, proof string, folded string").withColumnRenamed(
        "row_id", row_id)
