"""A Merkle manifest of a dataset, and a proof for each of its rows.

Every group of rows (a language, say) has a hash tree over its rows in order, and
one more tree joins the groups' roots. A tree is cut into aligned subtrees of
``2 ** HEIGHT`` leaves. One builder hashes a subtree and appends each node to its
log on completion, so the log is in postorder, and the sizes of the subtrees to
the left give any node's place in it. The subtrees' roots are the leaves of the
next builders. Proofs read their siblings from those places.

A node is the SHA-256 of its children's digests as hex text. A last node without
a sibling is hashed alone.

Odd input: null and empty values have different leaves. Rows without a group form
a group, the first one. Rows that repeat an id are ordered by their leaf, so
tables with the same rows have the same root. An empty table gives an empty
result. Columns other than those asked for are ignored.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.session import run_folder
from cohortlab.sources.tables import read_table

#: Levels of the subtree that one builder hashes.
HEIGHT = 12
#: A proof step is the sibling's digest behind the side it stands on, or ALONE.
LEFT, RIGHT, ALONE = "<", ">", "-"


def row_digest(*values: Column | str) -> Column:
    """SHA-256 of the values in turn, each as ``-`` if null, else its UTF-8 length
    in bytes, a colon and the value."""
    def field(value: Column | str) -> Column:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text),
                          F.lit("-"))
    return F.sha2(F.concat(*map(field, values)).cast("binary"), 256)


def parent(digests: str) -> str:
    return sha256(digests.encode("ascii")).hexdigest()


def postorder_place(level: int, index: int, leaves: int) -> int:
    """Where the log of a subtree with so many leaves holds a node of ``level`` (0:
    the leaves): behind all nodes that the leaves before it complete, and its own."""
    start = index << level
    inside = min(1 << level, leaves - start)
    return 2 * start - start.bit_count() + sum(-(-inside >> up) for up in range(level + 1)) - 1


def append_log(leaves: list[str], height: int) -> list[str]:
    """All nodes of a subtree in the order in which they are complete."""
    log: list[str] = []
    waiting: list[tuple[int, str]] = []  # left siblings, highest first

    def complete(level: int, node: str) -> None:
        log.append(node)
        while waiting and waiting[-1][0] == level:
            level, node = level + 1, parent(waiting.pop()[1] + node)
            log.append(node)
        waiting.append((level, node))

    for leaf in leaves:
        complete(0, leaf)
    while waiting[-1][0] < height:
        level, node = waiting.pop()
        complete(level + 1, parent(node))
    return log


def root_from(leaf: str, place: int, proof: str, known: dict[tuple, str]) -> str:
    """The root that the leaf at ``place`` leads to. ``known`` keeps what nodes from
    the sixth level on led to, which leaves of one subtree share."""
    node, passed = leaf, []
    for level, step in enumerate(filter(None, proof.split(","))):
        if level > 5:
            at = place >> level, level, node
            if at in known:
                node = known[at]
                break
            passed.append(at)
        node = parent(step[1:] + node if step[0] == LEFT else node + step[1:])
    known.update(dict.fromkeys(passed, node))
    return node


@dataclass(frozen=True)
class Builder:
    """What tasks do with one subtree, number ``block`` of a tree of ``size`` leaves."""

    height: int

    def levels(self, size: int) -> int:
        return min(self.height, (size - 1).bit_length())

    def build(self, nodes: pd.DataFrame) -> pd.DataFrame:
        """The log of the subtree and its root."""
        log = append_log(nodes.sort_values("place")["leaf"].tolist(),
                         self.levels(int(nodes["size"].iat[0])))
        return nodes[["tree", "size", "block"]].head(1).assign(
            node=log[-1], log=[bytes.fromhex("".join(log))])

    def proofs(self, subtree) -> list[str]:
        """The steps from each of its leaves to the end."""
        leaves = min(1 << self.height, subtree.size - (subtree.block << self.height))
        levels = []
        for level in range(self.levels(subtree.size)):
            places = [32 * postorder_place(level, i, leaves) for i in range(-(-leaves >> level))]
            nodes = [subtree.log[at:at + 32].hex() for at in places]
            levels.append([(LEFT if i & 1 else RIGHT) + nodes[i ^ 1] if i ^ 1 < len(nodes)
                           else ALONE for i in range(len(nodes))])
        return [",".join([*(steps[leaf >> level] for level, steps in enumerate(levels)),
                          *filter(None, [subtree.above])]) for leaf in range(leaves)]

    def steps_below(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for s in batch.itertuples():
                above, first = self.proofs(s), s.block << self.height
                yield pd.DataFrame({"tree": s.tree, "block": range(first, first + len(above)),
                                    "above": above, "subroot": s.subroot, "root": s.root})

    def prove(self, leaves: pd.DataFrame, subtree: pd.DataFrame) -> pd.DataFrame:
        s, leaves, known = next(subtree.itertuples()), leaves.sort_values("place"), {}
        proofs = self.proofs(s)
        return leaves[["id", "leaf"]].assign(
            subroot=s.subroot, root=s.root, proof=proofs,
            found=[root_from(leaf, place, proof, known)
                   for place, (leaf, proof) in enumerate(zip(leaves["claimed"], proofs))])


class Forest:
    """Trees over ``rows`` (tree, id, leaf, claimed), one for each value of ``tree``,
    which isn't null. The logs are stored in ``folder``."""

    def __init__(self, rows: DataFrame, folder: str, height: int):
        self.spark, self.folder = rows.sparkSession, folder
        self.id_type = rows.schema["id"].dataType
        self.builder, self.width = Builder(height), 1 << height
        self.leaves = self.numbered(rows)
        builder, width = self.builder, self.width
        nodes, self.logs = self.leaves.select("tree", "size", "block", "place", "leaf"), []
        while True:
            self.logs.append(self.stored(nodes.groupBy("tree", "block").applyInPandas(
                lambda group: builder.build(group),
                "tree string, size long, block long, node string, log binary"), f"logs-{len(self.logs)}"))
            if self.logs[-1].where(F.col("size") > width).isEmpty():
                break
            nodes = self.logs[-1].selectExpr(
                "tree", f"(size + {width - 1}) DIV {width} AS size", f"block DIV {width} AS block",
                f"block % {width} AS place", "node AS leaf")

    def stored(self, rows: DataFrame, name: str) -> DataFrame:
        path = os.path.join(self.folder, name)
        rows.write.parquet(path)
        return self.spark.read.parquet(path)

    def numbered(self, rows: DataFrame) -> DataFrame:
        """The rows with the size of their tree, their builder (block) and their
        place there. All trees are sorted as one table, so a large one is spread
        over tasks like the rest; ``copy`` spreads copies of one row."""
        keys = ["tree", "id", "leaf", "copy"]
        ordered = self.stored(
            rows.withColumn("copy", F.monotonically_increasing_id()).repartitionByRange(*keys)
            .sortWithinPartitions(*keys).drop("copy")
            .withColumn("at", F.monotonically_increasing_id()), "ordered")
        ordered = ordered.withColumn("task", F.shiftright("at", 33))
        tree = Window.partitionBy("tree")
        before = tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
        runs = ordered.groupBy("tree", "task").agg(
            F.min("at").alias("first"), F.count("at").alias("n")).select(
            "tree", "task", F.sum("n").over(tree).alias("size"),
            (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"))
        # Ids travel as text, since pandas has no whole numbers beside nulls.
        return ordered.join(runs, ["tree", "task"]).withColumn("at", F.expr("at + shift")).selectExpr(
            "tree", "CAST(id AS string) AS id", "leaf", "claimed", "size",
            f"at DIV {self.width} AS block", f"at % {self.width} AS place")

    def roots(self) -> DataFrame:
        return self.logs[-1].select("tree", F.col("node").alias("subroot"))

    def proofs(self, tops: DataFrame) -> DataFrame:
        """(id, leaf, subroot, root, proof, found): each row's proof and the root
        that its claimed leaf leads to. ``tops``: (tree, above, subroot, root), with
        the steps that follow each tree's root."""
        tops = tops.withColumn("block", F.lit(0).cast("long"))
        for n, logs in reversed(list(enumerate(self.logs))[1:]):
            tops = self.stored(logs.join(tops, ["tree", "block"]).mapInPandas(
                self.builder.steps_below,
                "tree string, block long, above string, subroot string, root string"),
                f"steps-{n}")
        subtrees = self.logs[0].join(tops, ["tree", "block"])
        key, builder = ["tree", "block"], self.builder
        return self.leaves.groupBy(key).cogroup(subtrees.groupBy(key)).applyInPandas(
            lambda group, log: builder.prove(group, log), "id string, leaf string, subroot string, "
            "root string, proof string, found string").withColumn("id", F.col("id").cast(self.id_type))


def merkle_proofs(rows: DataFrame, leaf: Column, claimed: Column | None = None,
                  id_col: str = "doc_id", group_col: str = "lang",
                  height: int = HEIGHT) -> DataFrame:
    """One row per row of ``rows``: id, leaf, subroot (of its group), root (of the
    dataset), proof (steps from leaf to root, comma-separated) and found: the root
    that the ``claimed`` digest, by default the leaf, leads to by this proof."""
    folder = run_folder(rows.sparkSession, "manifest")
    # Prefixed, so that rows without a group have a tree too and it comes first.
    group = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    path = os.path.join(folder, "hashed")
    rows.select(group.alias("tree"), F.col(id_col).alias("id"), leaf.alias("leaf"),
                (leaf if claimed is None else claimed).alias("claimed")).write.parquet(path)
    trees = Forest(rows.sparkSession.read.parquet(path), os.path.join(folder, "rows"), height)
    groups = Forest(trees.roots().selectExpr("'' AS tree", "tree AS id", "subroot AS leaf",
                                             "subroot AS claimed"), os.path.join(folder, "groups"), height)
    tops = groups.proofs(groups.roots().selectExpr("tree", "'' AS above", "subroot",
                                                   "subroot AS root"))
    return trees.proofs(tops.selectExpr("id AS tree", "proof AS above", "leaf AS subroot", "root")
                        ).withColumnRenamed("id", id_col)


def document_manifest(spark: SparkSession, base_dir: str, height: int = HEIGHT) -> DataFrame:
    """The digest of every document, the roots above it, its proof, and whether the
    manifest confirms the row as it is found again. A seventh of the rows, by a hash
    of the id, come back with another n_chars, which their proofs must refuse."""
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    docs = read_table(spark, base_dir, "documents", columns)
    leaf = row_digest(*columns)
    altered = row_digest("doc_id", "source", "lang", F.try_add("n_chars", F.lit(1)), "text")
    is_altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    proofs = merkle_proofs(docs, leaf, F.when(is_altered, altered).otherwise(leaf),
                           height=height)
    return proofs.select(
        "doc_id", "leaf", "subroot", "root",
        F.sha2(F.translate("proof", f"{LEFT}{RIGHT}{ALONE},", "").cast("binary"), 256)
        .alias("proof_sha256"),
        F.col("found").alias("folded_root"), (F.col("found") == F.col("root")).alias("verified"))
