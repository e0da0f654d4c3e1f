"""A Merkle manifest of a dataset: a digest for every row, and the proof that ties it to one root.

The rows of each group form a tree: ``FANOUT`` neighbours at a time are
hashed into their parent.  The groups' roots form one more tree.  Rows are
dealt into blocks, each a whole subtree.  Blocks then learn all that lies
above them by a butterfly exchange: in each round, sets of ``FANOUT``
neighbouring subtrees swap their roots, every block with one partner in each
of the others.  All blocks hash the common parent for themselves.  After the
last round each of them knows the root and its own proof, and nothing has to
be sent down the tree.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acctguard.llm.tables import stored

FANOUT = 16
#: Levels of the tree within a block of rows.
BLOCK_LEVELS = 3
PROOF = "array<struct<left: string, right: string>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 over the values' lengths in bytes and the values; null is ``-``."""
    parts = []
    for value in values:
        text = value.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def numbered(rows: DataFrame, tree: str, *order: str) -> DataFrame:
    """``rows`` with their ``place`` in their tree, counted from 0 in the given order, and the tree's number of ``leaves``.

    Rows are sorted into ranges, so that a tree may take any number of
    tasks; only the ranges' counts are added up.
    """
    spread = rows.withColumn("_tie", F.monotonically_increasing_id())
    ranged = stored(spread.repartitionByRange(tree, *order, "_tie").withColumn("_range", F.spark_partition_id()), "ranges")
    before = Window.partitionBy(tree).orderBy("_range")
    counts = ranged.groupBy(tree, "_range").agg(F.count(F.lit(1)).alias("_n")).select(
        tree, "_range", (F.sum("_n").over(before) - F.col("_n")).alias("_before"),
        F.sum("_n").over(Window.partitionBy(tree)).alias("leaves"),
    )
    own = F.row_number().over(Window.partitionBy(tree, "_range").orderBy(*order, "_tie"))
    return ranged.withColumn("_own", own).join(counts, [tree, "_range"]).withColumn(
        "place", F.col("_before") + F.col("_own") - 1
    ).drop("_tie", "_range", "_own", "_before")


def exchange_roots(blocks: DataFrame) -> DataFrame:
    """(tree, block, root, proof) from (tree, block, node, blocks), by a butterfly exchange.

    ``node`` is the root of the block's own subtree, ``blocks`` the number of
    blocks in its tree.  ``proof`` lists, upwards, what stands left and right
    of the block's ancestor in each set of siblings.
    """
    state = stored(blocks.withColumn("proof", F.array().cast(PROOF)), "subtrees")
    most = state.agg(F.max("blocks")).first()[0] or 0
    width = 1
    while width < most:
        # subtrees of ``width`` blocks, of which the last may have fewer, meet under a common parent
        child = F.floor(F.col("block") / width)
        parent = F.floor(F.col("block") / (width * FANOUT))
        state = state.withColumns({"child": child, "parent": parent, "lane": F.col("block") % width})
        held = F.least(F.lit(width), F.col("blocks") - F.col("child") * width)
        lanes = F.least(F.lit(width), F.col("blocks") - F.col("parent") * width * FANOUT)
        # a smaller subtree has too few blocks for one partner each: they then serve several
        sent = state.where(F.col("blocks") > width).select(
            "tree", "parent", "child", "node", F.explode(F.sequence(F.col("lane"), lanes - 1, held)).alias("lane")
        )
        run = F.array_sort(F.collect_list(F.struct("child", "node")))
        met = state.join(sent.groupBy("tree", "parent", "lane").agg(run.alias("run")), ["tree", "parent", "lane"], "left")
        left, right = (
            F.array_join(F.transform(F.filter("run", side), lambda x: x["node"]), "")
            for side in (lambda x: x["child"] < F.col("child"), lambda x: x["child"] > F.col("child"))
        )
        met = met.withColumns({"left": left, "right": right})
        alone = F.col("run").isNull()
        state = stored(
            met.select(
                "tree", "block", "blocks",
                F.when(alone, F.col("node")).otherwise(F.sha2(F.concat("left", "node", "right"), 256)).alias("node"),
                F.when(alone, F.col("proof")).otherwise(F.concat("proof", F.array(F.struct("left", "right")))).alias("proof"),
            ),
            "subtrees",
        )
        width *= FANOUT
    return state.select("tree", "block", F.col("node").alias("root"), "proof")


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _levels(nodes: list[str], leaves: int, most: int) -> list[list[str]]:
    """A block's nodes level by level, from its rows up to its own root; ``leaves`` counts the whole tree's."""
    levels = [nodes]
    while len(levels) <= most and leaves > 1:
        nodes, leaves = levels[-1], -(-leaves // FANOUT)
        levels.append([_hash("".join(nodes[i : i + FANOUT])) for i in range(0, len(nodes), FANOUT)])
    return levels


def _prove(levels: list[list[str]], above: list[tuple[str, str]], claims: list[str]) -> tuple[list[str], list[str]]:
    """For each row the digest of all its proof's nodes, and the root that its claimed digest leads to."""
    sides = [
        [("".join(nodes[i - i % FANOUT : i]), "".join(nodes[i + 1 : i - i % FANOUT + FANOUT])) for i in range(len(nodes))]
        for nodes in levels[:-1]
    ]
    tails = ["".join(left + right for left, right in above)]
    for level in reversed(sides[1:]):
        tails = [left + right + tails[i // FANOUT] for i, (left, right) in enumerate(level)]
    proofs, roots = [], []
    for i, node in enumerate(claims):
        own = "".join(sides[0][i]) if sides else ""
        proofs.append(_hash(own + tails[i // FANOUT if sides else 0]))
        for level in sides:
            left, right = level[i]
            node, i = _hash(left + node + right), i // FANOUT
        for left, right in above:
            node = _hash(left + node + right)
        roots.append(node)
    return proofs, roots


def build_manifest(rows: DataFrame, digest: Column, claim: Column, group: str = "source", key: str = "doc_id", levels: int = BLOCK_LEVELS) -> DataFrame:
    """One row for each of ``rows``: its key, leaf, subroot, root, proof_sha256, folded_root and verified.

    ``digest`` is a row's leaf, ``claim`` the digest of what is to be checked
    against the manifest, such as another copy of the row.  folded_root is
    the root that ``claim`` leads to along the row's proof, and ``verified``
    tells whether it is the true one.

    Leaves stand in the order of their keys in the tree of their group, null
    keys first; rows that share a key stand in the order of their leaves.
    Null is a group of its own and comes before all others.  An empty table
    gives no rows.
    """
    size = FANOUT**levels
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = numbered(rows.select(tree.alias("tree"), F.col(key).alias("key"), digest.alias("leaf"), claim.alias("claim")), "tree", "key", "leaf")
    leaves = stored(leaves.withColumn("block", F.floor(F.col("place") / size)), "leaves")

    def subtree(table: pa.Table) -> pa.Table:
        table, total = table.sort_by("place"), table["leaves"][0].as_py()
        root = _levels(table["leaf"].to_pylist(), total, levels)[-1][0]
        return pa.table({"tree": table["tree"][:1], "block": table["block"][:1], "node": [root], "blocks": [-(-total // size)]})

    blocks = exchange_roots(leaves.groupBy("tree", "block").applyInArrow(subtree, "tree string, block long, node string, blocks long"))
    groups = blocks.where("block = 0").select(F.lit(0).alias("all"), F.col("tree").alias("group"), F.col("root").alias("subroot"))
    groups = stored(numbered(groups, "all", "group"), "groups")
    top = exchange_roots(groups.select(F.lit("").alias("tree"), F.col("place").alias("block"), F.col("subroot").alias("node"), F.col("leaves").alias("blocks")))
    top = top.select(F.col("block").alias("place"), "root", F.col("proof").alias("upper")).join(groups, "place")
    known = blocks.drop("root").join(top.withColumnRenamed("group", "tree"), "tree").select(
        "tree", "block", "subroot", "root", F.concat("proof", "upper").alias("above")
    )

    def prove(rows: pa.Table, known: pa.Table) -> pa.Table:
        rows, known = rows.sort_by("place"), known.to_pylist()[0]
        nodes = _levels(rows["leaf"].to_pylist(), rows["leaves"][0].as_py(), levels)
        proofs, roots = _prove(nodes, [(x["left"], x["right"]) for x in known["above"]], rows["claim"].to_pylist())
        return pa.table({
            key: rows["key"], "leaf": rows["leaf"], "subroot": [known["subroot"]] * len(roots), "root": [known["root"]] * len(roots),
            "proof_sha256": proofs, "folded_root": roots, "verified": [x == known["root"] for x in roots],
        })

    kind = rows.schema[key].dataType.simpleString()
    fields = f"{key} {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    return leaves.groupBy("tree", "block").cogroup(known.groupBy("tree", "block")).applyInArrow(prove, fields)
