"""The manifest against a tree built in one piece, on made-up rows."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from acctguard.llm.manifest import build_manifest, row_digest

FIELDS = "doc_id long, source string, text string, leaf string, root string"


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _leaf(*values) -> str:
    return _hash("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and each leaf's siblings left and right, level by level."""
    sides: list[list[tuple[str, str]]] = [[] for _ in leaves]
    under, nodes = [[i] for i in range(len(leaves))], leaves
    while len(nodes) > 1:
        for i, mine in enumerate(under):
            run = i - i % 16
            for leaf in mine:
                sides[leaf].append(("".join(nodes[run:i]), "".join(nodes[i + 1 : run + 16])))
        nodes = [_hash("".join(nodes[i : i + 16])) for i in range(0, len(nodes), 16)]
        under = [sum(under[i : i + 16], []) for i in range(0, len(under), 16)]
    return nodes[0], sides


@pytest.mark.parametrize("levels", [0, 1, 3])
def test_proofs_match_a_tree_built_in_one_piece(spark, levels):
    rng = random.Random(8)
    sources = [None, "", "é", "z", "Z", *[f"s{i}" for i in range(14)]]
    sizes = [1, 2, 16, 17, 290, *[rng.randrange(1, 20) for _ in range(14)]]
    rows = [(s, n) for s, size in zip(sources, sizes) for n in range(size)]
    rng.shuffle(rows)
    rows = [(i, s, rng.choice([None, "", "Aé", f"Text {i}"])) for i, (s, _) in enumerate(rows)]
    rows += [(3, "z", "repeated"), (3, "z", "repeated"), (None, "z", "no id"), (None, "z", None)]
    digests = {}
    groups = []
    for source in sorted(set(sources), key=lambda s: (s is not None, (s or "").encode())):
        mine = sorted((r for r in rows if r[1] == source), key=lambda r: (r[0] is not None, r[0] or 0, _leaf(*r)))
        groups.append((mine, *_tree([_leaf(*r) for r in mine])))
    root, upper = _tree([subroot for _, subroot, _ in groups])
    expected = []
    for (mine, subroot, sides), above in zip(groups, upper):
        for row, own in zip(mine, sides):
            node = _leaf(row[0], row[1], row[2] and row[2].replace("T", "t"))
            for left, right in own + above:
                node = _hash(left + node + right)
            proof = _hash("".join(left + right for left, right in own + above))
            expected.append((row[0], _leaf(*row), subroot, root, proof, node, node == root))
    table = spark.createDataFrame([(*r, "clash", "clash") for r in rows], FIELDS).repartition(6)
    leaf, claim = (row_digest(F.col("doc_id"), F.col("source"), text) for text in (F.col("text"), F.translate("text", "T", "t")))
    found = build_manifest(table, leaf, claim, levels=levels).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))


def test_one_row_is_its_own_root_and_no_rows_give_none(spark):
    leaf = row_digest(F.col("doc_id"))
    (one,) = build_manifest(spark.createDataFrame([(5, None, None, "", "")], FIELDS), leaf, leaf).collect()
    assert one.leaf == one.subroot == one.root == one.folded_root == _leaf(5) and one.proof_sha256 == _hash("") and one.verified
    assert build_manifest(spark.createDataFrame([], FIELDS), leaf, leaf).count() == 0
