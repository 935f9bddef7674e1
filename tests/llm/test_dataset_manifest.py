"""The manifest equals one built node by node, and every witness proves its row and no changed one."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from barsmith.llm.dataset_manifest import OpenTree, attach_witnesses, document_leaves, folded_root

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, root string"


def h(text):
    return sha256(text.encode()).hexdigest()


def brute_tree(leaves):
    """The last node, and each leaf's siblings on the way there."""
    level, above, beside = list(leaves), list(range(len(leaves))), [""] * len(leaves)
    while len(level) > 1:
        for leaf, node in enumerate(above):
            run = range(node // 3 * 3, min(node // 3 * 3 + 3, len(level)))
            beside[leaf] += "".join(level[i] for i in run if i != node)
        above = [node // 3 for node in above]
        level = [h("".join(level[i : i + 3])) for i in range(0, len(level), 3)]
    return level[0], beside


def brute(rows):
    def part(value):
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    groups = {}
    for row in rows:
        leaf = h("".join(part(v) for v in row[:5]))
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, leaf))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: brute_tree([leaf for *_, leaf in sorted(groups[s])]) for s in order}
    root, tops = brute_tree([trees[s][0] for s in order])
    return sorted(
        (i if known else None, leaf, trees[s][0], root, beside + top)
        for s, top in zip(order, tops)
        for (known, i, leaf), beside in zip(sorted(groups[s]), trees[s][1])
    )


def manifest(spark, rows, changed="text"):
    docs = spark.createDataFrame(rows, SCHEMA)
    leaves = docs.select("*", document_leaves().alias("leaf"), document_leaves(F.expr(changed)).alias("now"))
    found = attach_witnesses(leaves.drop("root")).withColumn("folded", folded_root(F.col("now"), F.col("siblings"), F.col("path")))
    return found.collect()


@pytest.mark.parametrize("n", [1, 2, 3, 4, 9, 10, 28, 100])
def test_appended_tree_equals_whole_tree(n):
    leaves, tree, height = [h(str(i)) for i in range(n)], OpenTree(), 0
    for leaf in leaves:
        tree.append(leaf)
    while 3**height < n:
        height += 1
    root, beside = brute_tree(leaves)
    assert tree.close(height) == root and ["".join(s) for s in tree.siblings] == beside


def test_manifest_equals_brute_force_over_several_blocks(spark):
    rows = [(i, "hot" if i < 45_000 else f"s{i % 5}", None, i, f"t{i}\n", "") for i in range(45_060)]
    got = manifest(spark, rows, "if(doc_id % 1000 = 7, '', text)")
    assert sorted((r.doc_id, r.leaf, r.subroot, r.root, r.siblings) for r in got) == brute(rows)
    assert all((r.folded == r.root) == (r.doc_id % 1000 != 7) for r in got)


def test_odd_rows(spark):
    rows = [
        (5, None, "x", 1, "a", "clash"), (5, None, "x", 1, "a", "clash"), (4, "é", None, None, None, None), (3, "z", "en", 0, "", ""),
        (3, "z", "en", 1, "é\n", ""), (9, "", "en", 70_000, "long " * 70_000, ""), (1, "\U0001f600", "", 0, "x", ""), (2, "￮", "", 0, "x", ""),
    ]
    got = manifest(spark, rows)
    assert sorted((r.doc_id, r.leaf, r.subroot, r.root, r.siblings) for r in got) == brute(rows)
    assert all(r.folded == r.root for r in got)


def test_few_rows(spark):
    for rows in [[(1, "a", "", 0, "x", "")], [(1, "a", "", 0, "x", ""), (2, None, "", 0, "x", "")], [(1, "a", "", 0, "x", ""), (2, "a", "", 0, "y", "")]]:
        got = manifest(spark, rows)
        assert sorted((r.doc_id, r.leaf, r.subroot, r.root, r.siblings) for r in got) == brute(rows)
        assert all(r.folded == r.root for r in got)
    assert manifest(spark, []) == []
