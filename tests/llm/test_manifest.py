"""The manifest's roots and witnesses against trees built level by level in plain Python."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from labelgauge.llm import manifest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves):
    """The root, and for each leaf its siblings on the way there."""
    nodes, beside = [(leaf, [i]) for i, leaf in enumerate(leaves)], [[] for _ in leaves]
    while len(nodes) > 1:
        above = []
        for at in range(0, len(nodes), 8):
            run = nodes[at : at + 8]
            for k, (_, below) in enumerate(run):
                for i in below:
                    beside[i] += [node for j, (node, _) in enumerate(run) if j != k]
            above.append((digest(*(node for node, _ in run)), [i for _, below in run for i in below]))
        nodes = above
    return nodes[0][0], beside


def written(values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def expected(rows):
    """(group, id, leaf, subroot, siblings, root) of rows (group, id, text), sorted."""
    groups = defaultdict(list)
    for group, row_id, text in rows:
        groups[group].append((row_id is not None, row_id or 0, written((row_id, text))))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree([leaf for *_, leaf in sorted(groups[g])]) for g in names}
    root, above = tree([trees[g][0] for g in names])
    return sorted(
        (repr(g), leaf, trees[g][0], "".join(beside + above[k]), root)
        for k, g in enumerate(names)
        for (*_, leaf), beside in zip(sorted(groups[g]), trees[g][1])
    )


def found(frame):
    out = manifest.with_witnesses(
        frame.withColumn("leaf", manifest.leaf_digest(F.col("id"), F.col("text"))), "group", "id", "leaf"
    )
    rows = out.withColumn("folded", manifest.folded(F.col("row.leaf"), F.col("witness"))).collect()
    assert all(r.folded == r.root for r in rows)
    return sorted(
        (repr(r.row.group), r.row.leaf, r.subroot, "".join(s.left + s.right for s in r.witness), r.root) for r in rows
    )


@pytest.mark.parametrize("sizes", [(1,), (8, 1), (9, 64, 65, 7), (70, 1, 2, 513, 3, 1, 1, 1, 1)])
def test_small_blocks_give_the_whole_tree(spark, monkeypatch, sizes):
    monkeypatch.setattr(manifest, "LEVELS", 1)
    monkeypatch.setattr(manifest, "BLOCK", 8)
    groups = [None, "", "é", "z", "Z", "日本", "a b", "b", "c"]
    rows = [(groups[g], i * 7 - 3, f"text {i}") for g, n in enumerate(sizes) for i in range(n)]
    frame = spark.createDataFrame(rows, "group string, id long, text string")
    assert found(frame.repartition(5)) == expected(rows)


def test_several_blocks_of_full_size(spark):
    rows = [("en", i, f"t{i}") for i in range(2 * manifest.BLOCK + 9)] + [("de", 5, "x")]
    frame = spark.createDataFrame(rows, "group string, id long, text string")
    assert found(frame) == expected(rows)


def test_odd_rows_and_no_rows(spark):
    rows = [(None, None, None), (None, None, ""), ("en", 1, "a"), ("en", 1, "a"), ("en", 1, "b"), ("en", None, "c")]
    frame = spark.createDataFrame([(*r, 1, 2) for r in rows], "group string, id long, text string, tree int, root int")
    assert found(frame) == expected(rows)
    assert found(frame.limit(0)) == []


def test_an_altered_row_leads_elsewhere(spark):
    rows = [("en", i, "Text") for i in range(20)]
    frame = spark.createDataFrame(rows, "group string, id long, text string")
    leaf = manifest.leaf_digest(F.col("id"), F.col("text"))
    out = manifest.with_witnesses(frame.withColumn("leaf", leaf), "group", "id", "leaf")
    changed = manifest.leaf_digest(F.col("row.id"), F.lower("row.text"))
    assert out.filter(manifest.folded(changed, F.col("witness")) == F.col("root")).count() == 0
