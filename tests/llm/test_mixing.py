"""The mix meets its targets, deals every block once and repeats itself exactly."""

from collections import Counter, defaultdict

import pytest

from labelgauge.llm import mixing


def test_excess_is_reshared_by_weight():
    assert mixing.target_words([100, 10, 100], [5, 2, 1], 210) == [pytest.approx(x) for x in (158.333333333, 20, 31.666666667)]
    assert mixing.target_words([0, 10], [5, 2], 15) == [0, 15]
    assert mixing.target_words([0, 0], [5, 2], 0) == [0, 0]
    assert mixing.target_words([], [], 0) == []


@pytest.mark.parametrize("tree_blocks", [1 << 29, 40])
def test_trees_deal_every_block_once(monkeypatch, tree_blocks):
    monkeypatch.setattr(mixing, "TREE_BLOCKS", tree_blocks)
    quotas, shards = [70, 0, 31, 9], 7
    dealt = [mixing.shard_blocks(quotas, shards, s) for s in range(shards)]
    for source, quota in enumerate(quotas):
        assert sorted(b for own in dealt for b in own[source]) == list(range(quota))
    sizes = [sum(map(len, own)) for own in dealt]
    assert max(sizes) - min(sizes) <= (2 if tree_blocks > sum(quotas) else 20)


def test_billions_of_blocks():
    quotas = [3 * 10**9 + 7, 10**9, 5]
    shards = sum(quotas) // mixing.BLOCKS_PER_SHARD
    for shard in (0, shards // 3, shards - 1):
        own = mixing.shard_blocks(quotas, shards, shard)
        assert abs(sum(map(len, own)) - mixing.BLOCKS_PER_SHARD) < 20
    assert [r.stop for r in mixing.shard_blocks(quotas, shards, shards - 1)] == quotas


def test_a_cut_document_keeps_its_line_breaks(spark):
    text = "\n".join(f"line {i}\tof  several" for i in range(50))
    docs = spark.createDataFrame([(0, text, "a"), (1, text, "b"), (2, text, "b")], "doc_id long, text string, source string")
    mixed = [r.text for r in mixing.mix_documents(docs).collect()]
    assert any(len(t) < len(text) for t in mixed)
    assert all(text.startswith(t) for t in mixed)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, "w " * (i % 40), "big" if i % 3 else f"s{i % 4}", i) for i in range(900)]
    rows += [(1000, None, None, 0), (1001, "some words without a source", None, 0), (1002, "", "none", 0)]
    rows += [(1003, "said twice", "s1", 0)] * 2
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size long")


def test_mix_meets_targets(docs, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_WORDS", 64)
    monkeypatch.setattr(mixing, "BLOCKS_PER_SHARD", 16)
    plan = mixing.plan_mix(docs).collect()
    assert sorted(plan, key=repr) == sorted(mixing.plan_mix(docs).collect(), key=repr)
    source = {r.doc_id: r.source for r in docs.collect()}
    taken, per_source, targets, sizes = Counter(), Counter(), {}, {}
    for r in plan:
        words = r["take"].words if r["take"] else 0
        assert not r["take"] or r["take"].shard is not None
        taken[r.doc_id, r.nth] += words
        per_source[source[r.doc_id]] += words
        targets[source[r.doc_id]] = r.target
        sizes[r.doc_id, r.nth] = r["size"]
    assert len(taken) == docs.count()
    assert all(taken[k] <= 2 * n for k, n in sizes.items())
    assert all(abs(per_source[s] - t) <= 0.5 for s, t in targets.items())
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))


def test_mixed_documents_hold_the_planned_words(docs):
    planned = defaultdict(list)
    for r in mixing.plan_mix(docs).filter("take IS NOT NULL").collect():
        planned[r.doc_id].append(r["take"].words)
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    found = defaultdict(list)
    for r in mixed.collect():
        found[r.doc_id].append(len(r.text.split()))
    assert {k: sorted(v) for k, v in found.items()} == {k: sorted(v) for k, v in planned.items()}
    assert mixing.mix_documents(docs.limit(0)).collect() == []
