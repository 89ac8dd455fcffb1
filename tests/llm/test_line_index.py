"""Shared lines against plain Python, and an index that additions and deletions leave right."""

import random
import string
from collections import defaultdict

import pytest

from labelgauge.llm import line_index
from labelgauge.llm.line_index import CuckooFilter

WHITE = " \t\n\x0b\x0c\r"
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SHARED = [f"This line number {i} stands in many documents" for i in range(6)]
ODD = ["", "  ", "short shared line", "ÄÖÜ äöü ÄÖÜ äöü ÄÖÜ", "ÄÖÜ äöü ÄÖÜ äöü ÄÖÜ äöü\r"]


def some_docs(seed, n=60, first=0):
    rng = random.Random(seed)
    docs = {}
    for i in range(first, first + n):
        lines = [f"own line {i} {k} with enough letters" for k in range(rng.randint(0, 4))]
        lines += [rng.choice([str.upper, str, lambda x: f" {x}\t"])(x) for x in rng.sample(SHARED + ODD, 4)]
        lines.append(SHARED[0])
        rng.shuffle(lines)
        docs[i] = "\n".join(lines)
    return docs | {first + n: None, first + n + 1: ""}


def expected(docs):
    key = lambda line: line.strip(WHITE).translate(LOWER)
    holders = defaultdict(set)
    for i, text in docs.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    stays = lambda i, k: len(k) < 20 or len(holders[k]) < 3 or max(holders[k]) == i
    return {
        i: "\n".join(x for x in (text or "").split("\n") if stays(i, key(x)))
        for i, text in docs.items()
    }


def frame(spark, docs):
    rows = [(i, t, b"x", 3) for i, t in docs.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, key binary, shard int")


def kept(docs, index):
    return {r.doc.doc_id: r.kept.text for r in line_index.drop_shared_lines(docs, index).collect()}


def test_shared_lines_stay_in_the_last_document(spark):
    docs = some_docs(1)
    rows = line_index.without_shared_lines(frame(spark, docs))
    assert rows.columns == ["doc_id", "text", "key", "shard"]
    assert {r.doc_id: r.text for r in rows.collect()} == expected(docs)


def test_additions_and_deletions_are_reversible(spark):
    first, later = some_docs(2, 20), some_docs(3, 20, first=100)
    both = frame(spark, first | later)
    index = line_index.build_index(frame(spark, first), shards=3)
    grown = line_index.add_documents(index, frame(spark, later))
    assert kept(both, grown) == expected(first | later)
    back = line_index.delete_documents(grown, frame(spark, later))
    assert kept(frame(spark, first), back) == expected(first)


def test_rows_without_id_and_no_rows(spark):
    text = SHARED[0] + "\n" + SHARED[1]
    docs = spark.createDataFrame([(None, text), (1, text), (2, text), (3, text)], "doc_id long, text string")
    rows = line_index.without_shared_lines(docs).collect()
    assert {r.doc_id: r.text for r in rows} == {None: text, 1: "", 2: "", 3: text}
    assert line_index.without_shared_lines(docs.limit(0)).collect() == []


@pytest.mark.parametrize("n", [1, 500, 20_000])
def test_cuckoo_filter_forgets_only_what_is_removed(n):
    rng = random.Random(n)
    keys = [rng.randbytes(16) for _ in range(2 * n)]
    held = CuckooFilter.sized(n // 4)
    held.add(keys[:n])
    assert held.holds(keys[:n]).all()
    assert held.holds(keys[n:]).mean() < 0.01
    held.remove(keys[: n // 2])
    assert held.holds(keys[n // 2 : n]).all()
    assert n == 1 or held.holds(keys[: n // 2]).mean() < 0.01
