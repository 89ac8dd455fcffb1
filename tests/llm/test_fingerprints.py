"""Fingerprints tell equal texts and locate edits; the next document follows by id."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from labelgauge.llm import fingerprints

PARAGRAPHS = [f"Paragraph {i} says a few words about subject {i * 7}.\n" for i in range(60)]


def prints(spark, texts):
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    frame = fingerprints.with_fingerprint(frame, "text", "print").orderBy("doc_id")
    return [(r["print"], set(r["print_leaves"])) for r in frame.collect()]


def test_an_insertion_changes_the_root_and_one_section(spark):
    text = "".join(PARAGRAPHS)
    edited = "".join(PARAGRAPHS[:30] + ["One more.\n"] + PARAGRAPHS[30:])
    (a, own), (b, changed), (c, _) = prints(spark, [text, edited, text])
    assert a == c != b
    assert len(changed - own) == 1 and own < changed
    assert len(set(b.split("|")[1:]) - set(a.split("|")[1:])) <= 2


def test_texts_differ_where_only_borders_do(spark):
    found = [p for p, _ in prints(spark, ["", "\n", "a\nb", "a\n\nb", "ab", "a" * 500, "a" * 501, "a\nb\n"])]
    assert len(set(found)) == len(found)


def test_likeness(spark):
    frame = spark.createDataFrame(
        [("x.\n" * 3, "x.\n" * 3), ("", ""), ("a\nb\n", "a\nc\n"), ("a", "")], "a string, b string"
    )
    for c in "ab":
        frame = fingerprints.with_fingerprint(frame, c, f"{c}_print")
    got = [r[0] for r in frame.select(fingerprints.likeness("a_print", "b_print")).collect()]
    assert got == [1.0, 1.0, 0.5, 0.0]


@pytest.fixture()
def many_ranges(spark):
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, "false")
    yield
    spark.conf.unset(name)


CLUSTERED = [None, None, 1, 2, 2, 3, 500, 501, 502, 9_000_000_000, *range(600, 660, 3)]
SCATTERED = [-(2**63), -(2**62), -5, 0, 1, 5 * 10**18, 9 * 10**18, 2**63 - 1]


@pytest.mark.parametrize("ids", [CLUSTERED, SCATTERED, [1, 5, 9 * 10**18], [None] * 30])
def test_every_document_gets_the_next_text(spark, many_ranges, ids):
    docs = spark.createDataFrame(
        [(i, None if i == 3 else f"text {k}", 1) for k, i in enumerate(ids)], "doc_id long, text string, stretch int"
    )
    rows = fingerprints.with_next_text(docs).collect()
    order = sorted(((r.doc_id is not None, r.doc_id or 0), r.text, r.next_text) for r in rows)
    assert [r[2] for r in order] == [r[1] for r in order[1:] + order[:1]]
    assert len(rows) == len(ids)


def test_next_text_of_none_and_of_one(spark):
    docs = spark.createDataFrame([(500, "only")], "doc_id long, text string")
    assert fingerprints.with_next_text(docs.filter(F.lit(False))).collect() == []
    assert [(r.text, r.next_text) for r in fingerprints.with_next_text(docs).collect()] == [("only", "only")]


def test_edited_texts_and_likeness_match_plain_python(spark, scratch):
    texts = ["A first one.\nIts end.\n", None, "é𝄞 odd length", "A first one.\nAnother end.\n", "", "x"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    got = sorted(fingerprints.document_fingerprints(spark, scratch).collect())
    texts = [t or "" for t in texts]

    def like(a, b):
        one, other = (set(re.findall(fingerprints.PARAGRAPH, t)) or {""} for t in (a, b))
        return 1.0 if a == b else 2 * len(one & other) / (len(one) + len(other))

    for row, text, later in zip(got, texts, texts[1:] + texts[:1]):
        half = len(text) // 2
        edited = text[: len(text) - half] + later[:half]
        assert row.n_chars == len(text)
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (row.fingerprint == row.edited_fingerprint) == (text == edited)
        assert (round(row.near_edited, 9), round(row.near_next, 9)) == (round(like(text, edited), 9), round(like(text, later), 9))
