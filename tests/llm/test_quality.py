"""Quality measures against plain Python, on small rows built here."""

import re
from collections import Counter

import pytest

from labelgauge.llm import quality

PROSE = " ".join(f"the word{i} of thing{i} and more{i} in it" for i in range(12))
TEXTS = {
    "null": None,
    "empty": "",
    "blank": " \t\n\r ",
    "short": "the cat and the dog",
    "prose": PROSE,
    "prose again": PROSE,
    "repeated words": "go " * 300,
    "repeated lines": "\n".join(["a line of the text"] * 4 + ["", " ", "another line in it"]),
    "symbols": PROSE.replace(" ", "### "),
    "capitals": PROSE.upper(),
    "other spaces": "a b c  d\x1fe" * 60,
    "space at both ends": "  foo bar\nfoo bar\nfoo bar  \n" + PROSE,
    "very long": " ".join(f"w{i % 9000} of the" for i in range(30_000)),
}


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = list(zip(words, words[1:], words[2:]))
    found = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if found[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    )


@pytest.fixture(scope="module")
def judged(spark):
    docs = spark.createDataFrame(
        [(name, text, 1) for name, text in TEXTS.items()], "doc_id string, text string, kept int"
    )
    return {r.doc.doc_id: r for r in quality.judge(docs).collect()}


def test_measures_match_plain_python(judged):
    for name, text in TEXTS.items():
        r = judged[name]
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
        assert got == expected(text), name


def test_only_prose_is_kept(judged):
    assert {name for name, r in judged.items() if r.kept} == {"prose", "prose again", "space at both ends"}


def test_kept_rows_keep_their_columns(spark):
    docs = spark.createDataFrame([(1, PROSE, 5), (2, "", 6)], "doc_id long, text string, n_words int")
    assert [tuple(r) for r in quality.keep_clean(docs).collect()] == [(1, PROSE, 5)]
    assert quality.keep_clean(docs.limit(0)).collect() == []


def test_stop_words_count_only_in_languages_that_have_a_list(spark):
    text = " ".join(f"слово{i} дело{i}" for i in range(60))
    rows = [(1, text, "ru"), (2, text, "en"), (3, text, None), (4, PROSE, "en-GB"), (5, "", "ru")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in quality.keep_clean(docs).collect()} == {1, 4}
