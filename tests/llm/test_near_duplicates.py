"""Near-duplicate classes against all pairs, and classes of links against a plain search."""

import random

import numpy as np
import pyarrow as pa
import pytest

from labelgauge.llm import near_duplicates
from labelgauge.llm.components import classes
from labelgauge.llm.words import word_hashes


def test_word_hashes_tell_words_apart():
    texts = ["Ab c  d", None, "", " \n", "ab\x0bC d\x1fe", "c" * 200_000 + " Ab"]
    plain, counts = word_hashes(pa.array(texts).fill_null(""))
    assert counts.tolist() == [3, 0, 0, 0, 3, 2]
    words = [w for t in texts for w in (t or "").encode().split()]
    assert len(set(plain.tolist())) == len(set(words))
    assert plain[0] == plain[-1]
    lower, _ = word_hashes(pa.array(texts).fill_null(""), lower=True)
    assert len(set(lower.tolist())) == len({w.lower() for w in words})
    sliced, _ = word_hashes(pa.array(texts).fill_null("").slice(4, 1))
    assert sliced.tolist() == plain[3:6].tolist()


def shingles(text):
    words = text.split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def corpus(seed=3):
    """Originals, copies with a few words changed, a passage that many share, and odd rows."""
    rng = random.Random(seed)
    text = lambda n: [f"w{rng.randint(0, 5000)}" for _ in range(n)]
    passage, docs = text(60), []
    for _ in range(60):
        own = text(rng.randint(80, 400))
        docs.append(own + passage if rng.random() < 0.5 else own)
        for _ in range(rng.choice([0, 1, 2, 30 if len(docs) < 40 else 1])):
            copy = list(docs[-1]) if rng.random() < 0.3 else list(own)
            for _ in range(rng.randint(0, len(copy) // 60)):
                copy[rng.randrange(len(copy))] = "changed"
            docs.append(copy)
    rng.shuffle(docs)
    return [" ".join(d) for d in docs] + ["", None, "few words", "few  words", "few words"]


@pytest.fixture(scope="module")
def found(spark):
    texts = corpus()
    rows = [(i, t, i, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, class_id long, digest string")
    got = near_duplicates.duplicate_classes(docs)
    return texts, docs, {r.doc_id: r.class_id for r in got.collect()}


def test_classes_match_all_pairs(found):
    texts, _, got = found
    sets = [shingles(t or "") for t in texts]
    parent = list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            near = len(a & b) >= 0.8 * len(a | b)
            if near and root(i) != root(j):
                parent[max(root(i), root(j))] = min(root(i), root(j))
    expected = {i: root(i) for i in range(len(texts))}
    assert len(got) == len(texts)
    assert sum(got[i] != c for i, c in expected.items()) <= 0.01 * len(texts)


def test_one_document_of_each_class_stays(found):
    _, docs, got = found
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(got.values()))


def test_samples_agree_as_often_as_weights_overlap():
    idf = np.ones(1 << near_duplicates.FREQUENCY_BITS, np.float32)
    rng = random.Random(1)
    one, other = [], []
    for _ in range(300):
        words = [f"w{rng.randint(0, 9999)}" for _ in range(200)]
        one.append(" ".join(words))
        other.append(" ".join(words[:190] + ["x"] * 10))
    a, b = (near_duplicates.bands(pa.array(t), idf) for t in (one, other))
    weighted, _ = near_duplicates.similarities(pa.array(one), pa.array(other), idf)
    assert abs((a == b).mean() - (weighted**near_duplicates.SAMPLES_PER_BAND).mean()) < 0.03


def test_copies_within_a_family_of_pages_of_one_template(spark):
    rng = random.Random(4)
    text = lambda n: [f"w{rng.randint(0, 10**6)}" for _ in range(n)]
    template, pages = text(300), []
    for _ in range(200):
        own = text(52)
        pages += [template + own, template + own[:26] + text(26)]
    pages += [template + text(52) for _ in range(600)]
    order = rng.sample(range(len(pages)), len(pages))
    sets = [shingles(" ".join(p)) for p in pages]
    alike = lambda i, j: len(sets[i] & sets[j]) / len(sets[i] | sets[j])
    assert alike(0, 1) > 0.8 > 0.75 > alike(0, 2)

    docs = spark.createDataFrame([(order[i], " ".join(p)) for i, p in enumerate(pages)], "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(docs).collect()}
    assert sum(got[order[i]] != got[order[i + 1]] for i in range(0, 400, 2)) <= 2
    assert len(set(got.values())) >= 800


def test_rows_without_id_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b"), (3, "a b"), (3, "a b"), (5, "a b"), (6, "z")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.class_id or 0) for r in near_duplicates.duplicate_classes(docs).collect())
    assert got == [(0, 0), (3, 3), (3, 3), (5, 3), (6, 6)]
    assert near_duplicates.duplicate_classes(docs.limit(0)).collect() == []


def test_one_row_stays_where_ids_repeat_or_are_missing(spark):
    docs = spark.createDataFrame([(None, "a b"), (3, "a b"), (3, "a b"), (None, "z"), (None, "z")], "doc_id long, text string")
    kept = near_duplicates.without_near_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, "z"), (3, "a b")]


def test_classes_of_long_chains_and_stars(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(259, 300), (5, 5)]
    rng.shuffle(links)
    got = {r.id: r.class_id for r in classes(spark.createDataFrame(links, "a long, b long")).collect()}
    assert all(got[i] == 100 for i in range(101, 161))
    assert all(got[i] == 7 for i in [*range(200, 260), 300])
    assert len(got) == 121
