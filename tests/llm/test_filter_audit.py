"""The filter audit against applying every order of the filters one document at a time."""

import random
import re
from itertools import permutations

from labelgauge.llm import filter_audit

SPACE = "[^\\x20\\x09-\\x0D]+"


def failures(docs):
    """Names of the filters that each (id, lang, text) fails."""
    out = []
    for doc_id, _, text in docs:
        text = text or ""
        words = re.findall(SPACE, text)
        key = (doc_id is not None, doc_id or 0)
        tests = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": any((t or "") == text and (i is not None, i or 0) < key for i, _, t in docs),
        }
        out.append({name for name, fails in tests.items() if fails})
    return out


def expected(docs, labels):
    # A label without an id belongs to no document.
    good = {i for i, quality, _ in labels if quality == 1 and i is not None}
    toxic = {i for i, _, t in labels if t == 1 and i is not None}
    failed, rows = failures(docs), {}
    for part in {lang or "" for _, lang, _ in docs}:
        here = [(i, f) for (i, lang, _), f in zip(docs, failed) if (lang or "") == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = here
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[1]]
                left = [d for d in left if name not in d[1]]
                total[name] += len(gone)
                rows[part, "".join(order), step] = [
                    len(left),
                    len(gone),
                    sum(name in f for _, f in here) - len(gone),
                    sum(f == {name} for _, f in here),
                    sum(i in good for i, _ in gone),
                    sum(i in toxic for i, _ in gone),
                ]
        for (p, order, step), row in rows.items():
            if p == part:
                row.append(total[order[step - 1]])
    return sorted((*key, *row) for key, row in rows.items())


def test_every_order_matches_filtering_row_by_row(spark):
    rng = random.Random(8)
    words = [f"word{i}" for i in range(400)]
    texts = [None, "", " \n", "A B C", "a # b", "x" * 500]
    for _ in range(40):
        text = " ".join(rng.choices(words[: rng.choice([60, 400])], k=rng.choice([20, 150, 260])))
        texts.append(text.upper() if rng.random() < 0.2 else text + rng.choice(["", "", " | "]))
    docs = [(rng.randint(0, 120), rng.choice(["en", "de", "", None]), rng.choice(texts)) for _ in range(150)]
    docs += [(None, "en", ""), (None, "de", ""), (0, "en", "A B C"), (0, "en", "A B C"), (0, "de", "A B C")]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 120, 2)] + [(None, 1, 1)]
    frame = spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, lang string, text string, n int, good int")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    sets = filter_audit.failure_counts(frame.repartition(4), marks)
    got = sorted(tuple(r) for r in filter_audit.filter_interactions(sets, "ABCDE").collect())
    assert got == expected(docs, labels)
    empty = filter_audit.failure_counts(frame.limit(0), marks)
    assert filter_audit.filter_interactions(empty, "ABCDE").collect() == []
