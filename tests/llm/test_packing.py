"""Packing: every id in exactly one piece, gapless windows, little padding."""

import os
import random
from collections import defaultdict
from itertools import combinations

import pytest
from tokenizers import Tokenizer

from labelgauge.llm.packing import closest_lengths, pack_documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def ids_of(data: bytes) -> list[int]:
    return [int.from_bytes(data[i : i + 4], "little") for i in range(0, len(data), 4)]


@pytest.mark.parametrize("seed", range(20))
def test_closest_lengths_match_all_subsets(seed):
    rng = random.Random(seed)
    lengths = [rng.randint(1, 40) for _ in range(9)]
    room = rng.randint(1, 120)
    counts = {n: lengths.count(n) for n in lengths}
    best = max(
        sum(c) for k in range(10) for c in combinations(lengths, k) if sum(c) <= room
    )
    chosen = closest_lengths(counts, room)
    assert sum(chosen) == best
    assert all(chosen.count(n) <= counts[n] for n in chosen)


def test_round_trip(spark):
    rng = random.Random(5)
    odd = [None, "", "  \n ", "Ça va? it's 12,345 <|endoftext|>x", "á ́b c", "x" * 5000]
    texts = odd + [" ".join(f"w{rng.randint(0, 99)}" for _ in range(rng.randint(1, 900))) for _ in range(80)]
    docs = spark.createDataFrame(
        [(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, length int"
    )
    pieces = pack_documents(docs.repartition(3), PATH, window=256).collect()
    tokenizer = Tokenizer.from_file(PATH)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        found = []
        for p in sorted(by_doc[i], key=lambda p: p.start):
            assert p.start == len(found) and p.doc_tokens == len(ids)
            found += ids_of(p.ids)
        assert found == ids
    padding = 0
    for group in by_sequence.values():
        at = 0
        for p in sorted(group, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= 256
        padding += 0 if at & (at - 1) == 0 else 256 - at
    assert padding <= 0.01 * sum(p.length for p in pieces)


def test_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "same text"), (1, "same text"), (None, "x")], "doc_id long, text string")
    pieces = pack_documents(docs, PATH).collect()
    assert sorted((p.doc_id or 0, p.start) for p in pieces if p.start == 0) == [(0, 0), (1, 0), (1, 0)]
    assert pack_documents(docs.limit(0), PATH).collect() == []
