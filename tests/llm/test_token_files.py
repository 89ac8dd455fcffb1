"""Token files: exact round trips of ranks, blocks and whole tables."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from labelgauge.llm import token_files
from labelgauge.llm.tokens import TextIds

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("n", [0, 1, 3, 4, 5, 1000])
def test_ranks_of_every_length_survive(n):
    rng = np.random.default_rng(n)
    ranks = (rng.integers(0, 1 << 32, n) >> rng.integers(0, 32, n)).astype(np.uint32)
    edges = np.array([0, 255, 256, 65535, 65536, (1 << 24) - 1, 1 << 24, (1 << 32) - 1], np.uint32)
    for values in (ranks, np.concatenate([ranks, edges])):
        control, data = token_files.encode_ranks(values)
        assert len(control) == -(-len(values) // 4)
        assert len(data) == sum(max(1, -(-int(v).bit_length() // 8)) for v in values)
        assert (token_files.decode_ranks(control, data, len(values)) == values).all()


def test_frequent_ids_take_one_byte():
    common, rare = (40_000).to_bytes(4, "little"), range(300, 700)
    ids = common * 10_000 + b"".join(i.to_bytes(4, "little") for i in rare)
    block = token_files.encode_block(0, 0, [7], [ids])
    data = np.frombuffer(block, "<i8", 8)[6]
    assert data == 10_000 + 255 + 2 * (len(rare) - 255)


def test_ids_equal_those_of_the_library():
    rng = random.Random(3)
    letters = "abcXYZ019.,'`~!?-_éÀßÿ×÷ÑΣςİıǅжЖ漢字́​\x1f\xa0\x85<|> \n\t"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 60))) for _ in range(3000)]
    texts += ["it's WE'LL don't", "<|endoftext|>", "a<|startoftext|>b", "", " \n ", "Ça 12,345", "x" * 3000]
    tokenizer, known = Tokenizer.from_file(PATH), TextIds(PATH)
    for text in texts:
        want = np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        assert known.of(text.encode()) == want, repr(text)


@pytest.mark.parametrize("block_ids", [1, 50, 1 << 20])
def test_files_hold_every_document_in_order(spark, scratch, block_ids):
    rng = random.Random(block_ids)
    rows = [(i * 10**15 - 5, " ".join(f"w{rng.randint(0, 99)}" for _ in range(rng.randint(0, 60)))) for i in range(70)]
    rows += [(None, "no id"), (None, None), (3, "same"), (3, "same"), (3, "other"), (4, ""), (9, "long " * 20_000)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, block int")
    token_files.write_token_files(docs.repartition(5), f"{scratch}/files", PATH, block_ids=block_ids)
    found = token_files.read_token_files(spark, f"{scratch}/files").orderBy("start").collect()

    tokenizer = Tokenizer.from_file(PATH)
    want = sorted(
        (float("-inf") if i is None else i, np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [2], "<u4").tobytes())
        for i, t in rows
    )
    assert sorted((float("-inf") if r.doc_id is None else r.doc_id, bytes(r.ids)) for r in found) == want
    ids = [float("-inf") if r.doc_id is None else r.doc_id for r in found]
    assert ids == sorted(ids)
    at = 0
    for r in found:
        assert r.start == at and r.n_tokens == len(r.ids) // 4
        at += r.n_tokens


def test_no_rows_and_the_query(spark, scratch, tiny):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_token_files(docs, f"{scratch}/none", PATH)
    assert token_files.read_token_files(spark, f"{scratch}/none").collect() == []
    found = {r.doc_id: r for r in token_files.token_file_ids(spark, tiny).collect()}
    table = spark.read.parquet(f"{tiny}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")))
    tokenizer, at = Tokenizer.from_file(PATH), 0
    for doc_id, text in table.orderBy("doc_id").collect():
        ids = np.array(tokenizer.encode(text, add_special_tokens=False).ids + [2], "<u4")
        assert tuple(found[doc_id]) == (doc_id, at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)
