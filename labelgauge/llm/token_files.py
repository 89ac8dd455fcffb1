"""Token ids in binary files: frequency ranks in bytes, with control bytes apart.

``write_token_files`` tokenises documents, puts them in the order of their ids
and writes them through Spark's file writer, which commits whole tasks only.
``read_token_files`` gives back every document with its place among all ids.

A file is a sequence of blocks, each followed by a line feed.  A block holds
whole documents and is read on its own:

======================  ==========================================================
8 x int64               mark, task, number of the block in it, documents, ids,
                        ranks, bytes of data, 0
int64 per document      its id (0 if it has none)
int64 per document      how many token ids it has
uint8 per document      1 if it has an id
uint32 per rank         the token id of each rank, the block's most frequent first
uint8 per 4 ids         control bytes: the lengths of four ranks, less one, two
                        bits each, the first lowest
data                    the ranks, little-endian, in 1 to 4 bytes each
======================  ==========================================================

Numbers are little-endian.  (task, number) orders the blocks by document.  As
frequent ids have low ranks, most take a single byte.  The reader looks up the
lengths of four ranks at once by their control byte and gathers all ranks of a
block in a few array passes.

Defined results: a NULL or empty text is the end id alone; documents without an
id come first; rows that repeat an id follow one another in an order of their
texts; an empty table gives files without blocks.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelgauge.llm.text import id_and_text
from labelgauge.llm.tokens import TextIds
from labelgauge.plans.lineage import saved, scratch_path
from labelgauge.sources.tables import read_table

END_ID = 2
#: A block is closed once it holds so many ids.
BLOCK_IDS = 1 << 21
BLOCKS_PER_FILE = 8

MARK = int.from_bytes(b"TOKENS01", "little")
HEADER = np.dtype("<i8")

#: Bytes of each of the four ranks that a control byte describes.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8) + np.uint8(1)
#: The bits of a 32-bit number that a rank of 1 to 4 bytes takes.
MASKS = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint32)

DOCUMENT = "task long, block long, place long, doc_id long, n_tokens long, ids binary"


def encode_ranks(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Control bytes and data bytes of unsigned 32-bit ``ranks``."""
    extra = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    for bits in (8, 16, 24):
        extra[: len(ranks)] += ranks >> bits > 0
    control = (extra.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    taken = np.arange(4, dtype=np.uint8) <= extra[: len(ranks), None]
    return control, np.ascontiguousarray(ranks, "<u4").view(np.uint8).reshape(-1, 4)[taken]


def decode_ranks(control: np.ndarray, data: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` ranks that ``encode_ranks`` turned into these bytes."""
    lengths = LENGTHS[control].ravel()[:n]
    starts = np.cumsum(lengths, dtype=np.int64) - lengths
    padded = np.concatenate([data, np.zeros(3, np.uint8)])
    # A 32-bit number from every byte on, of which a rank takes the lowest bytes.
    words = np.ndarray(len(data), "<u4", padded.data, strides=(1,))
    return words[starts] & MASKS[lengths]


def encode_block(task: int, number: int, doc_ids: list, ids: list[bytes]) -> bytes:
    """A block of whole documents; ``ids`` holds each one's ids as unsigned 32-bit bytes."""
    tokens = np.frombuffer(b"".join(ids), "<u4")
    counts = np.bincount(tokens)
    ranked = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    rank_of = np.zeros(len(counts), np.uint32)
    rank_of[ranked] = np.arange(len(ranked), dtype=np.uint32)
    control, data = encode_ranks(rank_of[tokens])
    return b"".join(
        part.tobytes()
        for part in (
            np.array([MARK, task, number, len(ids), len(tokens), len(ranked), len(data), 0], HEADER),
            np.array([i or 0 for i in doc_ids], HEADER),
            np.array([len(x) // 4 for x in ids], HEADER),
            np.array([i is not None for i in doc_ids], np.uint8),
            ranked.astype("<u4"),
            control,
            data,
        )
    )


def headers(content: memoryview) -> Iterator[tuple[int, np.ndarray]]:
    """Where each block of a file begins, and its header."""
    at = 0
    while at < len(content):
        header = np.frombuffer(content, HEADER, 8, at)
        if header[0] != MARK:
            raise ValueError(f"no block of token ids at byte {at}")
        yield at, header
        _, _, _, documents, ids, ranks, data, _ = header.tolist()
        at += 64 + 17 * documents + 4 * ranks + (ids + 3) // 4 + data + 1


def decode_block(content: memoryview, at: int) -> tuple[list, np.ndarray, np.ndarray]:
    """Document ids, ids per document, and all token ids of the block at byte ``at``."""
    documents, n_ids, ranks, size = np.frombuffer(content, HEADER, 8, at)[3:7].tolist()
    parts = []
    at += 64
    for kind, n in (
        (HEADER, documents), (HEADER, documents), (np.uint8, documents),
        ("<u4", ranks), (np.uint8, (n_ids + 3) // 4), (np.uint8, size),
    ):
        parts.append(np.frombuffer(content, kind, n, at))
        at += parts[-1].nbytes
    doc_ids, tokens, known, ranked, control, data = parts
    found = [i if k else None for i, k in zip(doc_ids.tolist(), known.tolist())]
    return found, tokens, ranked[decode_ranks(control, data, n_ids)]


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int = END_ID, block_ids: int = BLOCK_IDS
) -> None:
    """Tokenise ``docs`` and write their ids, each document closed by ``end_id``, to a new folder."""
    end = end_id.to_bytes(4, "little")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number, waiting = TaskContext.get().partitionId(), 0, 0
        known = TextIds(tokenizer_path)
        doc_ids, ids = [], []

        def block() -> pa.RecordBatch:
            return pa.record_batch({"block": pa.array([encode_block(task, number, doc_ids, ids)], pa.binary())})

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text").cast(pa.binary())):
                doc_ids.append(doc_id.as_py())
                ids.append(known.of(text.as_py()) + end)
                waiting += len(ids[-1]) // 4
                if waiting >= block_ids:
                    yield block()
                    number, waiting, doc_ids, ids = number + 1, 0, [], []
        if ids:
            yield block()

    # Rows that share an id are told apart by their texts, so that no id fills a task.
    order = ["doc_id", F.xxhash64("text")]
    placed = id_and_text(docs).repartitionByRange(*order).sortWithinPartitions(*order)
    blocks = placed.mapInArrow(encode, "block binary").select(F.col("block").cast("string"))
    blocks.write.option("maxRecordsPerFile", BLOCKS_PER_FILE).text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start, n_tokens and ids of every document in the files of ``write_token_files``.

    ``start`` counts the ids of all documents before it; ``ids`` holds little-endian
    unsigned 32-bit ids.
    """
    files = spark.read.format("binaryFile").load(path).select("content")

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [h[[1, 2, 4]] for c in batch.column(0) for _, h in headers(memoryview(c.as_buffer()))]
            columns = np.array(found, np.int64).reshape(-1, 3).T
            yield pa.record_batch(dict(zip(("task", "block", "n_ids"), columns)))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [column.split()[0] for column in DOCUMENT.split(", ")]
        for batch in batches:
            for content in batch.column(0):
                view = memoryview(content.as_buffer())
                for at, header in headers(view):
                    doc_ids, tokens, ids = decode_block(view, at)
                    ends = np.concatenate([[0], np.cumsum(tokens)])
                    ids = pa.Array.from_buffers(
                        pa.large_binary(), len(tokens), [None, pa.py_buffer(ends * 4), pa.py_buffer(ids)]
                    )
                    place = [np.full(len(tokens), header[k]) for k in (1, 2)] + [ends[:-1]]
                    columns = [*place, pa.array(doc_ids, pa.int64()), tokens, ids.cast(pa.binary())]
                    yield pa.record_batch(dict(zip(names, columns)))

    blocks = saved(files.mapInArrow(sizes, "task long, block long, n_ids long"), "token-blocks")
    tasks = blocks.groupBy("task").agg(F.sum("n_ids").alias("n_ids"))

    def ids_before(window: Window) -> Column:
        return F.coalesce(F.sum("n_ids").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    in_task = ids_before(Window.partitionBy("task").orderBy("block")).alias("in_task")
    before = ids_before(Window.orderBy("task")).alias("before")
    starts = blocks.select("task", "block", in_task).join(tasks.select("task", before), "task")
    return (
        files.mapInArrow(decode, DOCUMENT)
        .join(starts, ["task", "block"])
        .select("doc_id", (F.col("before") + F.col("in_task") + F.col("place")).alias("start"), "n_tokens", "ids")
    )


def token_file_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's place and ids, as their CRC-32, in the token files written of them."""
    path = scratch_path(spark, "token-files")
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(read_table(spark, base_dir, "documents"), path, tokenizer_path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
