"""Pack tokenised documents into fixed windows by minimum bin slack.

A document's ids are cut into full windows; what is left of it waits in a
pool with the rest of other documents.  For each new window the longest
waiting piece is placed first, and a subset-sum table, held as one bit set per
added piece, finds the lengths that fill the remaining room most closely.  The
pool is bounded, so a task streams over any number of documents.

Every task packs its own partition: nothing is shuffled, and a lost task is
repeated whole.  When a partition ends, pieces that no longer fill a window
are joined and cut at powers of two, lengths that need no padding.

Defined results: a NULL or empty text is the end id alone; repeated rows and
repeated ids are packed once per row; an empty table gives no pieces.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelgauge.llm.text import id_and_text
from labelgauge.llm.tokens import TextIds
from labelgauge.sources.tables import read_table

WINDOW = 2048
END_ID = 1
#: Pieces waiting in a task; more give closer fits, each holds less than a window of ids.
POOL = 4096
#: Pieces handed on together.
TOGETHER = 256

PIECES = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
)


def closest_lengths(counts: dict[int, int], room: int) -> list[int]:
    """The multiset of waiting lengths whose sum is the largest that is at most ``room``."""
    if counts.get(room):
        return [room]
    within = (1 << (room + 1)) - 1
    sums = 1
    steps: list[tuple[int, int]] = []
    for length in sorted((n for n in counts if n <= room), reverse=True):
        for _ in range(min(counts[length], room // length)):
            grown = (sums | sums << length) & within
            if grown == sums:
                break
            steps.append((length, sums))
            sums = grown
        if sums >> room & 1:
            break
    total = sums.bit_length() - 1
    chosen = []
    for length, before in reversed(steps):
        if not before >> total & 1:
            chosen.append(length)
            total -= length
    return chosen


class _Packer:
    """Places pieces of one partition; a piece is (doc_id, start, ids, doc_tokens)."""

    def __init__(self, window: int, first_sequence: int):
        self.window = window
        self.sequence = first_sequence
        self.waiting: dict[int, list[tuple]] = defaultdict(list)
        self.n_waiting = 0
        self.rows: list[tuple] = []

    def place(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, doc_tokens in pieces:
            n = len(ids) // 4
            self.rows.append((doc_id, start, n, ids, doc_tokens, self.sequence, offset))
            offset += n
        self.sequence += 1

    def add(self, doc_id, ids: bytes) -> None:
        tokens, step = len(ids) // 4, self.window * 4
        for at in range(0, len(ids), step):
            piece = (doc_id, at // 4, ids[at : at + step], tokens)
            if len(piece[2]) == step:
                self.place([piece])
            else:
                self.waiting[len(piece[2]) // 4].append(piece)
                self.n_waiting += 1

    def fill(self, keep: int) -> None:
        """Close windows until at most ``keep`` pieces wait."""
        while self.n_waiting > keep:
            pieces = [self._take(max(self.waiting))]
            room = self.window - len(pieces[0][2]) // 4
            counts = {n: len(group) for n, group in self.waiting.items()}
            pieces += [self._take(n) for n in closest_lengths(counts, room)]
            if keep == 0 and sum(len(p[2]) for p in pieces) < self.window * 4:
                pieces += [p for group in self.waiting.values() for p in group]
                self.waiting.clear()
                self.n_waiting = 0
                self._cut(pieces)
            else:
                self.place(pieces)

    def _take(self, length: int) -> tuple:
        group = self.waiting[length]
        piece = group.pop()
        if not group:
            del self.waiting[length]
        self.n_waiting -= 1
        return piece

    def _cut(self, pieces: list[tuple]) -> None:
        """Join the last pieces and cut them into windows, then into powers of two."""
        left = sum(len(p[2]) for p in pieces) // 4
        pieces = pieces[::-1]
        while left:
            size = min(self.window, 1 << (left.bit_length() - 1))
            left -= size
            placed = []
            while size:
                doc_id, start, ids, tokens = pieces.pop()
                n = min(size, len(ids) // 4)
                placed.append((doc_id, start, ids[: n * 4], tokens))
                if n * 4 < len(ids):
                    pieces.append((doc_id, start + n, ids[n * 4 :], tokens))
                size -= n
            self.place(placed)


def pack_documents(
    docs: DataFrame, tokenizer_path: str, window: int = WINDOW, end_id: int = END_ID
) -> DataFrame:
    """One row per piece: its document, place in it, ids, sequence and offset there.

    ``window`` is a power of two.  ``ids`` holds little-endian unsigned 32-bit ids.
    """
    end = end_id.to_bytes(4, "little")
    schema = pa.schema(
        [
            (name, pa.binary() if kind == "binary" else pa.int64())
            for name, kind in (column.split() for column in PIECES.split(", "))
        ]
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = TextIds(tokenizer_path)
        packer = _Packer(window, TaskContext.get().partitionId() << 36)

        def ready() -> pa.RecordBatch:
            columns = list(zip(*packer.rows)) or [()] * len(schema)
            packer.rows = []
            return pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema
            )

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text").cast(pa.binary())):
                packer.add(doc_id.as_py(), tokenizer.of(text.as_py()) + end)
                if packer.n_waiting >= POOL:
                    packer.fill(POOL // 2)
                if len(packer.rows) >= TOGETHER:
                    yield ready()
        packer.fill(0)
        yield ready()

    return id_and_text(docs).mapInArrow(pack, PIECES)


def packed_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document packed into windows of 2048 ids; ids as their CRC-32."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_documents(read_table(spark, base_dir, "documents"), path)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset",
    )
