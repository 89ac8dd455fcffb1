"""Reversible removal of lines that many documents share.

An exact reference table says which documents hold which line.  Lines held by
at least ``MIN_DOCUMENTS`` documents are shared; their keys also stand in
cuckoo filters, one for each shard of the key space.  A line is first looked up
in its shard's filter, and only the hits go on to the exact counts, so the
great mass of lines that occur once never reaches that join.  Because a cuckoo
filter can forget a key, documents may be added and deleted, and the index is
then the same as if it had been built from what is left.

A line's key is the line without white space at its ends and with A-Z in lower
case; keys under ``MIN_LENGTH`` code points are never shared.  A shared line
stays only in the document with the largest id that holds it.

Defined results: a NULL or empty text is one empty line; a row without an id
counts for no line and keeps all of its own; rows that repeat an id count once
each and are treated alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelgauge.llm.text import SPACE, id_and_text
from labelgauge.plans.lineage import reliable_checkpoint
from labelgauge.sources.tables import read_table

MIN_LENGTH = 20
MIN_DOCUMENTS = 3
#: A shard is one group of a grouped Python function; this is the size to aim at.
LINES_PER_SHARD = 1 << 18
#: Parts into which the lines of a shard are dealt, as one line may fill a shard.
SALTS = 16

SLOTS = 4
_WHITE = SPACE.encode()


def line_key(line: bytes) -> bytes | None:
    """The 16-byte key of a line, or None for a line too short to be shared."""
    line = line.strip(_WHITE).lower()
    if len(line) < MIN_LENGTH or (len(line) < 4 * MIN_LENGTH and len(line.decode()) < MIN_LENGTH):
        return None
    return blake2b(line, digest_size=16).digest()


class CuckooFilter:
    """Fingerprints of keys in buckets of four; further tables take what finds no room.

    All tables of a filter have equally many buckets, so a fingerprint means the
    same in each of them and can be deleted from any.
    """

    def __init__(self, tables: np.ndarray):
        self.tables = tables

    @classmethod
    def sized(cls, n_keys: int) -> CuckooFilter:
        buckets = 1 << max(4, int(n_keys * 1.5 / SLOTS).bit_length())
        return cls(np.zeros((1, buckets, SLOTS), np.uint16))

    @classmethod
    def read(cls, data: bytes, buckets: int) -> CuckooFilter:
        return cls(np.frombuffer(data, np.uint16).reshape(-1, buckets, SLOTS).copy())

    def _other(self, bucket: np.ndarray, mark: np.ndarray) -> np.ndarray:
        mask = np.uint64(self.tables.shape[1] - 1)
        return bucket ^ ((mark.astype(np.uint64) * np.uint64(0x5BD1E995)) >> np.uint64(8) & mask)

    def _place(self, keys: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        parts = np.frombuffer(b"".join(keys), "<u8").reshape(-1, 2)
        mark = (parts[:, 1] & np.uint64(0xFFFF)).astype(np.uint16)
        return parts[:, 0] & np.uint64(self.tables.shape[1] - 1), np.maximum(mark, 1)

    def add(self, keys: list[bytes]) -> None:
        bucket, mark = self._place(keys)
        turn = 0
        while len(mark):
            if turn and turn % 200 == 0:
                self.tables = np.concatenate([self.tables, np.zeros_like(self.tables[:1])])
            table = self.tables[-1]
            _, first = np.unique(bucket, return_index=True)
            at, new = bucket[first], mark[first]
            free = table[at] == 0
            room = free.any(axis=1)
            slot = np.where(room, free.argmax(axis=1), (turn + at) % SLOTS).astype(int)
            moved = table[at, slot]
            table[at, slot] = new
            waits = np.ones(len(mark), bool)
            waits[first] = False
            bucket = np.concatenate([bucket[waits], self._other(at[~room], moved[~room])])
            mark = np.concatenate([mark[waits], moved[~room]])
            turn += 1

    def holds(self, keys: list[bytes]) -> np.ndarray:
        bucket, mark = self._place(keys)
        found = np.zeros(len(mark), bool)
        for table in self.tables:
            for at in (bucket, self._other(bucket, mark)):
                found |= (table[at] == mark[:, None]).any(axis=1)
        return found

    def remove(self, keys: list[bytes]) -> None:
        bucket, mark = self._place(keys)
        for places in zip(bucket, self._other(bucket, mark), mark):
            self._forget(*places)

    def _forget(self, bucket, other, mark) -> None:
        for table in self.tables:
            for at in (bucket, other):
                slots = np.flatnonzero(table[at] == mark)
                if len(slots):
                    table[at, slots[0]] = 0
                    return


class LineIndex(NamedTuple):
    """``references`` (shard, key, doc_id), ``shared`` (shard, key, n_docs, last_doc) and
    ``filters`` (shard, buckets, tables) over the keys in ``shared``."""

    references: DataFrame
    shared: DataFrame
    filters: DataFrame
    shards: int


def references_of(docs: DataFrame, shards: int) -> DataFrame:
    """One row per document and distinct line key: shard, key, doc_id."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = [], []
            for doc_id, text in zip(
                batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.binary())
            ):
                own = set(map(line_key, text.as_py().split(b"\n"))) - {None}
                found += own
                ids += [doc_id] * len(own)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([int.from_bytes(k[12:], "little") % shards for k in found], pa.int32()),
                    pa.array(found, pa.binary()),
                    pa.array(ids, pa.int64()),
                ],
                names=["shard", "key", "doc_id"],
            )

    named = id_and_text(docs).filter("doc_id IS NOT NULL")
    return named.mapInArrow(keys, "shard int, key binary, doc_id long")


def _shared(references: DataFrame) -> DataFrame:
    counts = references.groupBy("shard", "key").agg(
        F.count("*").alias("n_docs"), F.max("doc_id").alias("last_doc")
    )
    return counts.filter(F.col("n_docs") >= MIN_DOCUMENTS)


def _filter_row(shard: int, kept: CuckooFilter) -> pd.DataFrame:
    return pd.DataFrame(
        {"shard": [shard], "buckets": [kept.tables.shape[1]], "tables": [kept.tables.tobytes()]}
    )


FILTERS = "shard int, buckets int, tables binary"


def build_index(docs: DataFrame, shards: int | None = None) -> LineIndex:
    """Index all lines of ``docs``; by default shards follow the number of documents."""
    if shards is None:
        shards = max(8, docs.count() * 16 // LINES_PER_SHARD)
    references = references_of(docs, shards)
    shared = reliable_checkpoint(_shared(references))

    def fill(group: pd.DataFrame) -> pd.DataFrame:
        kept = CuckooFilter.sized(len(group))
        kept.add(list(group["key"]))
        return _filter_row(group["shard"].iloc[0], kept)

    filters = shared.select("shard", "key").groupBy("shard").applyInPandas(fill, FILTERS)
    return LineIndex(references, shared, filters, shards)


def _after(index: LineIndex, references: DataFrame) -> LineIndex:
    """The index for ``references``: keys that became shared or ceased to be change the filters."""
    shared = reliable_checkpoint(_shared(references))
    keys = ["shard", "key"]
    changed = (
        shared.join(index.shared, keys, "left_anti").select(*keys, F.lit(True).alias("added"))
    ).unionByName(
        index.shared.join(shared, keys, "left_anti").select(*keys, F.lit(False).alias("added"))
    )

    def update(change: pd.DataFrame, old: pd.DataFrame) -> pd.DataFrame:
        if len(old):
            kept = CuckooFilter.read(old["tables"].iloc[0], old["buckets"].iloc[0])
        else:
            kept = CuckooFilter.sized(len(change))
        if len(change):
            kept.remove(list(change.loc[~change["added"], "key"]))
            kept.add(list(change.loc[change["added"], "key"]))
        return _filter_row((old if len(old) else change)["shard"].iloc[0], kept)

    filters = changed.groupBy("shard").cogroup(index.filters.groupBy("shard"))
    return LineIndex(
        references, shared, reliable_checkpoint(filters.applyInPandas(update, FILTERS)), index.shards
    )


def add_documents(index: LineIndex, docs: DataFrame) -> LineIndex:
    """The index with the lines of further documents."""
    return _after(index, index.references.unionByName(references_of(docs, index.shards)))


def delete_documents(index: LineIndex, doc_ids: DataFrame) -> LineIndex:
    """The index without the documents named in the column ``doc_id``."""
    gone = doc_ids.select("doc_id").distinct()
    return _after(index, index.references.join(gone, "doc_id", "left_anti"))


def _lines_to_drop(docs: DataFrame, index: LineIndex) -> DataFrame:
    """Per document the keys it loses: filter first, then the exact counts of the hits."""

    def probe(lines: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        if not len(lines) or not len(found):
            return lines.iloc[:0][["key", "doc_id"]]
        kept = CuckooFilter.read(found["tables"].iloc[0], found["buckets"].iloc[0])
        return lines.loc[kept.holds(list(lines["key"])), ["key", "doc_id"]]

    salt = F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int")
    lines = references_of(docs, index.shards).withColumn("salt", salt)
    salted = index.filters.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    hits = (
        lines.groupBy("shard", "salt")
        .cogroup(salted.groupBy("shard", "salt"))
        .applyInPandas(probe, "key binary, doc_id long")
    )
    lost = hits.join(index.shared.select("key", "last_doc"), "key").filter("doc_id <> last_doc")
    return lost.groupBy("doc_id").agg(F.collect_set("key").alias("keys"))


def _without(texts: pd.Series, dropped: pd.Series) -> pd.DataFrame:
    rows = []
    for text, keys in zip(texts, dropped):
        lines = text.split("\n")
        n = len(lines)
        if keys is not None and len(keys):
            gone = set(keys)
            lines = [x for x in lines if line_key(x.encode()) not in gone]
            text = "\n".join(lines)
        rows.append((text, n, n - len(lines)))
    return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])


def drop_shared_lines(docs: DataFrame, index: LineIndex, text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` as ``doc``, and ``kept``: its text left, ``n_lines``, ``n_dropped``."""
    whole = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"))
    lost = _lines_to_drop(docs, index)
    joined = whole.join(lost, F.col("doc.doc_id") == lost["doc_id"], "left")
    text = F.coalesce(F.col("doc").getField(text_col), F.lit(""))
    without = F.pandas_udf(_without, "text string, n_lines long, n_dropped long")
    return joined.select("doc", without(text, F.col("keys")).alias("kept"))


def without_shared_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with the shared lines taken out of ``text``, columns as they were."""
    done = drop_shared_lines(docs, build_index(docs))
    return done.select(
        *[
            (F.col("kept.text") if c == "text" else F.col("doc").getField(c)).alias(c)
            for c in docs.columns
        ]
    )


def line_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines dropped from every document, and the digest of the text that stays."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    done = drop_shared_lines(docs, build_index(docs))
    return done.select(
        "doc.doc_id", "kept.n_lines", "kept.n_dropped", F.sha2("kept.text", 256).alias("kept_sha256")
    )
