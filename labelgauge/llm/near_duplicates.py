"""Near-duplicate documents by weighted MinHash over shingles of five words.

A document is its multiset of shingles, each weighted by a damped TF-IDF.
Improved consistent weighted sampling draws samples that two documents share
with a probability equal to their weighted Jaccard similarity.  Samples are
grouped into bands; documents that agree on a whole band share a bucket.  Each
bucket compares its members with the one that shares most buckets, which in a
family of copies is the original, and with the one of least id; so buckets of
any size give two comparisons per member.  Pages of one template crowd into
buckets whose heads they do not resemble enough.  Members of buckets that end
up with more than one class are therefore searched again by single shingles:
of all documents that hold a shingle, those next to each other in order of id
are compared if they share a bucket.  A copy meets its original at any shingle
that only the two hold, and a template's shingles give all its pages the same
neighbours; so the pairs grow with the text and not with the square of a family.
Every compared pair is verified by
the weighted similarity of its whole texts; a pair that misses the threshold by
its weights alone passes if its plain Jaccard similarity reaches it.  Classes
are what verified links connect.

Document frequencies are counted over all documents in a table of fixed size.
It tells apart how common a shingle is down to about one document in 500, at
any size of the corpus; rarer ones count as equally rare.  The damping keeps
weights within a tenth of one another, so that a family of copies that fills
much of the corpus is not held apart by the words its members do not share.

Defined results: exact copies form a class whatever their length, NULL and
empty texts among them; a text of fewer than five words has one shingle; rows
without an id have no class; rows that repeat an id share a class.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelgauge.llm.components import classes
from labelgauge.llm.text import id_and_text
from labelgauge.llm.words import mix, word_hashes
from labelgauge.plans.lineage import reliable_checkpoint, saved
from labelgauge.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 16
SAMPLES_PER_BAND = 5
#: Counters of document frequency, and how much a rare shingle outweighs an omnipresent one.
FREQUENCY_BITS = 18
DAMPING = 0.1
#: Shingles of a document, those of least hash, by which it is searched again.
INDEXED = 512
#: Bytes of text handled together.
BLOCK_BYTES = 1 << 20

_rng = np.random.default_rng(80)
#: Quantile tables: a hash picks its gamma and uniform draws by sixteen bits each.
_GAMMA = np.sort(_rng.gamma(2.0, 1.0, 1 << 22))[32::64].astype(np.float32)
_LOG_GAMMA = np.log(_GAMMA)
_UNIFORM = ((np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.float32)


def blocks(batch: pa.RecordBatch, *columns: str) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` with about ``BLOCK_BYTES`` of text in ``columns``, one row at least."""
    size = np.zeros(batch.num_rows, np.int64)
    for column in columns:
        size += pc.binary_length(batch.column(column)).to_numpy(zero_copy_only=False)
    ends = np.cumsum(size)
    start = 0
    while start < batch.num_rows:
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + BLOCK_BYTES, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: owner (in order), hash and number of occurrences."""
    words, counts = word_hashes(texts)
    windows = np.where(counts > 0, np.maximum(counts - SHINGLE_WORDS + 1, 1), 0)
    owner = np.repeat(np.arange(len(counts)), windows)
    first = np.repeat(np.cumsum(counts) - counts, windows)
    last = first + np.repeat(counts, windows)
    at = first + np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    found = np.zeros(len(owner), np.uint64)
    for k in range(SHINGLE_WORDS):
        inside = at + k < last
        word = words[np.minimum(at + k, len(words) - 1)] if len(words) else words
        found = mix(found + np.where(inside, word, np.uint64(k)))
    order = np.lexsort((found, owner))
    owner, found = owner[order], found[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (found[1:] != found[:-1])
    start = np.flatnonzero(new)
    return owner[start], found[start], np.diff(np.append(start, len(owner)))


def _frequency_slot(shingle: np.ndarray) -> np.ndarray:
    return (shingle >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64)


def rarity(docs: DataFrame) -> np.ndarray:
    """Damped inverse document frequency for each slot of the frequency table, over all documents."""
    slots = 1 << FREQUENCY_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros(slots, np.int64), 0
        for batch in batches:
            rows += batch.num_rows
            for block in blocks(batch, "text"):
                total += np.bincount(_frequency_slot(shingles(block.column("text"))[1]), minlength=slots)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(at, -1), pa.int32()), pa.array(np.append(total[at], rows))], names=["slot", "n"]
        )

    found = docs.select("text").mapInArrow(count, "slot int, n long")
    found = found.groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    documents = max(2, int(found.loc[found["slot"] < 0, "n"].sum()))
    found = found[found["slot"] >= 0]
    frequency = np.ones(slots)
    frequency[found["slot"]] = found["n"]
    # What falls into a slot by chance says nothing about one shingle.
    frequency = np.clip(frequency - 2 * np.median(frequency), 1, documents)
    return (1 + DAMPING * np.log(documents / frequency) / np.log(documents)).astype(np.float32)


def _weights(shingle: np.ndarray, n: np.ndarray, idf: np.ndarray) -> np.ndarray:
    return (1 + np.log(n.astype(np.float32))) * idf[_frequency_slot(shingle)]


def bands(texts: pa.Array, idf: np.ndarray) -> np.ndarray:
    """Bucket keys of each text, one for each band; texts without words get zeros."""
    owner, shingle, n = shingles(texts)
    keys = np.zeros((len(texts), BANDS), np.uint64)
    if not len(owner):
        return keys
    log_weight = np.log(_weights(shingle, n, idf))
    start = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
    length = np.diff(np.append(start, len(owner)))
    texts_with = owner[start]
    low = np.uint64(0xFFFF)
    for sample in range(BANDS * SAMPLES_PER_BAND):
        draw = (shingle ^ np.uint64((sample + 1) * 0x9E3779B97F4A7C15 % (1 << 64))) * np.uint64(0xD6E8FEB86659FD93)
        draw ^= draw >> np.uint64(29)
        rate = _GAMMA[draw & low]
        shift = _UNIFORM[(draw >> np.uint64(16)) & low]
        level = np.floor(log_weight / rate + shift)
        value = _LOG_GAMMA[(draw >> np.uint64(32)) & low] - rate * (level - shift + 1)
        least = np.repeat(np.minimum.reduceat(value, start), length)
        hit = np.flatnonzero(value == least)
        hit = hit[np.append(True, owner[hit][1:] != owner[hit][:-1])]
        chosen = shingle[hit] + level[hit].astype(np.int64).astype(np.uint64)
        band = sample // SAMPLES_PER_BAND
        keys[texts_with, band] = mix(keys[texts_with, band] + chosen + np.uint64(sample))
    return keys


def similarities(one: pa.Array, other: pa.Array, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weighted and plain Jaccard similarity of texts pair by pair, 1 where neither has a word."""
    sides = []
    for texts in (one, other):
        owner, shingle, n = shingles(texts)
        sides.append((owner, shingle, _weights(shingle, n, idf)))
    owner, shingle, weight = (np.concatenate(x) for x in zip(*sides))
    order = np.lexsort((shingle, owner))
    owner, shingle, weight = owner[order], shingle[order], weight[order]
    both = np.flatnonzero((owner[1:] == owner[:-1]) & (shingle[1:] == shingle[:-1]))

    def jaccard(weight: np.ndarray) -> np.ndarray:
        common = np.bincount(owner[both], np.minimum(weight[both], weight[both + 1]), len(one))
        total = np.bincount(owner, weight, len(one)) - common
        return np.where(total > 0, common / np.where(total > 0, total, 1), 1.0)

    return jaccard(weight), jaccard(np.ones(len(weight)))


def _samples(docs: DataFrame, idf: np.ndarray) -> DataFrame:
    """``doc_id``, ``digest`` of the text, and its bucket keys."""

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                texts = block.column("text")
                keys = bands(texts, idf).astype(np.int64)
                digests = [blake2b(t, digest_size=16).digest() for t in texts.cast(pa.binary()).to_pylist()]
                lists = pa.ListArray.from_arrays(
                    np.arange(0, keys.size + 1, BANDS, dtype=np.int32), pa.array(keys.ravel())
                )
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id"), pa.array(digests, pa.binary()), lists],
                    names=["doc_id", "digest", "keys"],
                )

    return docs.mapInArrow(sample, "doc_id long, digest binary, keys array<long>")


def _buckets(originals: DataFrame) -> DataFrame:
    """``band``, ``key``, ``id`` and ``size`` for the members of every bucket of two or more."""
    members = originals.select(
        F.col("doc_id").alias("id"), F.posexplode("keys").alias("band", "key")
    )
    crowds = members.groupBy("band", "key").agg(F.count("*").alias("size")).filter("size > 1")
    return reliable_checkpoint(members.join(crowds, ["band", "key"]))


def _candidates(shared: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b``: each member of a bucket with its busiest member and with its first."""
    busy = shared.groupBy("id").agg(F.sum("size").alias("company"))
    ranked = shared.join(busy, "id")
    heads = ranked.groupBy("band", "key").agg(
        F.max(F.struct("company", "id")).getField("id").alias("busiest"), F.min("id").alias("first")
    )
    pairs = shared.join(heads, ["band", "key"]).select(
        "id", F.explode(F.array("busiest", "first")).alias("head")
    )
    return pairs.filter("id <> head").select(
        F.greatest("id", "head").alias("a"), F.least("id", "head").alias("b")
    ).distinct()


def _unsettled(shared: DataFrame, linked: DataFrame) -> DataFrame:
    """``doc_id`` of the members of buckets that hold several classes and pairs not yet compared."""
    classed = shared.filter("size > 2").join(linked, "id", "left").select(
        "band", "key", "id", F.coalesce("class_id", "id").alias("class_id")
    )
    mixed = classed.groupBy("band", "key").agg(F.min("class_id").alias("least"), F.max("class_id").alias("most"))
    mixed = mixed.filter("least <> most").select("band", "key")
    return classed.join(mixed, ["band", "key"]).select(F.col("id").alias("doc_id")).distinct()


def _neighbours(docs: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` that follow each other, by id, among the documents that hold a shingle."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                owner, shingle, _ = shingles(block.column("text"))
                least = np.arange(len(owner)) - np.searchsorted(owner, owner) < INDEXED
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shingle[least].view(np.int64)), block.column("doc_id").take(pa.array(owner[least]))],
                    names=["shingle", "id"],
                )

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingle, id = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            shingle = np.append(shingle[-1:], batch.column("shingle").to_numpy())
            id = np.append(id[-1:], batch.column("id").to_numpy())
            next_to = (shingle[1:] == shingle[:-1]) & (id[1:] != id[:-1])
            pairs = pd.DataFrame({"a": id[1:][next_to], "b": id[:-1][next_to]}).drop_duplicates()
            yield pa.RecordBatch.from_pandas(pairs, preserve_index=False)

    # Ranges over both columns spread a shingle that very many documents hold over several tasks.
    held = docs.mapInArrow(index, "shingle long, id long").repartitionByRange("shingle", "id")
    return held.sortWithinPartitions("shingle", "id").mapInArrow(follow, "a long, b long").distinct()


def _left_out(docs: DataFrame, originals: DataFrame, compared: DataFrame) -> DataFrame:
    """Neighbours among ``docs`` that share a bucket and were not ``compared``."""
    keys = originals.join(docs.select("doc_id").distinct(), "doc_id").select("doc_id", "keys")
    one = keys.select(F.col("doc_id").alias("a"), F.col("keys").alias("one"))
    other = keys.select(F.col("doc_id").alias("b"), F.col("keys").alias("other"))
    pairs = _neighbours(docs).join(one, "a").join(other, "b")
    pairs = pairs.filter(F.exists(F.zip_with("one", "other", lambda x, y: x == y), lambda same: same))
    return pairs.select("a", "b").join(compared, ["a", "b"], "left_anti").distinct()


def _verified(pairs: DataFrame, docs: DataFrame, idf: np.ndarray) -> DataFrame:
    """The pairs whose whole texts are similar enough."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "one", "other"):
                weighted, plain = similarities(block.column("one"), block.column("other"), idf)
                near = np.maximum(weighted, plain) >= SIMILARITY
                yield block.select(["a", "b"]).filter(pa.array(near))

    one = docs.select(F.col("doc_id").alias("a"), F.col("text").alias("one"))
    other = docs.select(F.col("doc_id").alias("b"), F.col("text").alias("other"))
    return pairs.join(one, "a").join(other, "b").select("a", "b", "one", "other").mapInArrow(
        verify, "a long, b long"
    )


def duplicate_classes(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``class_id``, the least id among the document's near-duplicates and itself."""
    named = id_and_text(docs)
    idf = rarity(named)
    samples = reliable_checkpoint(_samples(named, idf))
    originals = samples.groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.first("keys").alias("keys"))
    originals = originals.filter("doc_id IS NOT NULL")
    shared = _buckets(originals)
    compared = reliable_checkpoint(_candidates(shared))
    linked = classes(_verified(compared, named, idf))
    again = saved(named.join(_unsettled(shared, linked), "doc_id"), "unsettled-texts")
    more = _verified(_left_out(again, originals, compared), again, idf)
    linked = classes(linked.select(F.col("id").alias("a"), F.col("class_id").alias("b")).unionByName(more))
    least = originals.join(linked, originals["doc_id"] == linked["id"], "left").select(
        "digest", F.coalesce("class_id", "doc_id").alias("class_id")
    )
    return (
        samples.select("doc_id", "digest")
        .join(least, "digest", "left")
        .select("doc_id", F.when(F.col("doc_id").isNotNull(), F.col("class_id")).alias("class_id"))
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each class, that of least id; of rows that repeat an id or have none, the first."""
    # Saved, as the numbers must stay with their rows.
    doc = F.struct(*[docs[c] for c in docs.columns]).alias("doc")
    rows = saved(docs.select(F.monotonically_increasing_id().alias("row"), doc), "numbered-rows")
    found = duplicate_classes(rows.select(F.col("row").alias("doc_id"), "doc.text"))
    found = reliable_checkpoint(found.select(F.col("doc_id").alias("row"), "class_id"))
    place = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), "doc.doc_id", "row")
    kept = found.join(rows.select("row", place.alias("place")), "row")
    kept = kept.groupBy("class_id").agg(F.min("place").alias("first"))
    return rows.join(kept.select("first.row"), "row", "left_semi").select("doc.*")


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return duplicate_classes(read_table(spark, base_dir, "documents"))
