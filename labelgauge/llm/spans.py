"""Spans found in texts: the shape that finders return, and small helpers around it."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelgauge.llm.text import id_and_text

SPANS = "array<struct<kind string, start long, end long, by_rule boolean>>"
_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("by_rule", pa.bool_())])
)


class Span(NamedTuple):
    """Code points ``start`` to ``end``, the end not included."""

    kind: str
    start: int
    end: int
    by_rule: bool


def merge(ruled: list[Span], learned: list[Span], kinds: tuple[str, ...]) -> list[Span]:
    """All ruled spans, and the learned ones that touch none of them, by start and then kind."""
    added = [s for s in learned if not any(s.start < r.end and r.start < s.end for r in ruled)]
    return sorted(ruled + added, key=lambda s: (s.start, kinds.index(s.kind), s.end))


def find_spans(
    docs: DataFrame,
    may_hold: Callable[[pa.Array], pa.Array],
    find: Callable[[list[str]], list[list[Span]]],
) -> DataFrame:
    """``doc_id`` and ``spans`` of every row; ``find`` sees only texts that ``may_hold`` a span."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            chosen = may_hold(texts)
            found = iter(find(texts.filter(chosen).to_pylist()))
            spans = [[s._asdict() for s in next(found)] if c else [] for c in chosen.to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(spans, _TYPE)], names=["doc_id", "spans"]
            )

    return id_and_text(docs).mapInArrow(search, f"doc_id long, spans {SPANS}")


def snippets(docs: DataFrame, pattern: str, most: int, before: int = 40, length: int = 120) -> list[str]:
    """Text around the first match of ``pattern`` in up to ``most`` documents, chosen by a hash of the id."""
    at = F.regexp_instr("text", F.lit(pattern))
    near = F.substring(F.col("text"), F.greatest(F.lit(1), F.col("at") - before), F.lit(length))
    found = (
        id_and_text(docs)
        .withColumn("at", at)
        .filter("at > 0")
        .select(F.xxhash64("doc_id").alias("place"), near.alias("near"))
        .orderBy("place", "near")
        .limit(most)
    )
    return [r.near for r in found.collect()]


def listed(spans: str, by_rule: bool = False) -> Column:
    """Spans as ``kind:start:end``, joined by commas; all of them or only those found by rule."""
    column = F.filter(spans, lambda s: s["by_rule"]) if by_rule else F.col(spans)
    return F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(spans: str, kind: str) -> Column:
    """How many spans of ``kind`` were found by rule."""
    return F.size(F.filter(spans, lambda s: s["by_rule"] & (s["kind"] == kind))).cast("long")
