"""What filters cost one another: every order of a set of filters at once.

A document that fails several filters is removed by the first of them, so what
a filter removes depends on its place.  The audit counts, for every order and
step, what the step removes and what it no longer can.

Documents are first counted by the filters that they fail, so all later work is
on small tables.  For one part of the documents those sets are a matrix, 0 where
a filter fails and infinite elsewhere; the orders are a matrix of each filter's
step.  Their min-plus product is the step that removes each set in each order,
and the counts are scattered to those steps.

Words are maximal runs without ASCII white space.  Defined results: a NULL text
is the empty one; a NULL part is the empty string; among equal texts, those with
the least id are the first, and a missing id is less than all others; labels that
are missing count as 0, as do those of a document without an id, and of several
for one document the highest counts; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelgauge.llm.text import SPACE, SPACE_RUN
from labelgauge.sources.tables import read_table

#: Filters on a text alone, and the one on copies of an earlier document.
TEXT_FILTERS = "ABCD"
COPY_FILTER = "E"
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def text_failures(text: Column) -> Column:
    """Bit ``i`` is set when ``text`` fails filter ``i``.

    The filters are: under 200 words; under half of the words distinct; over 3 % of the
    characters A-Z; any of ``#$%&*|``.
    """
    trimmed = F.btrim(text, F.lit(SPACE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE_RUN))
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))

    def failures(words: Column) -> Column:
        tests = (
            F.size(words) < 200,
            100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
            100 * capitals > 3 * F.length(text),
            text.rlike(r"[#$%&*|]"),
        )
        return sum((test.cast("int") * (1 << i) for i, test in enumerate(tests)), F.lit(0))

    # One element, so that the words are split once for both filters on them.
    return F.transform(F.array(words), failures)[0]


def failure_counts(docs: DataFrame, labels: DataFrame, part_col: str = "lang") -> DataFrame:
    """part, failed, good, toxic, n: documents by the set of filters they fail and by label.

    Equal texts meet by their digest, after rows that differ in their id only were
    counted together, so no text has more rows there than there are parts and labels.
    """
    text = F.coalesce("text", F.lit(""))
    checked = docs.select(
        F.col("doc_id").alias("id"),
        F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        text_failures(text).alias("failed"),
    )
    marks = labels.groupBy(F.col("doc_id").alias("id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"),
        F.max((F.col("toxic") == 1).cast("int")).alias("toxic"),
    )
    kind = ["part", "failed", "good", "toxic"]
    marked = checked.join(marks, "id", "left").fillna(0, ["good", "toxic"])
    same_id = marked.groupBy("digest", *kind, "id").agg(F.count("*").alias("n"))
    same_kind = same_id.groupBy("digest", *kind).agg(F.sum("n").alias("n"), F.min(F.struct("id", "n")).alias("first"))
    # A struct orders a missing id before all others.
    least = F.min(F.struct("first.id")).over(Window.partitionBy("digest"))
    n_first = F.when(F.col("first.id").eqNullSafe(least["id"]), F.col("first.n")).otherwise(0)
    counted = same_kind.withColumn("n_first", n_first)
    as_copies = F.struct((F.col("failed") + (1 << len(TEXT_FILTERS))).alias("failed"), (F.col("n") - F.col("n_first")).alias("n"))
    both = F.explode(F.array(F.struct("failed", F.col("n_first").alias("n")), as_copies)).alias("set")
    sets = counted.select("part", "good", "toxic", both).filter("set.n > 0")
    return sets.groupBy("part", "set.failed", "good", "toxic").agg(F.sum("set.n").alias("n"))


def order_counts(failed: np.ndarray, weights: np.ndarray, n_filters: int) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """All orders of the filters, and each count as an array of orders by steps.

    ``failed`` holds sets of filters as bits; ``weights`` has a column of documents, of
    good ones and of toxic ones.
    """
    orders = np.array(list(permutations(range(n_filters))))
    step_of = np.argsort(orders, axis=1)
    fails = failed[:, None] >> np.arange(n_filters) & 1 == 1
    never = n_filters
    removal = np.minimum.reduce(np.where(fails[:, None], step_of, never), axis=2)

    each = np.arange(len(orders))
    lost = np.zeros((3, len(orders), n_filters + 1), np.int64)
    redundant = np.zeros((len(orders), n_filters), np.int64)
    for steps, failing, weight in zip(removal, fails, weights):
        lost[:, each, steps] += weight[:, None]
        for f in np.flatnonzero(failing):
            redundant[each, step_of[:, f]] += weight[0] * (steps < step_of[:, f])
    removed, good, toxic = lost[:, :, :n_filters]
    alone = np.array([weights[failed == 1 << f, 0].sum() for f in range(n_filters)], np.int64)
    in_all_orders = np.array([removed[each, step_of[:, f]].sum() for f in range(n_filters)])
    kept = weights[:, 0].sum() - removed.cumsum(axis=1)
    values = (kept, removed, redundant, alone[orders], good, toxic, in_all_orders[orders])
    return orders, dict(zip(COUNTS, values))


def filter_interactions(sets: DataFrame, filters: Sequence[str]) -> DataFrame:
    """part, filter_order, step (from 1) and the counts of that step, for every order of ``filters``.

    ``sets`` is as ``failure_counts`` returns it, at most a row for each set of filters and
    pair of labels in a part.  ``kept`` remain after the step, which ``removed`` so many;
    ``redundant`` fail its filter but were removed before, ``unique_fails`` fail no other;
    ``good_lost`` and ``toxic_lost`` are the labelled ones among those removed; ``shapley``
    is what the filter removes in all orders together.
    """
    names, n = np.array(list(filters)), len(filters)

    def audit(part: pa.Table) -> pa.Table:
        failed, good, toxic, count = (part.column(c).to_numpy() for c in ("failed", "good", "toxic", "n"))
        orders, counts = order_counts(failed, np.stack([count, count * good, count * toxic], axis=1), n)
        rows = orders.size
        columns = {
            "part": pa.array([part.column("part")[0].as_py()] * rows, pa.string()),
            "filter_order": pa.array(np.repeat(["".join(names[order]) for order in orders], n).tolist(), pa.string()),
            "step": pa.array(np.tile(np.arange(1, n + 1, dtype=np.int32), len(orders))),
        }
        return pa.table(columns | {name: pa.array(values.ravel()) for name, values in counts.items()})

    schema = "part string, filter_order string, step int, " + ", ".join(f"{name} long" for name in COUNTS)
    return sets.groupBy("part").applyInArrow(audit, schema)


def filter_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """The audit of five filters over all documents, by language."""
    sets = failure_counts(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))
    return filter_interactions(sets, TEXT_FILTERS + COPY_FILTER)
