"""Exact k-nearest-neighbour join and the neighbourhood-density measure.

Distances are computed from coordinate differences (never from the
``|a|^2 + |b|^2 - 2ab`` shortcut), so an exact duplicate has distance 0 and is
skipped, as the measures require.  Ties: distances within a relative 1e-12 of
each other are equal and ordered by neighbour id.

Blocks.  Where the reference rows of every dataset fit one block of bounded size, both
sides are dealt into blocks, and each pair of blocks is searched by one task.  Within
a pair, a matrix product gives rough distances with a known error, and only pairs that
may be among the k nearest are measured exactly.

Stored rows.  Of larger datasets, no reference row is copied or moved for the search.
They are stored once, ordered by their distance from one row of the dataset, the pivot.
Tasks take queries that lie at like distances from it and read the reference rows from
the shared checkpoint folder, a bounded number at a time, the likeliest first.  By the
triangle inequality, a row whose distance from the pivot differs from the query's by
more than the k-th distance found so far cannot be nearer, so such rows are neither
compared nor, where they are stored together, read.  What is written grows with the
rows, not with the pairs of blocks.

Boxes.  Rows that are in memory are compared in groups that lie near together, and a
query passes over groups whose box is further away than its k-th distance so far.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as pds
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labelgauge.functions.vectors import euclidean, manhattan
from labelgauge.plans.lineage import saved, scratch_path
from labelgauge.sinks.report_files import opened

#: Rows of a block at most, and numbers in it.
TRAIN_BLOCK = QUERY_BLOCK = 65_536
BLOCK_VALUES = 4_000_000
#: Blocks of reference rows up to which both sides are dealt into blocks; with more, rows would be copied for each.
WHOLE_BLOCKS = 1
#: Bytes of stored reference rows that are read or left out together.
STORED_BYTES = 1 << 20
#: Query and reference rows whose rough distances are held at a time, and numbers of pairs measured at a time.
TILE = (256, 1024)
CHUNK_ELEMENTS = 1_000_000
#: Tasks of a search for each core at most; each takes several pairs of blocks where there are more.
TASKS_PER_CORE = 16
#: Tasks for each core that search stored rows; each reads them anew.
STORED_TASKS = 4
#: Matrix products of larger coordinates could overflow.
LARGEST = 1e140
#: Sums of larger coordinates could overflow in single precision.
FLOAT_LARGEST = 1e30
TIE_TOLERANCE = 1e-12
#: Distances are compared with so much room for rounding before rows are left out.
PRUNING_MARGIN = 1e-9
METRICS = ("euclidean", "manhattan")


def _matrix(col: pa.ChunkedArray, n: int) -> np.ndarray:
    arr = col.combine_chunks() if isinstance(col, pa.ChunkedArray) else col
    flat = arr.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    d = flat.size // n if n else 0
    return flat.reshape(n, d)


def _distances(q: np.ndarray, t: np.ndarray, metric: str) -> np.ndarray:
    """Distance of each row of ``q`` from the same row of ``t``."""
    diff = q - t
    if metric == "manhattan":
        return np.abs(diff).sum(axis=1)
    return np.sqrt(np.einsum("ij,ij->i", diff, diff))


def _estimate(q: np.ndarray, t: np.ndarray, metric: str) -> tuple[Callable[[slice, slice], np.ndarray], np.ndarray]:
    """Rough distances (Euclidean ones squared) of slices of ``q`` and ``t``, and their largest error by query."""
    norm = lambda x: np.sqrt(np.einsum("ij,ij->i", x, x))
    if metric == "euclidean" and max(np.abs(q).max(initial=0), np.abs(t).max(initial=0)) < LARGEST:
        centre = t.mean(axis=0)
        a, b = q - centre, t - centre
        size_a, size_b = norm(a), norm(b)
        rounding = 16 * (q.shape[1] + 8) * np.finfo(float).eps
        error = rounding * (norm(q) + norm(t).max()) * (size_a + size_b.max())
        # |a - b|^2 = -2ab + |a|^2 + |b|^2 as one product
        left = np.column_stack([-2 * a, size_a**2, np.ones(len(a))])
        right = np.column_stack([b, np.ones(len(b)), size_b**2])
        return lambda i, j: left[i] @ right[j].T, error

    centre = t.mean(axis=0) if max(np.abs(q).max(initial=0), np.abs(t).max(initial=0)) < FLOAT_LARGEST else None
    if metric == "manhattan" and centre is not None:
        # Single precision is twice as fast; what it rounds is in the error.
        a, b = q - centre, t - centre
        reach = np.abs(q).sum(axis=1) + np.abs(t).sum(axis=1).max()
        spread = np.abs(a).sum(axis=1) + np.abs(b).sum(axis=1).max()
        rounding = 4 * (q.shape[1] + 4)
        error = rounding * (np.finfo(np.float32).eps * spread + np.finfo(float).eps * reach)
        a, b = a.astype(np.float32), b.astype(np.float32)
    else:
        a, b, error = q, t, np.zeros(len(q))
    columns, others = np.ascontiguousarray(a.T), np.ascontiguousarray(b.T)
    size = np.abs if metric == "manhattan" else np.square

    def summed(i: slice, j: slice) -> np.ndarray:
        total = np.zeros((len(a[i]), len(b[j])), columns.dtype)
        part = np.empty_like(total)
        for x, y in zip(columns[:, i], others[:, j]):
            np.subtract(x[:, None], y, out=part)
            total += size(part, out=part)
        return total

    return summed, error


def _first(row: np.ndarray, order: np.ndarray, distance: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` least distances of each row; those tied with the k-th by least ``order``."""
    at = np.lexsort((distance, row))
    ranked, d = row[at], distance[at]
    last = np.minimum(np.searchsorted(ranked, ranked) + k, np.searchsorted(ranked, ranked, "right")) - 1
    kth = d[last]
    near = d <= kth * (1.0 + TIE_TOLERANCE)
    tied = d >= kth * (1.0 - TIE_TOLERANCE)
    at, tied = at[near], tied[near]
    at = at[np.lexsort((order[at], tied, row[at]))]
    return at[np.arange(at.size) - np.searchsorted(row[at], row[at]) < k]


def _minima(rough: np.ndarray, k: int) -> np.ndarray:
    """The least value of each row (``k`` = 1), or those of strips of its columns."""
    if k == 1:
        return rough.min(axis=1, keepdims=True)
    strips = max(64, 8 * k)
    if rough.shape[1] % strips:
        return rough
    return rough.reshape(len(rough), -1, strips).min(axis=1)


def _kth_bound(rough: np.ndarray, minima: np.ndarray, k: int, error: np.ndarray, skip_identical: bool) -> np.ndarray:
    """No less than the ``k``-th least distance of each row; ``minima`` are those of ``rough``."""
    if skip_identical and (maybe := np.flatnonzero(minima.min(axis=1) <= error)).size:
        minima = minima.copy()
        minima[maybe] = _minima(np.where(rough[maybe] > error[maybe, None], rough[maybe], np.inf), k)
    if minima.shape[1] < k:
        return np.full(len(rough), np.inf)
    return np.partition(minima, k - 1, axis=1)[:, k - 1] + error


def _within(reach: np.ndarray, bound: np.ndarray, lo: float, hi: float, epsilon: float) -> np.ndarray:
    """Queries to which a row between ``lo`` and ``hi`` from the pivot may be nearer than ``bound / (1 + epsilon)``."""
    room = bound / (1 + epsilon)
    room = room + PRUNING_MARGIN * (room + reach)
    # Distances that overflow compare as unknown and leave nothing out.
    return ~((hi < reach - room) | (lo > reach + room))


def _near_together(x: np.ndarray, size: int) -> np.ndarray:
    """An order of the rows of ``x`` in which each run of ``size`` rows lies in a small box."""
    order, parts = np.arange(len(x)), [(0, len(x))]
    while parts:
        start, stop = parts.pop()
        runs = -(-(stop - start) // size)
        if runs < 2:
            continue
        own = order[start:stop]
        inside = x[own]
        # Halves, as the difference of large coordinates could overflow.
        widest = np.argmax(inside.max(axis=0) / 2 - inside.min(axis=0) / 2)
        half = runs // 2 * size
        order[start:stop] = own[np.argpartition(inside[:, widest], half)]
        parts += [(start, start + half), (start + half, stop)]
    return order


def _least_distance(q: np.ndarray, lo: np.ndarray, hi: np.ndarray, metric: str) -> np.ndarray:
    """How far each row of ``q`` is at least from the rows in each of the boxes from ``lo`` to ``hi``."""
    total = np.zeros((len(q), len(lo)))
    for x, least, most in zip(q.T[:, :, None], lo.T, hi.T):
        gap = np.maximum(np.maximum(least - x, x - most), 0)
        total += gap if metric == "manhattan" else gap * gap
    return total if metric == "manhattan" else np.sqrt(total)


def _nearest(
    q: np.ndarray, t: np.ndarray, order: np.ndarray, k: int, metric: str, skip_identical: bool,
    limit: np.ndarray | None = None, reach: tuple[np.ndarray, np.ndarray] | None = None, epsilon: float = 0.0,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query row, reference row and distance of the ``k`` nearest rows of each query, tied ones by least ``order``.

    Rows further than ``limit`` from a query may be left out.  Rows that lie near together
    are compared together, and a query passes over those whose box is too far from it.
    ``reach`` has the distances of ``q`` and ``t`` from one pivot, by which it passes over more.
    """
    asked, there = _near_together(q, TILE[0]), _near_together(t, TILE[1])
    q, t, order = q[asked], t[there], order[there]
    starts = np.arange(0, len(t), TILE[1])
    lo, hi = np.minimum.reduceat(t, starts), np.maximum.reduceat(t, starts)
    if reach is not None:
        away, near = reach[0][asked], reach[1][there]
        inner, outer = np.minimum.reduceat(near, starts), np.maximum.reduceat(near, starts)
    rough, error = _estimate(q, t, metric)
    power = 1 if metric == "manhattan" else 2
    pairs = max(1, CHUNK_ELEMENTS // max(1, q.shape[1]))
    found = []
    for i in range(0, len(q), TILE[0]):
        rows = slice(i, i + TILE[0])
        queries, off = q[rows], error[rows]
        bound = np.full(len(queries), np.inf) if limit is None else limit[asked[rows]] ** power
        least = _least_distance(queries, lo, hi, metric)
        r, c, d = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        for n in np.argsort(least.sum(axis=0), kind="stable"):
            room = bound ** (1 / power)
            may = least[:, n] <= room / (1 + epsilon) * (1 + PRUNING_MARGIN)
            if reach is not None:
                may &= _within(away[rows], room, inner[n], outer[n], epsilon)
            asking = np.flatnonzero(may)
            if not asking.size:
                continue
            j = starts[n]
            tile = rough(i + asking, slice(j, j + TILE[1]))
            minima = _minima(tile, k)
            # Most queries find nothing nearer in most tiles.
            nearer = np.flatnonzero(minima.min(axis=1) <= (bound + off)[asking] * (1 + PRUNING_MARGIN))
            if not nearer.size:
                continue
            asking, tile, minima = asking[nearer], tile[nearer], minima[nearer]
            bound[asking] = np.minimum(bound[asking], _kth_bound(tile, minima, k, off[asking], skip_identical))
            at = np.flatnonzero(tile <= ((bound + off)[asking] * (1 + PRUNING_MARGIN))[:, None])
            for start in range(0, at.size, pairs):
                row, column = np.divmod(at[start:start + pairs], tile.shape[1])
                row = asking[row]
                exact = _distances(queries[row], t[j + column], metric)
                kept = np.isfinite(exact) & ((exact > 0) | (not skip_identical))
                r, c, d = np.append(r, row[kept]), np.append(c, j + column[kept]), np.append(d, exact[kept])
                best = _first(r, order[c], d, k)
                r, c, d = r[best], c[best], d[best]
            furthest = np.zeros(len(queries))
            np.maximum.at(furthest, r, d)
            full = np.bincount(r, minlength=len(queries)) >= k
            bound = np.where(full, np.minimum(bound, furthest**power), bound)
        found.append((asked[i + r], there[c], d))
    return tuple(np.concatenate(x) for x in zip(*found))


def _make_kernel(keys, sides, k, metric, out_schema, skip_identical=True):
    names = [f.name for f in out_schema.fields]
    arrow_schema = pa.schema(
        [(f.name, _arrow_type(f.dataType)) for f in out_schema.fields]
    )

    def kernel(left: pa.Table, right: pa.Table) -> pa.Table:
        if left.num_rows == 0 or right.num_rows == 0:
            return arrow_schema.empty_table()
        tmat = _matrix(left.column("features"), left.num_rows)
        qmat = _matrix(right.column("features"), right.num_rows)
        # An infinite coordinate leaves no finite distance.
        asking = np.flatnonzero(np.isfinite(qmat).all(axis=1))
        there = np.isfinite(tmat).all(axis=1)
        tid = left.column("id").to_numpy()
        order = np.unique(tid, return_inverse=True)[1]
        # Rows that are on the same sides are searched together, and each side takes the best of its parts.
        member = sum(left.column(s).to_numpy(zero_copy_only=False).astype(np.int64) << i for i, s in enumerate(sides))
        parts = []
        for value in np.unique(member[there & (member > 0)]) if asking.size else ():
            rows = np.flatnonzero(there & (member == value))
            r, c, d = _nearest(qmat[asking], tmat[rows], order[rows], k, metric, skip_identical)
            parts.append((np.full(r.size, value), asking[r], rows[c], d))
        if not parts:
            return arrow_schema.empty_table()
        value, r, c, d = (np.concatenate(x) for x in zip(*parts))
        picked = []
        for i in range(len(sides)):
            on = np.flatnonzero(value >> i & 1)
            picked.append(on[_first(r[on], order[c[on]], d[on], k)])
        side = np.repeat(np.arange(len(sides)), [x.size for x in picked])
        at = np.concatenate(picked)
        zeros = pa.array(np.zeros(at.size, dtype=np.int64))
        cols = {kname: pc.take(right.column(kname).combine_chunks().slice(0, 1), zeros) for kname in keys}
        cols["qid"] = right.column("qid").take(pa.array(r[at]))
        cols["side"] = pa.array(np.array(sides, dtype=object)[side], type=pa.string())
        cols["nid"] = left.column("id").take(pa.array(c[at]))
        cols["distance"] = pa.array(d[at], type=pa.float64())
        return pa.table([cols[n] for n in names], schema=arrow_schema)

    return kernel


def _query_blocks(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.Table]:
    """The rows of each dataset in ``batches``, which are ordered by dataset, in tables of bounded size."""

    def by_dataset(held: list[pa.RecordBatch]) -> Iterator[pa.Table]:
        table = pa.Table.from_batches(held).combine_chunks()
        number = table.column("_dataset").to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(number)) + 1), len(number)]
        for start, stop in zip(edges, edges[1:]):
            rows = table.slice(start, stop - start)
            width = len(rows.column("features")[0])
            size = max(1, min(most, BLOCK_VALUES // max(1, width)))
            yield from (rows.slice(i, size) for i in range(0, rows.num_rows, size))

    held, rows, values = [], 0, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        rows, values = rows + batch.num_rows, values + len(batch.column("features").flatten())
        if rows >= most or values >= BLOCK_VALUES:
            yield from by_dataset(held)
            held, rows, values = [], 0, 0
    if held:
        yield from by_dataset(held)


def _stored_search(
    folder, keys, sides, k, metric, out_schema, skip_identical=True, epsilon=0.0,
    train_block=TRAIN_BLOCK, query_block=QUERY_BLOCK, by_label=False,
):
    """A function for ``mapInArrow`` that searches the reference rows stored in ``folder``.

    ``sides`` are columns of the stored rows or, ``by_label``, the rows with the query's
    own label and those with another.
    """
    arrow_schema = pa.schema([(f.name, _arrow_type(f.dataType)) for f in out_schema.fields])
    columns = ["id", "features", "_reach", *(["label"] if by_label else sides)]

    def stored_parts(store: pds.Dataset, number: int, reach: np.ndarray) -> list[tuple[float, float, pds.Fragment]]:
        """Least and largest distance from the pivot of the parts that hold a dataset, those around ``reach`` first."""
        parts = []
        for file in store.get_fragments():
            for part in file.split_by_row_group(pds.field("_dataset") == number, store.schema):
                span = part.row_groups[0].statistics.get("_reach", {"min": -np.inf, "max": np.inf})
                parts.append((span["min"], span["max"], part))
        return sorted(parts, key=lambda p: (max(p[0] - reach[-1], reach[0] - p[1], 0.0), p[0]))

    def pairings(queries: pa.Table, refs: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, list[int]]]:
        """Queries and reference rows that are compared together, and the sides those rows are on."""
        if by_label:
            for label in pc.unique(queries.column("label")):
                asking, same = (pc.equal(x.column("label"), label).to_numpy() for x in (queries, refs))
                yield np.flatnonzero(asking), np.flatnonzero(same), [0]
                yield np.flatnonzero(asking), np.flatnonzero(~same), [1]
            return
        member = sum(refs.column(s).to_numpy().astype(np.int64) << i for i, s in enumerate(sides))
        for value in np.unique(member[member > 0]):
            on = [i for i in range(len(sides)) if value >> i & 1]
            yield np.arange(queries.num_rows), np.flatnonzero(member == value), on

    def search(store: pds.Dataset, queries: pa.Table) -> pa.Table:
        q, at = _matrix(queries.column("features"), queries.num_rows), queries.column("_reach").to_numpy()
        number = queries.column("_dataset")[0].as_py()
        most = min(train_block, BLOCK_VALUES // max(1, q.shape[1]))
        kth = np.full((len(sides), len(q)), np.inf)
        rows, distances = ([np.zeros(0, kind) for _ in sides] for kind in (np.int64, float))
        ids = [pa.array([], arrow_schema.field("nid").type) for _ in sides]

        def compare(parts: list[pa.Table]) -> None:
            refs = pa.concat_tables(parts).sort_by("_reach").combine_chunks()
            t, near = _matrix(refs.column("features"), refs.num_rows), refs.column("_reach").to_numpy()
            nid = refs.column("id").combine_chunks().cast(arrow_schema.field("nid").type)
            order = np.unique(nid.to_numpy(zero_copy_only=False), return_inverse=True)[1]
            # Each side takes the best of its parts.
            for asking, there, own in pairings(queries, refs):
                if not there.size:
                    continue
                r, c, d = _nearest(
                    q[asking], t[there], order[there], k, metric, skip_identical,
                    kth[own].max(axis=0)[asking], (at[asking], near[there]), epsilon,
                )
                r, c = asking[r], there[c]
                for i in own:
                    row, distance = np.append(rows[i], r), np.append(distances[i], d)
                    found = pa.concat_arrays([ids[i], nid.take(pa.array(c))])
                    best = _first(row, np.unique(found.to_numpy(zero_copy_only=False), return_inverse=True)[1], distance, k)
                    rows[i], distances[i], ids[i] = row[best], distance[best], found.take(pa.array(best))
                    furthest = np.zeros(len(q))
                    np.maximum.at(furthest, rows[i], distances[i])
                    kth[i] = np.where(np.bincount(rows[i], minlength=len(q)) >= k, furthest, np.inf)

        held, n = [], 0
        for lo, hi, part in stored_parts(store, number, at):
            if not _within(at, kth.max(axis=0), lo, hi, epsilon).any():
                continue
            held.append(part.to_table(columns=columns, filter=pds.field("_dataset") == number, schema=store.schema))
            n += held[-1].num_rows
            if n >= most:
                compare(held)
                held, n = [], 0
        if n:
            compare(held)
        row = pa.array(np.concatenate(rows))
        cols = {name: queries.column(name).take(row) for name in (*keys, "qid")}
        cols["side"] = pa.array(np.repeat(np.array(sides, dtype=object), [len(r) for r in rows]), type=pa.string())
        cols["nid"], cols["distance"] = pa.concat_arrays(ids), pa.array(np.concatenate(distances))
        return pa.table([cols[f.name] for f in out_schema.fields], schema=arrow_schema)

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = opened(folder)
        store = pds.dataset(path, filesystem=files, format="parquet")
        for queries in _query_blocks(batches, query_block):
            yield from search(store, queries).to_batches()

    return kernel


def _arrow_type(dt: T.DataType) -> pa.DataType:
    mapping = {
        T.LongType: pa.int64(), T.IntegerType: pa.int32(), T.StringType: pa.string(),
        T.DoubleType: pa.float64(), T.DateType: pa.date32(), T.ShortType: pa.int16(),
    }
    for cls, at in mapping.items():
        if isinstance(dt, cls):
            return at
    raise TypeError(f"unsupported key type {dt}")


def _join_keys(a: DataFrame, b: DataFrame, keys: list[str]) -> DataFrame:
    return a.join(b, keys) if keys else a.crossJoin(b)


def cell_plan(train: DataFrame, queries: DataFrame, keys: list[str],
              train_block: int, query_block: int) -> DataFrame:
    """keys, t_rows, q_rows, tb, qb: rows of a block at most and number of blocks of each side."""
    nt = train.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_t"), F.max(F.size("features")).alias("width"))
    nq = queries.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_q"))
    fitting = F.greatest(F.lit(1), F.floor(F.lit(BLOCK_VALUES) / F.greatest(F.lit(1), F.col("width"))))
    both = _join_keys(nt, nq, keys).withColumns(
        {"t_rows": F.least(F.lit(train_block), fitting), "q_rows": F.least(F.lit(query_block), fitting)}
    )
    return both.select(
        *keys, "t_rows", "q_rows",
        F.ceil(F.col("n_t") / F.col("t_rows")).cast("int").alias("tb"),
        F.ceil(F.col("n_q") / F.col("q_rows")).cast("int").alias("qb"),
    )


def blocked_sides(
    train: DataFrame, queries: DataFrame, keys: list[str], plan: DataFrame
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Both sides with block columns: every reference row meets every query row of its key
    in exactly one (qblock, tblock) cell.  ``plan`` is that of ``cell_plan``.
    """
    plan = plan.select(*keys, "tb", "qb")
    t = _join_keys(train, plan, keys)
    t = t.withColumn("tblock", F.pmod(F.xxhash64("id"), F.col("tb")).cast("int")).withColumn(
        "qblock", F.explode(F.sequence(F.lit(0), F.col("qb") - 1))
    ).drop("tb", "qb")
    q = _join_keys(queries, plan, keys)
    q = q.withColumn("qblock", F.pmod(F.xxhash64("qid"), F.col("qb")).cast("int")).withColumn(
        "tblock", F.explode(F.sequence(F.lit(0), F.col("tb") - 1))
    ).drop("tb", "qb")
    # Fresh column identities: both sides often derive from one frame.
    t = t.select(*[F.col(c).alias(c) for c in t.columns])
    q = q.select(*[F.col(c).alias(c) for c in q.columns])
    return t, q, [*keys, "qblock", "tblock"]


def _finite() -> Column:
    """Whether a row can be at a finite distance from another."""
    return F.forall("features", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))


def _reach(metric: str) -> Column:
    return (euclidean if metric == "euclidean" else manhattan)("features", "_pivot").alias("_reach")


def _pivots(rows: DataFrame, keys: list[str]) -> DataFrame:
    """keys, pivot, dataset: one of the ``rows`` of each dataset, and a number for the dataset."""
    pivots = rows.groupBy(*keys).agg(F.min_by("features", F.xxhash64("features")).alias("_pivot"))
    return saved(pivots.withColumn("_dataset", F.monotonically_increasing_id()), "pivots")


def _stored_rows(rows: DataFrame, pivots: DataFrame, keys: list[str], more: list[str], metric: str) -> tuple[str, DataFrame]:
    """Stores keys, id, features, the columns ``more``, dataset and reach in the order that the search reads them in."""
    folder = scratch_path(rows.sparkSession, "reference-rows")
    placed = rows.filter(_finite()).join(pivots, keys).select(*keys, "id", "features", *more, "_dataset", _reach(metric))
    placed.sortWithinPartitions("_dataset", "_reach").write.option("parquet.block.size", STORED_BYTES).parquet(folder)
    return folder, rows.sparkSession.read.parquet(folder)


def _candidate_schema(rows: DataFrame, keys: list[str], qid: T.DataType) -> T.StructType:
    return T.StructType(
        [rows.schema[name] for name in keys]
        + [
            T.StructField("qid", qid),
            T.StructField("side", T.StringType()),
            T.StructField("nid", rows.schema["id"].dataType),
            T.StructField("distance", T.DoubleType()),
        ]
    )


def nearest_by_label(points: DataFrame, keys: Sequence[str], metric: str = "euclidean") -> DataFrame:
    """keys, qid, side, nid, distance: each point's nearest row with its own label and with any other.

    ``points`` (keys, id, features, label) is a stored table.  The points ask as they
    are stored, so none is moved.
    """
    keys, sides = list(keys), ["own", "other"]
    folder, rows = _stored_rows(points, _pivots(points.filter(_finite()), keys), keys, ["label"], metric)
    out_schema = _candidate_schema(rows, keys, rows.schema["id"].dataType)
    asking = rows.withColumnRenamed("id", "qid").sortWithinPartitions("_dataset", "_reach")
    search = _stored_search(folder, keys, sides, 1, metric, out_schema, by_label=True)
    return saved(asking.mapInArrow(search, out_schema), "candidates")


def knn_candidates(
    train: DataFrame,
    queries: DataFrame,
    keys: Sequence[str] = (),
    k: int = 1,
    metric: str = "euclidean",
    sides: Sequence[str] | None = None,
    train_block: int = TRAIN_BLOCK,
    query_block: int = QUERY_BLOCK,
    skip_identical: bool = True,
    epsilon: float = 0.0,
    whole_blocks: int = WHOLE_BLOCKS,
) -> DataFrame:
    """keys, qid, side, nid, distance: each query's local top-k per cell and side.

    ``train`` has keys, ``id``, ``features`` and one boolean column per name in
    ``sides`` (rows of that side); ``queries`` has keys, ``qid``, ``features``.
    Zero distances (exact duplicates) are never candidates unless
    ``skip_identical`` is False.  With ``epsilon``, each distance is at most
    ``1 + epsilon`` times the exact one at its rank, and fewer rows are compared.
    """
    if metric not in METRICS:
        raise ValueError(f"unknown metric {metric!r}; expected one of {METRICS}")
    keys = list(keys)
    if sides is None:
        train = train.withColumn("all", F.lit(True))
        sides = ["all"]
    sides = list(sides)
    if not keys:
        one = F.lit(0)
        found = knn_candidates(
            train.withColumn("_one", one), queries.withColumn("_one", one), ["_one"], k, metric, sides,
            train_block, query_block, skip_identical, epsilon, whole_blocks,
        )
        return found.drop("_one")
    # Saved, as both sides are counted before they are searched.
    queries = saved(queries.select(*keys, "qid", "features").filter(_finite()), "query-rows")
    pivots = _pivots(queries, keys)
    folder, train = _stored_rows(train, pivots, keys, sides, metric)
    out_schema = _candidate_schema(train, keys, queries.schema["qid"].dataType)
    kernel = _make_kernel(keys, sides, k, metric, out_schema, skip_identical)

    def search(t: DataFrame, q: DataFrame, cell: list[str], blocks: int) -> DataFrame:
        # Small blocks can hold much work, so tasks are not merged by their size.
        tasks = min(max(1, blocks), TASKS_PER_CORE * train.sparkSession.sparkContext.defaultParallelism)
        t, q = t.repartition(tasks, *cell), q.repartition(tasks, *cell)
        return t.groupBy(*cell).cogroup(q.groupBy(*cell)).applyInArrow(kernel, out_schema)

    plan = saved(cell_plan(train, queries, keys, train_block, query_block), "block-plan")
    most, blocks = plan.agg(F.max("tb"), F.sum(F.col("tb").cast("long") * F.col("qb"))).first()
    if (most or 0) <= whole_blocks:
        rows = train.select(*keys, "id", "features", *sides)
        return search(*blocked_sides(rows, queries, keys, plan), blocks or 0)
    search_stored = _stored_search(
        folder, keys, sides, k, metric, out_schema, skip_identical, epsilon, train_block, query_block
    )
    asking = queries.join(pivots, keys).select(*keys, "qid", "features", "_dataset", _reach(metric))
    tasks = max(STORED_TASKS * train.sparkSession.sparkContext.defaultParallelism, -(-queries.count() // query_block))
    # The last column parts queries that lie at the same distance from the pivot.
    ranges = asking.repartitionByRange(tasks, "_dataset", "_reach", F.xxhash64("qid"))
    return saved(ranges.sortWithinPartitions("_dataset", "_reach").mapInArrow(search_stored, out_schema), "candidates")


def _expr_candidates(train, queries, keys, metric, sides):
    keys = list(keys)
    if sides is None:
        train = train.withColumn("all", F.lit(True))
        sides = ["all"]
    t = train.select(*keys, "id", F.col("features").alias("tf"), *sides)
    q = queries.select(*keys, "qid", F.col("features").alias("qf"))
    pairs = _join_keys(q, t, keys)
    dist = euclidean("qf", "tf") if metric == "euclidean" else manhattan("qf", "tf")
    pairs = pairs.withColumn("distance", dist).filter(F.col("distance") > 0)
    side_rows = [
        pairs.filter(F.col(s)).select(*keys, "qid", F.lit(s).alias("side"),
                                     F.col("id").alias("nid"), "distance")
        for s in sides
    ]
    out = side_rows[0]
    for r in side_rows[1:]:
        out = out.unionByName(r)
    return out


def rank_candidates(cands: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
    """keys, qid, side, rank, nid, distance for the first k neighbours.

    Distances within a relative ``TIE_TOLERANCE`` of the previous one join its
    tie group; a tie group is ordered by neighbour id.
    """
    part = [*keys, "qid", "side"]
    w = Window.partitionBy(*part).orderBy("distance", "nid")
    prev = F.lag("distance").over(w)
    new_group = F.when(
        prev.isNull() | (F.col("distance") > prev * F.lit(1.0 + TIE_TOLERANCE)), 1
    ).otherwise(0)
    g = cands.withColumn("new_group", new_group).withColumn(
        "tie_group", F.sum("new_group").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    w2 = Window.partitionBy(*part).orderBy("tie_group", "nid")
    return (
        g.withColumn("rank", F.row_number().over(w2).cast("int"))
        .filter(F.col("rank") <= k)
        .select(*part, "rank", "nid", "distance")
    )


def knn_join(
    train: DataFrame,
    queries: DataFrame,
    keys: Sequence[str] = (),
    k: int = 1,
    metric: str = "euclidean",
    strategy: str = "blocked",
    sides: Sequence[str] | None = None,
) -> DataFrame:
    """keys, qid, side, rank, nid, distance: the k nearest non-identical neighbours."""
    if strategy == "blocked":
        cands = knn_candidates(train, queries, keys, k, metric, sides)
    elif strategy == "expr":
        cands = _expr_candidates(train, queries, keys, metric, sides)
    else:
        raise ValueError(f"unknown strategy {strategy!r}")
    return rank_candidates(cands, keys, k)


def average_distances(
    ranked: DataFrame, queries: DataFrame, keys: Sequence[str], k: int,
    sides: Sequence[str] = ("all",),
) -> DataFrame:
    """keys, qid, side, n_neighbors, avg_distance (+Infinity with fewer than k).

    Left-joined from every query and side, so none is lost.
    """
    keys = list(keys)
    agg = ranked.filter(F.col("rank") <= k).groupBy(*keys, "qid", "side").agg(
        F.count(F.lit(1)).cast("int").alias("n_neighbors"),
        F.avg("distance").alias("avg_d"),
    )
    side_df = queries.sparkSession.createDataFrame([(s,) for s in sides], "side string")
    base = queries.select(*keys, "qid").crossJoin(side_df)
    j = base.join(agg, [*keys, "qid", "side"], "left")
    n = F.coalesce(F.col("n_neighbors"), F.lit(0)).cast("int")
    avg = F.when(n < k, F.lit(float("inf"))).otherwise(F.col("avg_d"))
    return j.select(*keys, "qid", "side", n.alias("n_neighbors"), avg.alias("avg_distance"))


def side_distances(
    tagged: DataFrame, keys: Sequence[str] = (), ks: Sequence[int] = (1,),
    metric: str = "euclidean", **search,
) -> DataFrame:
    """keys, qid, k, dist_full, dist_half for every test row and each k.

    ``tagged`` has keys, ``id``, ``features``, ``split`` and ``in_half``.  Test
    rows query the train rows (side ``full``) and the half sample (``half``)
    in a single distance pass: the half sample is a subset of the train rows.
    ``search`` goes to ``knn_candidates``.
    """
    keys = list(keys)
    kmax = max(ks)
    train = tagged.filter(F.col("split") == "train").select(
        *keys, "id", "features", F.lit(True).alias("full"), F.col("in_half").alias("half")
    )
    queries = tagged.filter(F.col("split") == "test").select(
        *keys, F.col("id").alias("qid"), "features"
    )
    cands = knn_candidates(train, queries, keys, kmax, metric, ["full", "half"], **search)
    inf = F.lit(float("inf"))
    if tuple(ks) == (1,):
        # One neighbour per side: a plain minimum, no ranking window.
        best = cands.groupBy(*keys, "qid").agg(
            F.min(F.when(F.col("side") == "full", F.col("distance"))).alias("d_full"),
            F.min(F.when(F.col("side") == "half", F.col("distance"))).alias("d_half"),
        )
        j = queries.select(*keys, "qid").join(best, [*keys, "qid"], "left")
        return j.select(
            *keys, "qid", F.lit(1).alias("k"),
            F.coalesce(F.col("d_full"), inf).alias("dist_full"),
            F.coalesce(F.col("d_half"), inf).alias("dist_half"),
        )
    w = Window.partitionBy(*keys, "qid", "side").orderBy("distance")
    ranked = cands.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= kmax)
    kdf = tagged.sparkSession.createDataFrame([(int(x),) for x in ks], "k int")
    per_k = ranked.crossJoin(kdf).filter(F.col("rank") <= F.col("k"))
    agg = per_k.groupBy(*keys, "qid", "k").agg(
        F.count_if(F.col("side") == "full").alias("n_full"),
        F.avg(F.when(F.col("side") == "full", F.col("distance"))).alias("a_full"),
        F.count_if(F.col("side") == "half").alias("n_half"),
        F.avg(F.when(F.col("side") == "half", F.col("distance"))).alias("a_half"),
    )
    base = queries.select(*keys, "qid").crossJoin(kdf)
    j = base.join(agg, [*keys, "qid", "k"], "left")

    def side(nc, ac):
        return F.when(F.coalesce(F.col(nc), F.lit(0)) < F.col("k"), inf).otherwise(F.col(ac))

    return j.select(
        *keys, "qid", "k",
        side("n_full", "a_full").alias("dist_full"),
        side("n_half", "a_half").alias("dist_half"),
    )


def density_from_distances(dists: DataFrame, keys: Sequence[str], by_k: bool) -> DataFrame:
    """keys[, k], n_test, dist_full, dist_half, nd from per-test-row distances."""
    keys = list(keys)
    grp = [*keys, "k"] if by_k else keys
    agg = dists.groupBy(*grp).agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg("dist_full").alias("dist_full"),
        F.avg("dist_half").alias("dist_half"),
    )
    full = F.col("dist_full")
    nd = F.when(
        full.isNotNull() & (full != 0) & (full != F.lit(float("inf"))),
        F.lit(100.0) * F.abs(full - F.col("dist_half")) / full,
    )
    return agg.withColumn("nd", nd)


def neighborhood_density(
    tagged: DataFrame, keys: Sequence[str] = (), k: int = 1, metric: str = "euclidean", **search
) -> DataFrame:
    """keys, n_test, dist_full, dist_half, nd (absolute percent change).

    Datasets whose rows are all train rows still get a row, with n_test 0 and
    NULL distances.
    """
    keys = list(keys)
    d = side_distances(tagged, keys, (k,), metric, **search)
    dens = density_from_distances(d, keys, by_k=False)
    if not keys:
        return dens
    all_keys = tagged.select(*keys).distinct()
    out = all_keys.join(dens, keys, "left")
    return out.select(
        *keys,
        F.coalesce(F.col("n_test"), F.lit(0)).cast("bigint").alias("n_test"),
        "dist_full", "dist_half", "nd",
    )
