"""Class-overlap region: bounds, per-feature efficiency, filter and greedy order.

The overlap interval of feature j is the range every class covers:
``lo_j = max_i min_ij`` and ``hi_j = min_i max_ij``; a row is inside on j when
``lo_j < x_j < hi_j`` (open interval).  Bounds come from the small class
statistics table; the row pass joins each row to its dataset's bound arrays
(one row per dataset, so Spark's adaptive planner broadcasts it once it has
measured it) and evaluates all features of a row in one array expression.

``zero_floor=True`` reproduces the historical variant whose running maxima
start at 0, so ``lo_j`` and the range top are never negative.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

INF = float("inf")


def feature_summary(
    cfs: DataFrame, keys: Sequence[str] = (), zero_floor: bool = False
) -> DataFrame:
    """Per (keys, feature): n, mean, lo, hi, range_min, range_max, between_ss, within_ss, ratio.

    ``ratio`` is the Fisher ratio between_ss / within_ss: NULL for a constant
    feature, +Infinity when within_ss = 0 < between_ss.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys, "feature")
    with_mean = cfs.withColumn(
        "mean_all", F.sum(F.col("n") * F.col("mean")).over(w) / F.sum("n").over(w)
    )
    dev = F.col("mean") - F.col("mean_all")
    s = with_mean.groupBy(*keys, "feature").agg(
        F.sum("n").alias("n"),
        F.first("mean_all").alias("mean"),
        F.max("min").alias("lo"),
        F.min("max").alias("hi"),
        F.min("min").alias("range_min"),
        F.max("max").alias("range_max"),
        F.sum(F.col("n") * dev * dev).alias("between_ss"),
        F.sum(F.col("n") * F.col("variance")).alias("within_ss"),
    )
    if zero_floor:
        s = s.withColumn("lo", F.greatest(F.col("lo"), F.lit(0.0))).withColumn(
            "range_max", F.greatest(F.col("range_max"), F.lit(0.0))
        )
    ratio = (
        F.when(F.col("range_min") == F.col("range_max"), F.lit(None).cast("double"))
        .when(F.col("within_ss") == 0, F.lit(INF))
        .otherwise(F.try_divide(F.col("between_ss"), F.col("within_ss")))
    )
    return s.withColumn("ratio", ratio)


def overlap_bounds(
    cfs: DataFrame, keys: Sequence[str] = (), zero_floor: bool = False
) -> DataFrame:
    """keys, feature, lo, hi, range_min, range_max."""
    return feature_summary(cfs, keys, zero_floor).select(
        *keys, "feature", "lo", "hi", "range_min", "range_max"
    )


def bound_arrays(summary: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """One row per dataset: keys, lo_arr, hi_arr (indexed by feature)."""
    keys = list(keys)
    b = summary.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("feature", "lo", "hi"))).alias("b")
    )
    return b.select(*keys, F.col("b.lo").alias("lo_arr"), F.col("b.hi").alias("hi_arr"))


def _join_bounds(df: DataFrame, bounds: DataFrame, keys: Sequence[str]) -> DataFrame:
    keys = list(keys)
    if keys:
        return df.join(bounds, keys)
    return df.crossJoin(bounds)  # a single dataset has exactly one bounds row


def inside_mask(df: DataFrame, bounds: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Adds ``inside`` (array<boolean>): per feature, lo < x < hi."""
    j = _join_bounds(df, bounds, keys)
    inside = F.transform(
        "features",
        lambda x, i: (x > F.get(F.col("lo_arr"), i)) & (x < F.get(F.col("hi_arr"), i)),
    )
    return j.withColumn("inside", inside).drop("lo_arr", "hi_arr")


def overlap_counts(df: DataFrame, bounds: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """keys, pos, n_inside: rows inside on feature ``pos``; ``pos = -1`` is inside on all.

    One scan and one aggregation give every feature's count and the
    all-features count together.
    """
    keys = list(keys)
    m = inside_mask(df, bounds, keys)
    flags = F.concat(F.array(F.forall("inside", lambda b: b)), F.col("inside"))
    ex = m.select(*keys, F.posexplode(flags).alias("pos", "flag"))
    return ex.groupBy(*keys, (F.col("pos") - 1).cast("int").alias("pos")).agg(
        F.count_if("flag").alias("n_inside"), F.count(F.lit(1)).alias("n")
    )


def feature_efficiency(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """keys, feature, n_overlap, efficiency = (n - n_overlap) / n."""
    c = counts.filter(F.col("pos") >= 0)
    return c.select(
        *keys,
        F.col("pos").alias("feature"),
        F.col("n_inside").alias("n_overlap"),
        ((F.col("n") - F.col("n_inside")) / F.col("n")).alias("efficiency"),
    )


def efficiency_measures(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """keys, f3, f4 from the overlap counts."""
    keys = list(keys)
    share_out = (F.col("n") - F.col("n_inside")) / F.col("n")
    agg = counts.groupBy(*keys).agg(
        F.max(F.when(F.col("pos") >= 0, share_out)).alias("f3"),
        F.max(F.when(F.col("pos") == -1, share_out)).alias("f4"),
    )
    return agg


def overlap_filter(df: DataFrame, bounds: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Rows strictly inside the overlap interval of every feature."""
    m = inside_mask(df, bounds, keys)
    return m.filter(F.forall("inside", lambda b: b)).drop("inside")


def overlap_rows_by_class(
    df: DataFrame, bounds: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """keys, label, n, n_inside, share: rows inside on every feature, per class."""
    keys = list(keys)
    m = inside_mask(df, bounds, keys)
    g = m.groupBy(*keys, "label").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.forall("inside", lambda b: b)).alias("n_inside"),
    )
    return g.withColumn("share", F.col("n_inside") / F.col("n"))


def _checkpointed(df: DataFrame) -> DataFrame:
    from labelgauge.plans.lineage import reliable_checkpoint

    return reliable_checkpoint(df)


LOCAL_LIMIT = 200_000


def _finish_greedy(pdf):
    """The remaining greedy steps of one dataset whose folded state fits one task."""
    import numpy as np
    import pandas as pd

    inside = np.stack([np.asarray(x, dtype=bool) for x in pdf["inside"]])
    w = pdf["cnt"].to_numpy(dtype=np.int64)
    used = set(int(u) for u in pdf["used"].iloc[0])
    n_total = int(pdf["n_total"].iloc[0])
    d = int(pdf["d"].iloc[0])
    key_vals = {c: pdf[c].iloc[0] for c in pdf.columns if c.startswith("k_")}
    out = []
    while True:
        step = len(used) + 1
        before = int(w.sum())
        free = [j for j in range(d) if j not in used]
        kept = {j: int(w[inside[:, j]].sum()) for j in free}
        best = min(free, key=lambda j: (kept[j], j))
        out.append((step, best, kept[best]))
        stalled = kept[best] == before and step < d
        if stalled and kept[best] > 0:
            rest = sorted(j for j in free if j != best)
            out.extend((step + 1 + i, j, kept[best]) for i, j in enumerate(rest))
        if kept[best] == 0 or step >= d or stalled:
            break
        rows = inside[:, best]
        inside, w = inside[rows], w[rows]
        used.add(best)
    res = pd.DataFrame(out, columns=["step", "feature", "n_remaining"])
    for c, v in key_vals.items():
        res[c] = v
    res["n_total"] = n_total
    return res


def rows_by_feature(masks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """keys, feature, kept, before: rows inside on each feature and all rows of ``masks`` (keys, inside, cnt).

    Every column is a number, so tasks add the rows up as they read them and sort none.
    """
    flags = masks.select(*keys, "cnt", F.posexplode("inside").alias("feature", "flag"))
    return flags.groupBy(*keys, "feature").agg(
        F.sum(F.when(F.col("flag"), F.col("cnt")).otherwise(0)).alias("kept"), F.sum("cnt").alias("before")
    )


def greedy_feature_order(
    df: DataFrame,
    bounds: DataFrame,
    keys: Sequence[str] = (),
    local_limit: int = LOCAL_LIMIT,
) -> DataFrame:
    """keys, step, feature, n_remaining, efficiency: greedy choice of separating features.

    Rows are first folded into (keys, inside mask, count): rows with the same
    mask behave identically, so every round works on the folded table.  Each
    round is one aggregation over the remaining masks; it picks per dataset
    the remaining feature with the fewest rows still inside (lowest index on
    ties) and keeps only those rows.  A dataset stops after the step that
    empties its rows or uses its last feature.  Once no remaining feature
    removes a row, all later steps are known (the remaining features in index
    order, count unchanged), so the loop ends without walking every feature
    of wide datasets.

    The rounds run as distributed jobs while a dataset's folded state is
    large; once it holds at most ``local_limit`` masks (rounds shrink it
    fast) the dataset's remaining rounds run in one task, so a wide dataset
    does not pay one Spark job per feature.  What a round knows of a dataset
    as a whole stands in a table of its own, one row per dataset, so that
    masks are only counted.  Each round's state is checkpointed to cut lineage.
    """
    keys = list(keys)
    if not keys:
        one = df.withColumn("_one", F.lit(0))
        b = bounds.withColumn("_one", F.lit(0))
        out = greedy_feature_order(one, b, ["_one"], local_limit)
        return out.drop("_one")
    state = _checkpointed(
        inside_mask(df, bounds, keys)
        .groupBy(*keys, "inside")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    sets = state.groupBy(*keys).agg(
        F.sum("cnt").alias("n_total"), F.max(F.size("inside")).alias("d")
    ).withColumn("used", F.array().cast("array<int>"))
    wk = Window.partitionBy(*keys)
    results: list[DataFrame] = []
    renamed = {k: f"k_{k}" for k in keys}
    local_schema = T.StructType(
        [T.StructField(renamed[k], state.schema[k].dataType) for k in keys]
        + [T.StructField("step", T.IntegerType()), T.StructField("feature", T.IntegerType()),
           T.StructField("n_remaining", T.LongType()), T.StructField("n_total", T.LongType())]
    )
    while True:
        sizes = state.groupBy(*keys).agg(F.count(F.lit(1)).alias("m"))
        sets = _checkpointed(sets.join(sizes, keys))
        small = F.broadcast(sets.filter(F.col("m") <= local_limit).drop("m"))
        local = state.join(small, keys).select(
            *[F.col(k).alias(renamed[k]) for k in keys], "inside", "cnt", "n_total", "d", "used"
        )
        finished = local.groupBy(*renamed.values()).applyInPandas(_finish_greedy, local_schema)
        results.append(finished.select(
            *[F.col(renamed[k]).alias(k) for k in keys], "step", "feature", "n_remaining",
            "n_total",
        ))
        large = sets.filter(F.col("m") > local_limit).drop("m")
        if not large.take(1):
            break
        state = state.join(F.broadcast(large.select(*keys)), keys, "left_semi")
        free = rows_by_feature(state, keys).join(F.broadcast(large), keys).filter(
            ~F.array_contains(F.col("used"), F.col("feature"))
        )
        best = _checkpointed(
            free.withColumn("rk", F.row_number().over(wk.orderBy("kept", "feature")))
            .filter(F.col("rk") == 1)
            .select(
                *keys, "feature", "kept", "before", "n_total", "d", "used",
                (F.size("used") + 1).alias("step"),
            )
        )
        results.append(
            best.select(*keys, "step", "feature", F.col("kept").alias("n_remaining"), "n_total")
        )
        stalled = (F.col("kept") == F.col("before")) & (F.col("step") < F.col("d"))
        taken = F.array_union(F.col("used"), F.array("feature"))
        rest = F.array_sort(F.array_except(F.sequence(F.lit(0), F.col("d") - 1), taken))
        results.append(
            best.filter(stalled & (F.col("kept") > 0))
            .select(*keys, "step", "kept", "n_total", F.posexplode(rest).alias("i", "feature"))
            .select(
                *keys,
                (F.col("step") + F.col("i") + 1).alias("step"),
                "feature",
                F.col("kept").alias("n_remaining"),
                "n_total",
            )
        )
        active = best.filter((F.col("kept") > 0) & (F.col("step") < F.col("d")) & ~stalled)
        if not active.take(1):
            break
        chosen = F.broadcast(active.select(*keys, F.col("feature").alias("chosen")))
        state = _checkpointed(
            state.join(chosen, keys).filter(F.get(F.col("inside"), F.col("chosen"))).drop("chosen")
        )
        sets = active.select(*keys, "n_total", "d", taken.alias("used"))
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out.select(
        *keys,
        F.col("step").cast("int").alias("step"),
        F.col("feature").cast("int").alias("feature"),
        F.col("n_remaining").cast("bigint").alias("n_remaining"),
        ((F.col("n_total") - F.col("n_remaining")) / F.col("n_total")).alias("efficiency"),
    )
