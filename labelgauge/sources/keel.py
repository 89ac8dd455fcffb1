"""KEEL datasets: header catalogue, typed reading, validation and encoding.

A KEEL file is a header (``@relation``, ``@attribute``, ``@inputs``,
``@outputs``, ``@data``; ``%`` starts a comment) followed by comma-separated
data lines with ``?`` for a missing value.  Header keywords match as whole
words and names match exactly, so ``@relation cereal`` never becomes an
attribute and an input whose name starts with the class name stays an input.

The header is parsed with Spark expressions into a *catalogue*: one row per
dataset holding per-attribute arrays (names, kinds, ranges, domains, roles)
and the positions of the inputs in ``@inputs`` order.  Data lines are joined
to their dataset's catalogue row (one row per dataset, broadcast once Spark
has measured it) and every field of a line is checked and encoded by one
array expression, so lines are never exploded and regrouped.

Encoding: a ranged number becomes ``(v - min) / (max - min)`` (unclamped,
0.0 when ``max = min``); an unranged number passes through; the i-th of m
nominal values becomes ``i / (m - 1)`` (0.0 when m = 1); the class becomes its
0-based declared position; a missing value becomes -1.0, unscaled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelgauge.plans.lineage import without_failing_sets
from labelgauge.sources.csv_lines import NUMBER, SPACE

KEYWORD = r"^@([A-Za-z]+)"


def _trim(c: Column) -> Column:
    return F.regexp_replace(c, SPACE, "")


def _names(text: Column) -> Column:
    return F.filter(F.transform(F.split(text, ","), _trim), lambda x: F.length(x) > 0)


def _at(name: str, i: Column) -> Column:
    return F.get(F.col(name), i)


def kind(i: Column) -> Column:
    return _at("kinds", i)


def mn(i: Column) -> Column:
    return _at("mins", i)


def mx(i: Column) -> Column:
    return _at("maxs", i)


def dom_size(i: Column) -> Column:
    return F.size(_at("domains", i))


def keel_schema(headers: DataFrame) -> DataFrame:
    """One row per declared attribute: set_id, position, name, kind, min, max, domain, role."""
    h = headers.select("set_id", "line_no", _trim(F.col("line")).alias("line")).filter(
        ~F.col("line").startswith("%") & (F.length("line") > 0)
    )
    kw = F.lower(F.regexp_extract("line", KEYWORD, 1))
    h = h.withColumn("kw", kw)
    attrs = h.filter(F.col("kw") == "attribute")
    rest = F.regexp_extract("line", r"^@[A-Za-z]+\s+\S+\s*(.*)$", 1)
    name = F.regexp_extract("line", r"^@[A-Za-z]+\s+(\S+)", 1)
    attrs = attrs.select("set_id", "line_no", name.alias("name"), _trim(rest).alias("rest"))
    is_nominal = F.col("rest").startswith("{")
    dom_text = F.regexp_extract("rest", r"^\{(.*)\}$", 1)
    domain = F.transform(F.split(dom_text, ","), _trim)
    num_kind = F.lower(F.regexp_extract("rest", r"^([A-Za-z]+)", 1))
    rng = r"\[\s*([^,\]]+?)\s*,\s*([^\]]+?)\s*\]"
    lo = F.regexp_extract("rest", rng, 1)
    hi = F.regexp_extract("rest", rng, 2)
    attrs = attrs.select(
        "set_id",
        "line_no",
        "name",
        F.when(is_nominal, "nominal").otherwise(num_kind).alias("kind"),
        F.when(~is_nominal & (lo != ""), lo.try_cast("double")).alias("min"),
        F.when(~is_nominal & (hi != ""), hi.try_cast("double")).alias("max"),
        F.when(is_nominal, domain).alias("domain"),
    )
    w = Window.partitionBy("set_id").orderBy("line_no")
    attrs = attrs.withColumn("position", (F.row_number().over(w) - 1).cast("int"))
    io_names = h.filter(F.col("kw").isin("inputs", "input", "outputs", "output")).select(
        "set_id",
        F.when(F.col("kw").startswith("input"), "input").otherwise("output").alias("io"),
        F.explode(_names(F.regexp_extract("line", r"^@[A-Za-z]+\s*(.*)$", 1))).alias("name"),
    )
    roles = io_names.groupBy("set_id", "name").agg(
        F.max(F.when(F.col("io") == "output", 1).otherwise(0)).alias("is_out"),
        F.max(F.when(F.col("io") == "input", 1).otherwise(0)).alias("is_in"),
    )
    out = attrs.join(roles, ["set_id", "name"], "left")
    role = F.when(F.col("is_out") == 1, "output").when(F.col("is_in") == 1, "input")
    return out.select(
        "set_id", "position", "name", "kind", "min", "max", "domain", role.alias("role")
    )


def keel_catalog(headers: DataFrame) -> DataFrame:
    """One row per dataset: per-attribute arrays and the feature and class positions."""
    sch = keel_schema(headers)
    h = headers.select("set_id", "line_no", _trim(F.col("line")).alias("line"))
    kw = F.lower(F.regexp_extract("line", KEYWORD, 1))
    inputs = (
        h.filter(kw.isin("inputs", "input"))
        .groupBy("set_id")
        .agg(F.flatten(F.collect_list(_names(F.regexp_extract("line", r"^@[A-Za-z]+\s*(.*)$", 1))))
             .alias("input_names"))
    )
    per_set = sch.groupBy("set_id").agg(
        F.sort_array(
            F.collect_list(F.struct("position", "name", "kind", "min", "max", "domain", "role"))
        ).alias("a")
    )
    cat = per_set.join(inputs, "set_id", "left").select(
        "set_id",
        F.col("a.name").alias("names"),
        F.col("a.kind").alias("kinds"),
        F.col("a.min").alias("mins"),
        F.col("a.max").alias("maxs"),
        F.col("a.domain").alias("domains"),
        F.col("a.role").alias("roles"),
        "input_names",
    )
    input_pos = F.transform(
        F.coalesce(F.col("input_names"), F.array().cast("array<string>")),
        lambda nm: (F.array_position(F.col("names"), nm) - 1).cast("int"),
    )
    out_pos = (F.array_position(F.col("roles"), F.lit("output")) - 1).cast("int")
    return cat.select(
        "set_id", "names", "kinds", "mins", "maxs", "domains", "roles",
        input_pos.alias("input_pos"), out_pos.alias("class_pos"),
        F.size("names").alias("n_attrs"),
    )


def checked_lines(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Data lines with their catalogue and per-field checks.

    Adds ``fields`` (trimmed), ``wrong_count``, ``missing`` (array<boolean>),
    ``nominal_idx`` (0-based declared position or -1), ``unknown_nominal``,
    ``bad_number``, ``n_missing``, ``n_out_of_range`` and ``error``.
    """
    cat = keel_catalog(headers)
    fields = F.transform(F.split(F.col("line"), ",", -1), _trim)
    j = lines.select("set_id", "line_no", fields.alias("fields")).join(cat, "set_id")
    wrong = F.size("fields") != F.col("n_attrs")
    j = j.withColumn("wrong_count", wrong)
    missing = F.transform("fields", lambda x: x == "?")
    nom_idx = F.transform(
        "fields",
        lambda x, i: F.when(
            kind(i) == "nominal",
            F.coalesce(F.array_position(F.get(F.col("domains"), i), x), F.lit(0)) - 1,
        ).otherwise(F.lit(-1)).cast("int"),
    )
    j = j.withColumn("missing", missing).withColumn("nominal_idx", nom_idx)
    unknown = F.exists(
        F.arrays_zip(F.col("fields"), F.col("kinds"), F.col("nominal_idx")),
        lambda z: (z["kinds"] == "nominal") & (z["fields"] != "?") & (z["nominal_idx"] < 0),
    )
    bad_num = F.exists(
        F.arrays_zip(F.col("fields"), F.col("kinds")),
        lambda z: z["kinds"].isin("integer", "real") & (z["fields"] != "?")
        & ~z["fields"].rlike(NUMBER),
    )
    out_rng = F.size(
        F.filter(
            F.arrays_zip(F.col("fields"), F.col("kinds"), F.col("mins"), F.col("maxs")),
            lambda z: z["kinds"].isin("integer", "real") & z["fields"].rlike(NUMBER)
            & z["mins"].isNotNull() & z["maxs"].isNotNull()
            & ((z["fields"].try_cast("double") < z["mins"])
               | (z["fields"].try_cast("double") > z["maxs"])),
        )
    )
    j = j.select(
        "*",
        F.when(~wrong, unknown).otherwise(F.lit(False)).alias("unknown_nominal"),
        F.when(~wrong, bad_num).otherwise(F.lit(False)).alias("bad_number"),
        F.when(~wrong, F.size(F.filter("missing", lambda b: b))).otherwise(0).alias("n_missing"),
        F.when(~wrong, out_rng).otherwise(0).alias("n_out_of_range"),
    )
    error = (
        F.when(F.col("wrong_count"), "wrong_count")
        .when(F.col("unknown_nominal"), "unknown_nominal")
        .when(F.col("bad_number"), "bad_number")
    )
    return j.withColumn("error", error)


def keel_validation(
    headers: DataFrame, lines: DataFrame, checked: DataFrame | None = None
) -> DataFrame:
    """Per KEEL dataset: line counts by error, missing and out-of-range fields, ok.

    ``checked`` (from ``checked_lines``) saves checking the lines again.
    """
    c = checked if checked is not None else checked_lines(headers, lines)
    per_set = c.groupBy("set_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if("wrong_count").alias("n_wrong_count"),
        F.count_if("unknown_nominal").alias("n_unknown_nominal"),
        F.count_if("bad_number").alias("n_bad_number"),
        F.sum("n_missing").alias("n_missing"),
        F.sum("n_out_of_range").alias("n_out_of_range"),
        F.min(F.when(F.col("error").isNotNull(), F.col("line_no"))).alias("first_bad_line"),
    )
    sets = headers.select("set_id").distinct()
    out = sets.join(per_set, "set_id", "left")
    cnt = ["n_lines", "n_wrong_count", "n_unknown_nominal", "n_bad_number", "n_missing",
           "n_out_of_range"]
    return out.select(
        "set_id",
        *[F.coalesce(F.col(x), F.lit(0)).cast("bigint").alias(x) for x in cnt],
        "first_bad_line",
        F.col("first_bad_line").isNull().alias("ok"),
    )


def bad_lines(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Quarantine: set_id, line_no, reason for every line that cannot be encoded."""
    c = checked_lines(headers, lines)
    return c.filter(F.col("error").isNotNull()).select(
        "set_id", "line_no", F.col("error").alias("reason")
    )


STRUCTURAL = ("wrong_count", "bad_number")
ENCODING = ("wrong_count", "unknown_nominal", "bad_number")


def encoded_lines(
    headers: DataFrame, lines: DataFrame, errors=ENCODING, checked: DataFrame | None = None
) -> DataFrame:
    """Lines of datasets without ``errors``, with ``value`` (array<double>) per attribute.

    ``value`` is the encoded field with -1.0 for missing; ``number`` is the
    parsed number of numeric fields; ``scaled`` the range-scaled number.
    """
    c = checked if checked is not None else checked_lines(headers, lines)
    c = without_failing_sets(c, F.col("error").isin(*errors))
    number = F.transform(
        "fields",
        lambda x, i: F.when(kind(i).isin("integer", "real") & (x != "?"), x.try_cast("double")),
    )
    c = c.withColumn("number", number)
    scaled = F.transform(
        "number",
        lambda v, i: F.when(
            mn(i).isNotNull() & mx(i).isNotNull(),
            F.when(mx(i) == mn(i), F.when(v.isNotNull(), F.lit(0.0))).otherwise(
                (v - mn(i)) / (mx(i) - mn(i))
            ),
        ).otherwise(v),
    )
    c = c.withColumn("scaled", scaled)
    value = F.transform(
        "fields",
        lambda x, i: F.when(x == "?", F.lit(-1.0))
        .when(
            (kind(i) == "nominal") & (F.col("class_pos") == i),
            F.get(F.col("nominal_idx"), i).cast("double"),
        )
        .when(
            kind(i) == "nominal",
            F.when(dom_size(i) <= 1, F.lit(0.0)).otherwise(
                F.get(F.col("nominal_idx"), i) / (dom_size(i) - 1)
            ),
        )
        .otherwise(F.get(F.col("scaled"), i)),
    )
    return c.withColumn("value", value)


def to_labeled(encoded: DataFrame) -> DataFrame:
    """set_id, line_no, features (encoded inputs in @inputs order), label (class position)."""
    feats = F.transform("input_pos", lambda p: F.get(F.col("value"), p))
    label = F.get(F.col("value"), F.col("class_pos"))
    return encoded.select("set_id", "line_no", feats.alias("features"), label.alias("label"))


def to_vectors(encoded: DataFrame) -> DataFrame:
    """set_id, line_no, vector: encoded inputs then the class position."""
    feats = F.transform("input_pos", lambda p: F.get(F.col("value"), p))
    label = F.get(F.col("value"), F.col("class_pos"))
    return encoded.select(
        "set_id", "line_no", F.concat(feats, F.array(label)).alias("vector")
    )


def long_fields(encoded: DataFrame) -> DataFrame:
    """One row per (line, attribute) with the attribute's catalogue entries."""
    z = F.arrays_zip(
        F.col("names").alias("name"), F.col("kinds").alias("kind"),
        F.col("roles").alias("role"), F.col("mins").alias("min"), F.col("maxs").alias("max"),
        F.col("fields").alias("text"), *(
            [F.col(c).alias(c) for c in ("number", "scaled", "value") if c in encoded.columns]
        ),
    )
    ex = encoded.select("set_id", "line_no", F.posexplode(z).alias("position", "a"))
    return ex.select("set_id", "line_no", "position", "a.*")
