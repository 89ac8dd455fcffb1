"""Quality rules: one threshold table over length, symbol, stop-word and line ratios.

Each rule names a measure of the text and the range a clean document stays
in.  The table is compiled into a single condition, and the measures are
ordinary Spark expressions over the row, so a pass over the documents needs no
shuffle and no user function.

Words are split at ASCII white space.  The stop-word rule is left out for a
document whose ``lang`` names a language without a list.  Defined results: a NULL
or empty text has no words and is rejected; a document without a language is
judged by all rules; repeated rows are judged alike; other columns of
the input are left alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelgauge.llm.text import SPACE, SPACE_RUN
from labelgauge.sources.tables import read_table

#: Frequent short words of English, German, French and Spanish prose; text in
#: capitals throughout holds none of them.
STOP_WORDS = (
    "the of and to in is that for it with as was on are be this from or by an not "
    "der die und das ist den von zu mit sich des auf für nicht ein eine im dem auch "
    "le la les de des et un une du est que dans pour qui par sur pas au avec "
    "el los las del y en que por con una para se su al lo como"
).split()

#: Codes of those languages; prose in another language holds other words.
STOP_WORD_LANGUAGES = ("en", "de", "fr", "es")

#: Rules that always hold: (measure, least, most).
BASE_RULES = (
    ("n_words", 50, None),
    ("repeated_word_share", None, 0.5),
)
#: Rules of the style of clean prose.
STYLE_RULES = (
    ("mean_word_length", 2.0, 15.0),
    ("symbols_per_word", None, 0.1),
    ("exclamations_per_word", None, 0.2),
    ("distinct_stop_words", 2, None),
    ("repeated_line_share", None, 0.5),
)


def _measures(text: Column) -> list[dict[str, Column]]:
    """Measures in steps; a step may use the columns of the steps before it."""
    whole = F.coalesce(text, F.lit(""))
    return [
        {"_text": F.btrim(whole, F.lit(SPACE))},
        {
            "_words": F.when(F.col("_text") == "", F.array().cast("array<string>")).otherwise(
                F.split("_text", SPACE_RUN)
            ),
            "_lines": F.filter(F.split(whole, "\n"), lambda x: F.btrim(x, F.lit(SPACE)) != ""),
        },
        {
            "_hashes": F.transform("_words", lambda w: F.xxhash64(w)),
            "n_words": F.size("_words").cast("long"),
            "_bits": F.length(F.bin(F.size("_words").cast("long"))),
        },
        # A window's hash above its position: equal windows become neighbours when sorted.
        {
            "_windows": F.expr(
                "sort_array(transform(slice(_hashes, 1, greatest(size(_hashes) - 2, 0)), (h, i) -> "
                "shiftleft(xxhash64(h, _hashes[i + 1], _hashes[i + 2]), _bits) | i))"
            ),
        },
        # The inverse of an end value differs from it in every bit.
        {
            "_padded": F.expr(
                "concat(array(~coalesce(get(_windows, 0), 0L)), _windows, "
                "array(~coalesce(get(_windows, size(_windows) - 1), 0L)))"
            ),
            "_position": F.expr("shiftleft(1L, _bits) - 1"),
        },
        {
            "_repeats": F.expr(
                "transform(filter(_windows, (x, i) -> shiftright(x ^ _padded[i], _bits) = 0 "
                "or shiftright(x ^ _padded[i + 2], _bits) = 0), x -> x & _position)"
            )
        },
        {
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": (
                F.length("_text") - F.length(F.regexp_replace("_text", r"[#*$%&|<>]", ""))
            ).cast("long"),
            "n_lines": F.size("_lines").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_repeat_words": F.expr(
                "size(array_distinct(concat(_repeats, transform(_repeats, i -> i + 1), "
                "transform(_repeats, i -> i + 2))))"
            ).cast("long"),
            "_exclamations": F.length("_text") - F.length(F.replace("_text", F.lit("!"), F.lit(""))),
            "distinct_stop_words": F.size(
                F.array_intersect(
                    "_hashes", F.array(*[F.xxhash64(F.lit(w)) for w in sorted(set(STOP_WORDS))])
                )
            ),
        },
    ]


def _ratios() -> dict[str, Column]:
    words = F.greatest("n_words", F.lit(1))
    return {
        "repeated_word_share": F.col("n_repeat_words") / words,
        "mean_word_length": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "exclamations_per_word": F.col("_exclamations") / words,
        "repeated_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
    }


def broken(rules: tuple) -> Column:
    """True when any rule of the table is broken; a rule without a measure does not apply."""
    tests = [F.col(m) < low for m, low, _ in rules if low is not None]
    tests += [F.col(m) > high for m, _, high in rules if high is not None]
    return reduce(lambda a, b: a | b, [F.coalesce(test, F.lit(False)) for test in tests])


def judge(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` as one struct column ``doc``, with the measures, ``base_failed`` and ``kept``."""
    frame = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"))
    for step in _measures(F.col("doc").getField(text_col)):
        frame = frame.withColumns(step)
    frame = frame.withColumns(_ratios())
    if "lang" in docs.columns:
        code = F.lower(F.substring(F.col("doc").getField("lang"), 1, 2))
        has_list = F.coalesce(code.isin(*STOP_WORD_LANGUAGES), F.lit(True))
        frame = frame.withColumn("distinct_stop_words", F.when(has_list, F.col("distinct_stop_words")))
    frame = frame.withColumn("base_failed", broken(BASE_RULES))
    # The row number, always true here, keeps a filter on the verdict above the steps.  Moved
    # below them, it would work out a text's measures anew for each of its words.
    above = F.monotonically_increasing_id() >= 0
    frame = frame.withColumn("kept", ~F.col("base_failed") & ~broken(STYLE_RULES) & above)
    return frame.select("doc", *[c for c in frame.columns if c != "doc" and not c.startswith("_")])


def keep_clean(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that break no rule, columns as they were."""
    return judge(docs, text_col).filter("kept").select("doc.*")


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    judged = judge(read_table(spark, base_dir, "documents").select("doc_id", "lang", "text"))
    return judged.select(
        "doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept",
    )
