"""Document fingerprints: a Merkle tree over the paragraphs and sections of a text.

A paragraph is a line, cut after a full stop once it is long.  Paragraphs form
sections that end where a paragraph's own digest says so, so an insertion moves
no border but its own.  A section's digest covers its paragraphs, the root
covers the sections.  Equal roots mean equal texts; where roots differ, the
sections and then the paragraphs that differ locate the edit.

A fingerprint is written as ``root|section:leaf,leaf|section:leaf``: 32
hexadecimal digits for the root, 16 for a section and 8 for a paragraph.  The
likeness of two fingerprints is the share of paragraphs they have in common
(twice the common ones over all distinct ones of both), and 1 for equal roots.

Everything is a Spark expression.  Defined results: a NULL text is the empty
one; the last document is compared with the first; a single document with
itself; rows that repeat an id follow one another in the order of their texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelgauge.llm.text import id_and_text
from labelgauge.plans.lineage import saved
from labelgauge.sources.tables import read_table

#: Up to so many characters, then up to the next full stop, at most twice as many, or a line's end.
PARAGRAPH = r"[^\n]{1,120}[^\n.]{0,120}\.?\n?|\n"
#: Rows that repeat an id, or have none, are told apart by so many characters when ranges are cut.
BORDER = 60


def with_fingerprint(frame: DataFrame, text_col: str, name: str) -> DataFrame:
    """Add the fingerprint of ``text_col`` as ``name`` and its paragraphs' digests as ``name_leaves``."""
    leaves, sections = f"{name}_leaves", f"{name}_sections"
    frame = frame.withColumn(
        leaves, F.transform(F.regexp_extract_all(text_col, F.lit(f"({PARAGRAPH})")), lambda x: F.md5(x))
    )
    # A digest that ends in 0 or 8 closes a section: one in eight.
    marked = F.regexp_replace(F.array_join(leaves, ","), "([08]),", "$1|")
    frame = frame.withColumn(
        sections,
        F.transform(
            F.split(marked, r"\|"),
            lambda x: F.concat(
                F.substring(F.md5(x), 1, 16), F.lit(":"), F.regexp_replace(x, "([0-9a-f]{8})[0-9a-f]{24}", "$1")
            ),
        ),
    )
    root = F.md5(F.concat_ws("|", F.transform(F.split(marked, r"\|"), lambda x: F.md5(x))))
    return frame.withColumn(name, F.concat_ws("|", root, F.array_join(sections, "|"))).drop(sections)


def likeness(a: str, b: str) -> Column:
    """Share of distinct paragraphs that two fingerprints of ``with_fingerprint`` have in common."""
    one, other = F.array_distinct(f"{a}_leaves"), F.array_distinct(f"{b}_leaves")
    common = F.size(F.array_intersect(one, other))
    return F.when(F.col(a) == F.col(b), 1.0).otherwise(2 * common / (F.size(one) + F.size(other)))


def with_next_text(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``next_text``: that of the next id, for the last id that of the first.

    Spark cuts the documents into ranges of about equal size, whatever their
    ids, and numbers them in order.  Within a range the next text is the next
    row's; the last row of a range takes the first text of the range after it.
    """
    ordered = (
        id_and_text(docs)
        .repartitionByRange("doc_id", F.substring("text", 1, BORDER))
        .sortWithinPartitions("doc_id", "text")
    )
    placed = saved(ordered.withColumn("place", F.monotonically_increasing_id()), "documents-in-order")
    # The upper bits of a place name the range, the lower ones count its rows.
    placed = placed.withColumn("stretch", F.shiftright("place", 33))

    starts = saved(placed.filter(F.col("place") % (1 << 33) == 0).select("stretch", "text"), "first-texts")
    everywhere = Window.orderBy("stretch")
    onward = everywhere.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    links = starts.select(
        "stretch",
        F.lead("stretch").over(everywhere).alias("later"),
        F.first("stretch").over(onward).alias("start"),
    ).select(F.col("stretch").alias("before"), F.coalesce("later", "start").alias("stretch"))
    firsts = starts.join(links, "stretch").select(F.col("before").alias("stretch"), F.col("text").alias("first_text"))
    following = F.lead("text").over(Window.partitionBy("stretch").orderBy("place"))
    return (
        placed.withColumn("following", following)
        .join(firsts, "stretch", "left")
        .select("doc_id", "text", F.coalesce("following", "first_text").alias("next_text"))
    )


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of every document and of a copy whose second half is the next one's beginning."""
    pairs = with_next_text(read_table(spark, base_dir, "documents"))
    pairs = pairs.withColumn("n_chars", F.length("text").cast("long"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    pairs = pairs.withColumn(
        "edited",
        F.concat(
            F.substring(F.col("text"), F.lit(1), F.col("n_chars").cast("int") - half),
            F.substring(F.col("next_text"), F.lit(1), half),
        ),
    )
    for text, name in (("text", "own"), ("edited", "changed"), ("next_text", "next")):
        pairs = with_fingerprint(pairs, text, name)
    return pairs.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        F.col("own").alias("fingerprint"),
        F.col("changed").alias("edited_fingerprint"),
        likeness("own", "changed").alias("near_edited"),
        likeness("own", "next").alias("near_next"),
    )
