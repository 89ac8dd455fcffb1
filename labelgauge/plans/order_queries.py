"""Order lines as a labelled dataset: can a return be predicted from order and part?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelgauge.operators import measures
from labelgauge.sources.tables import read_table

MISSING = -1.0


def nominal_codes(table: DataFrame, column: str) -> DataFrame:
    """``column`` and ``code``: its distinct values, in code point order, spread evenly over [0, 1]."""
    values = table.select(column).filter(F.col(column).isNotNull()).distinct()
    place = F.row_number().over(Window.orderBy(column)) - 1
    last = F.count(F.lit(1)).over(Window.partitionBy()) - 1
    return values.select(column, F.when(last > 0, place / last).otherwise(0.0).alias("code"))


def order_lines(spark: SparkSession, base: str) -> DataFrame:
    """features and label (the return flag) of every order line; a missing feature is -1."""
    lines, orders, part = (read_table(spark, base, t) for t in ("lineitem", "orders", "part"))
    priority = nominal_codes(orders, "o_orderpriority").withColumnRenamed("code", "priority")
    kind = nominal_codes(part, "p_type").withColumnRenamed("code", "kind")
    orders = orders.join(priority, "o_orderpriority", "left").select("o_orderkey", "o_totalprice", "priority")
    part = part.join(kind, "p_type", "left").select("p_partkey", "p_size", "kind")
    joined = lines.join(orders, F.col("l_orderkey") == F.col("o_orderkey"), "left").join(
        part, F.col("l_partkey") == F.col("p_partkey"), "left"
    )
    features = (
        "l_quantity", "l_extendedprice", "l_discount", "l_tax", "o_totalprice", "priority", "p_size", "kind",
    )
    return joined.select(
        F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(MISSING)) for c in features]).alias("features"),
        F.col("l_returnflag").alias("label"),
    )


def order_lines_measures(spark: SparkSession, base: str) -> DataFrame:
    """The seven classic measures of the order lines, in one row."""
    return measures.classic_measures(order_lines(spark, base))
