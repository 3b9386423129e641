"""Exact grouped medians without gathering a group into one task.

Rows are first counted per (group, value), which folds equal values before the shuffle. The distinct
values of a group are divided into chunks by an integer part of the value, so where a row is counted
depends on the row alone. A chunk's rank offset is the number of rows in the group's earlier chunks;
only the chunks that hold a middle row are ranked inside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def grouped_median(df: DataFrame, keys: list[str], value: str, count_name: str, median_name: str, chunk: float = 24.0) -> DataFrame:
    """Per group of ``keys``: the row count and the exact median of ``value`` (mean of the two middle values).

    Null values are ignored; groups with no non-null value are absent.
    ``chunk`` is the width of value that one task ranks at once.
    """
    by = F.floor(F.col(value) / chunk).cast("bigint")
    counted = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_rows")).withColumn("_chunk", by)
    in_order = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    chunks = (
        counted.groupBy(*keys, "_chunk").agg(F.sum("_rows").alias("_size"))
        .select(*keys, "_chunk", (F.sum("_size").over(in_order) - F.col("_size")).alias("_before"), "_size",
                F.sum("_size").over(Window.partitionBy(*keys)).alias("_n"))
    )
    low, high = F.floor((F.col("_n") + 1) / 2), F.ceil((F.col("_n") + 1) / 2)
    middle = chunks.where((F.col("_before") < high) & (F.col("_before") + F.col("_size") >= low))
    upto = F.col("_before") + F.sum("_rows").over(Window.partitionBy(*keys, "_chunk").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = counted.join(middle, [*keys, "_chunk"]).withColumn("_upto", upto)
    holds = lambda rank: (F.col("_upto") >= rank) & (F.col("_upto") - F.col("_rows") < rank)
    return ranked.groupBy(*keys).agg(
        F.max("_n").cast("bigint").alias(count_name),
        ((F.max(F.when(holds(low), F.col(value))) + F.max(F.when(holds(high), F.col(value)))) / 2).alias(median_name),
    )
