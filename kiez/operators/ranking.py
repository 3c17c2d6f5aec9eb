"""Ranks over a whole DataFrame without a single-partition window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kiez.session import cut_lineage

# monotonically_increasing_id: the task's number above, the row's place in it below.
ROW_BITS = 33


def global_rank(df: DataFrame, order: list[str], name: str) -> DataFrame:
    """Add a 1-based rank over all rows by ``order`` (ties keep input order).

    Rows are range-partitioned, sorted and stored once with their task's
    number and their place in it.  Counts and ranks both read that stored
    table, so they agree however Spark merges partitions.  One small row per
    task gives the offsets; no task sees every row.  Joins merge the result.
    """
    placed = (df.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_at", F.monotonically_increasing_id()))
    stored = cut_lineage(placed).withColumn("_task", F.shiftright("_at", ROW_BITS))
    counts = stored.groupBy("_task").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_task", (F.sum("_n").over(Window.orderBy("_task")) - F.col("_n")).alias("_before"))
    row = F.col("_at").bitwiseAND((1 << ROW_BITS) - 1)
    return (stored.join(F.broadcast(offsets), "_task")
            .withColumn(name, F.col("_before") + row + 1)
            .drop("_at", "_task", "_before").hint("merge"))
