"""Totals in order and exact medians over tables of any size.

A window without a partition, or over one large group, would put everything in one task. Here rows
are ranged or binned first, and only the sums of ranges and bins are put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimflow.session import work_path


def _written(df: DataFrame, name: str) -> DataFrame:
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def running_totals(rows: DataFrame, keys: list[str], **values: Column) -> DataFrame:
    """``rows`` with, for each name in ``values``, the sum of that value over all rows before it in
    order of ``keys``, which should tell rows apart. Each task sums a range of them; only the sums of
    ranges meet in one task."""
    own = [value.cast("long").alias(f"own_{name}") for name, value in values.items()]
    ranged = rows.select("*", *own).repartitionByRange(*keys).withColumn("part", F.spark_partition_id())
    ranged = _written(ranged, "ranged")
    before = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy("part").agg(*(F.sum(f"own_{name}").alias(f"sum_{name}") for name in values))
    earlier = [F.coalesce(F.sum(f"sum_{name}").over(before(Window.orderBy("part"))), F.lit(0)).alias(f"part_{name}") for name in values]
    within = before(Window.partitionBy("part").orderBy(*keys))
    totals = [(F.col(f"part_{name}") + F.coalesce(F.sum(f"own_{name}").over(within), F.lit(0))).alias(name) for name in values]
    return ranged.join(F.broadcast(parts.select("part", *earlier)), "part").select(*rows.columns, *totals)


def grouped_median(rows: DataFrame, group: str, value: str, bin_width: int) -> DataFrame:
    """``group``, ``n`` (its rows) and ``median``, the exact median of the whole numbers ``value``; of an
    even number of rows the mean of the two middle ones.

    Equal values count together. Bins of ``bin_width`` are put in order first, and then the values of
    those bins only that hold a middle row, so a group may have any size.
    """
    counts = rows.groupBy(group, value).agg(F.count("*").alias("n")).withColumn("bin", F.floor(F.col(value) / bin_width))
    bins = counts.groupBy(group, "bin").agg(F.sum("n").alias("n"))
    whole = Window.partitionBy(group)
    bins = bins.select(group, "bin", "n", F.sum("n").over(whole).alias("total"), F.sum("n").over(whole.orderBy("bin")).alias("upto"))
    low, high = F.expr("(total + 1) div 2"), F.expr("(total + 2) div 2")
    middle = bins.where((F.col("upto") >= low) & (F.col("upto") - F.col("n") < high)).select(group, "bin", "total", (F.col("upto") - F.col("n")).alias("before"))
    placed = counts.join(middle, [group, "bin"])
    upto = F.col("before") + F.sum("n").over(Window.partitionBy(group, "bin").orderBy(value))
    first = lambda rank: F.min(F.when(F.col("upto") >= rank, F.col(value)))
    return placed.withColumn("upto", upto).groupBy(group).agg(F.first("total").alias("n"), ((first(low) + first(high)) / 2).alias("median"))
