"""Intermediate tables in the cluster's shared folder.

Jobs that read a costly result more than once write it below ``spark.checkpoint.dir`` and read
it back. The written table cuts the lineage, so a lost executor never repeats earlier work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.sources import tables


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh folder of this run and read back."""
    return tables.saved(df, f"llm/{name}")


def broadcast_if_small(df: DataFrame, max_rows: int = 200_000) -> DataFrame:
    """Hint a broadcast when ``df``, of narrow rows, has at most ``max_rows``; else leave the
    join to Spark. The count stops at the bound."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
