"""Joining large tables with figures of their groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, most: int = 100_000) -> DataFrame:
    """``df``, computed once, to be broadcast if it has at most ``most`` (narrow) rows. A key with few
    values then doesn't gather the rows of the other side in few tasks."""
    df = df.checkpoint()
    return F.broadcast(df) if df.count() <= most else df
