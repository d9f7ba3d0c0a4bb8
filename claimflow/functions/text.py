"""String helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def title_case(col: Column | str) -> Column:
    """Title-case a region name: the first character of each space-separated word upper,
    every other letter lower. Nothing is trimmed, hyphens do not split words and NULL
    stays NULL (Spark's built-in ``initcap``)."""
    return F.initcap(F.col(col) if isinstance(col, str) else col)
