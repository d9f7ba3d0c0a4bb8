"""Parsing one CSV line held in a string column, with built-in (JVM) expressions only.

Spark's CSV parser splits the line: a quoted field may hold commas and doubled quotes. Typed cells are checked with strict patterns before
casting; a cell that does not match its type, or is empty, becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, IntegerType, LongType

BOM = "﻿"

# Accepted text of typed cells.
INT_PATTERN = r"^[+-]?[0-9]+$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
AMOUNT_PATTERN = r"^[+-]?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})$"


def strip_line(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, "\r$", "")


def normalize_header(line: Column) -> Column:
    """A header line without a leading byte-order mark and a trailing carriage return."""
    return F.regexp_replace(strip_line(line), f"^{BOM}", "")


def parse_line(line: Column, count: int) -> Column:
    """Struct of ``cells``, the texts of the first ``count`` fields with an empty one as NULL,
    and ``complete``, whether the line has exactly that many fields."""
    names = [f"f{i}" for i in range(count)]
    schema = ", ".join(f"{name} string" for name in [*names, "corrupt"])
    row = F.from_csv(line, schema, {"columnNameOfCorruptRecord": "corrupt", "escape": '"'})
    return F.struct(
        F.array(*(F.nullif(row[name], F.lit("")) for name in names)).alias("cells"),
        row["corrupt"].isNull().alias("complete"),
    )


def cell_text(cell_array: Column, index: int) -> Column:
    """Cell ``index`` (0-based) of an array of cell texts; NULL when missing."""
    return F.get(cell_array, index)


def valid_for(text: Column, data_type: DataType) -> Column:
    """True when non-NULL ``text`` parses as ``data_type`` under the strict rules:
    integers as optional sign and digits, dates as valid yyyy-MM-dd, amounts as a
    decimal with at most 2 places."""
    if isinstance(data_type, (IntegerType, LongType)):
        pattern = INT_PATTERN
    elif isinstance(data_type, DateType):
        pattern = DATE_PATTERN
    elif isinstance(data_type, DecimalType):
        pattern = AMOUNT_PATTERN
    else:
        return F.lit(True)
    return text.rlike(pattern) & text.try_cast(data_type).isNotNull()


def typed_cell(text: Column, data_type: DataType) -> Column:
    """``text`` cast to ``data_type`` when valid, else NULL."""
    if isinstance(data_type, (IntegerType, LongType, DateType, DecimalType)):
        return F.when(valid_for(text, data_type), text.try_cast(data_type))
    return text
