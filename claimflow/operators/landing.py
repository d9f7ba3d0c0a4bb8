"""Delivered CSV files held as lines (``landing_lines``: line_id, source, file_name,
line_no, line): permissive typed reading, quarantine of malformed lines and per-file
reconciliation counts.

Everything is a row-wise expression over the lines plus one small join of each line to
its file's header line, so files of any size spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from claimflow.functions import csvline
from claimflow.schemas import RAW


def classify_lines(lines: DataFrame, source: str) -> DataFrame:
    """The lines of ``source`` with ``text`` (line without trailing CR), ``cells`` (unquoted
    CSV cells), ``complete`` (as many fields as the source has columns) and the flags ``is_header`` (line 1, or equal to the file's header after removing a
    byte-order mark and trailing CR), ``is_repeated_header`` and ``is_blank``.

    Each line is joined to line 1 of its file, one row per file on the small side."""
    lines = lines.filter(F.col("source") == source)
    headers = lines.filter(F.col("line_no") == 1).select(
        F.col("file_name").alias("__file"),
        csvline.normalize_header(F.col("line")).alias("__header"),
    )
    joined = lines.join(headers, lines.file_name == headers.__file, "left")
    normalized = csvline.normalize_header(F.col("line"))
    return joined.select(
        *lines.columns,
        csvline.strip_line(F.col("line")).alias("text"),
        (F.col("line_no") == 1).alias("is_first"),
        # A file may come without its first line; its other lines are then no headers.
        ((F.col("line_no") != 1) & F.coalesce(normalized == F.col("__header"), F.lit(False))).alias("is_repeated_header"),
        (csvline.strip_line(F.col("line")) == "").alias("is_blank"),
    ).withColumn("is_header", F.col("is_first") | F.col("is_repeated_header")) \
     .withColumn("parsed", csvline.parse_line(F.col("text"), len(RAW[source].fields))) \
     .select("*", "parsed.*").drop("parsed")


def _typed_columns(schema: StructType) -> list:
    cols = []
    for i, field in enumerate(schema.fields):
        text = csvline.cell_text(F.col("cells"), i)
        cols.append(csvline.typed_cell(text, field.dataType).alias(field.name))
    return cols


def read_delivered(lines: DataFrame, source: str) -> DataFrame:
    """Typed rows of the delivered files of ``source``: line 1 of each file and blank
    lines are skipped; every other line (a repeated header included) is one row, fields
    bound by position, missing or invalid cells NULL. Adds file_name and line_no."""
    schema = RAW[source]
    classified = classify_lines(lines, source)
    data = classified.filter(~F.col("is_first") & ~F.col("is_blank"))
    return data.select(*_typed_columns(schema), "file_name", "line_no")


def quarantine_reason(schema: StructType) -> F.Column:
    """'field_count' when the line has another number of fields than the schema, else
    'bad_value' when a non-empty cell fails its type, else NULL."""
    bad = F.lit(False)
    for i, field in enumerate(schema.fields):
        if isinstance(field.dataType, StringType):
            continue
        text = csvline.cell_text(F.col("cells"), i)
        bad = bad | (text.isNotNull() & ~csvline.valid_for(text, field.dataType))
    return (
        F.when(~F.col("complete"), F.lit("field_count"))
        .when(bad, F.lit("bad_value"))
    )


def checked_lines(lines: DataFrame) -> DataFrame:
    """Every line of the three raw sources with its classification and, for data lines,
    the quarantine reason (NULL when the line loads). Each source is checked in its own
    branch against its own schema, keeping the generated code per branch small."""
    branches = []
    for source, schema in RAW.items():
        classified = classify_lines(lines, source)
        is_data = ~F.col("is_header") & ~F.col("is_blank")
        branches.append(
            classified.withColumn("is_data", is_data).withColumn(
                "reason", F.when(F.col("is_data"), quarantine_reason(schema))
            )
        )
    out = branches[0]
    for branch in branches[1:]:
        out = out.unionByName(branch)
    return out


def quarantine(lines: DataFrame) -> DataFrame:
    """Malformed data lines: (line_id, source, file_name, line_no, reason)."""
    return checked_lines(lines).filter(F.col("reason").isNotNull()).select(
        "line_id", "source", "file_name", "line_no", "reason"
    )


def sorted_lines(lines: DataFrame, source: str) -> DataFrame:
    """Every line of ``source`` with its typed columns, line_id, file_name, line_no, the reason to
    quarantine it (else NULL) and its ``outcome``: clean, quarantined or skipped (headers and
    blank lines)."""
    classified = classify_lines(lines, source)
    is_data = ~F.col("is_header") & ~F.col("is_blank")
    outcome = F.when(~is_data, "skipped").when(F.col("reason").isNotNull(), "quarantined").otherwise("clean")
    return classified.withColumn("reason", F.when(is_data, quarantine_reason(RAW[source]))).select(
        *_typed_columns(RAW[source]), "line_id", "file_name", "line_no", "reason", outcome.alias("outcome")
    )


def clean_rows(sorted_rows: DataFrame, source: str) -> DataFrame:
    """The typed rows of ``sorted_lines`` that load, with file_name and line_no."""
    return sorted_rows.filter("outcome = 'clean'").select(*RAW[source].names, "file_name", "line_no")


def loadable_rows(lines: DataFrame, source: str) -> DataFrame:
    """Typed rows of the data lines of ``source`` that are neither headers, blank nor
    quarantined, with file_name and line_no."""
    return clean_rows(sorted_lines(lines, source), source)


def file_audit(lines: DataFrame) -> DataFrame:
    """Per file: source, total/header/blank/data/quarantined line counts, whether line 1
    starts with a byte-order mark and the number of lines ending in a carriage return."""
    checked = checked_lines(lines)
    return checked.groupBy("file_name").agg(
        F.first("source").alias("source"),
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if("is_header").cast("long").alias("header_lines"),
        F.count_if(F.col("is_blank") & ~F.col("is_header")).cast("long").alias("blank_lines"),
        F.count_if("is_data").cast("long").alias("data_lines"),
        F.count_if(F.col("reason").isNotNull()).cast("long").alias("quarantined_lines"),
        F.coalesce(
            F.max(F.when(F.col("line_no") == 1, F.col("line").startswith(csvline.BOM))), F.lit(False)
        ).alias("has_bom"),
        F.count_if(F.col("line").endswith("\r")).cast("long").alias("crlf_lines"),
    )


def latest_by_key(rows: DataFrame, key: str) -> DataFrame:
    """One row per non-NULL ``key``: the one from the greatest file_name, then line_no.
    A max over a struct led by (file_name, line_no), so partial aggregation combines
    each key's versions map-side."""
    payload = [c for c in rows.columns if c not in (key, "file_name", "line_no")]
    best = rows.filter(F.col(key).isNotNull()).groupBy(key).agg(
        F.max(F.struct("file_name", "line_no", *payload)).alias("__w")
    )
    return best.select(key, *[F.col(f"__w.{c}").alias(c) for c in payload])
