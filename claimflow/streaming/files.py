"""Streaming ingestion of delivered claim CSV files from a watched folder.

New files are read line by line, a large one by several tasks, and parsed with the same
permissive rules as the batch reader of delivered lines. The checkpoint records processed
files and a micro-batch that is repeated replaces its own output, so a restart neither skips
nor repeats a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimflow.operators import landing
from claimflow.session import work_path
from claimflow.sources.changes import BatchTable
from claimflow.streaming.events import run_query


def read_line_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of new files in ``folder``: ``line``, ``file_name`` and ``split``, the byte at which the
    part of the file begins that the line was read with."""
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder).select(F.col("value").alias("line"), "_metadata.file_name", F.col("_metadata.file_block_start").alias("split"))


def numbered_lines(lines: DataFrame) -> DataFrame:
    """``lines`` of whole files, as scanned, with ``line_no`` in the file from 1.

    A split is read in order by one task, so its lines are numbered there; the lines of earlier
    splits come on top. Only one row for each split is put in order."""
    spark = lines.sparkSession
    path = work_path(spark, "numbered_lines")
    lines.withColumn("at", F.monotonically_increasing_id()).write.parquet(path)
    scanned = spark.read.schema(f"{_ddl(lines)}, at long").parquet(path)
    splits = scanned.groupBy("file_name", "split").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("file_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("file_name", "split", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    return scanned.join(splits, ["file_name", "split"]).select("file_name", (F.col("at") + F.col("shift") + 1).alias("line_no"), "line")


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in df.schema)


def claim_files_ingest_job(spark: SparkSession, folder: str, out: str, checkpoint: str,
                           trigger: dict | None = None, max_files_per_trigger: int | None = None) -> BatchTable:
    """Append the typed rows of every new claim file in ``folder`` to the table below ``out``."""
    table = BatchTable(spark, out)

    def load(batch: DataFrame, batch_id: int) -> None:
        lines = numbered_lines(batch).select(F.lit(None).cast("long").alias("line_id"), F.lit("claims").alias("source"), "file_name", "line_no", "line")
        table.append(landing.read_delivered(lines, "claims"), batch_id)

    run_query(read_line_stream(spark, folder, max_files_per_trigger).writeStream.foreachBatch(load), checkpoint, trigger)
    return table
