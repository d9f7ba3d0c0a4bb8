"""Jobs over delivered CSV files held as lines in ``landing_lines``."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.operators import landing
from claimflow.schemas import RAW
from claimflow.session import work_path
from claimflow.sources.tables import read_table


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "landing_lines")


def read_policyholders_csv(spark: SparkSession, base: str) -> DataFrame:
    """Delivered policyholder files as typed rows."""
    return landing.read_delivered(_lines(spark, base), "policyholders")


def read_policies_csv(spark: SparkSession, base: str) -> DataFrame:
    """Delivered policy files as typed rows."""
    return landing.read_delivered(_lines(spark, base), "policies")


def read_claims_csv(spark: SparkSession, base: str) -> DataFrame:
    """Delivered claim files as typed rows."""
    return landing.read_delivered(_lines(spark, base), "claims")


def quarantine_malformed_lines(spark: SparkSession, base: str) -> DataFrame:
    """Split delivered lines into a quarantine table and one table of clean rows per source.

    Returns the quarantine as read back."""
    return split_delivery(_lines(spark, base), work_path(spark, "delivered"))["quarantine"]


def split_delivery(lines: DataFrame, out: str) -> dict[str, DataFrame]:
    """Sort each delivered line once, into clean rows by source and a ``quarantine``, written
    below the new folder ``out`` and read back. Raises when a line is missing there."""
    spark = lines.sparkSession
    written, held = {}, []
    for source in RAW:
        rows = landing.sorted_lines(lines, source)
        rows.write.partitionBy("outcome").parquet(f"{out}/{source}")
        written[source] = spark.read.schema(rows.schema).parquet(f"{out}/{source}")
        held.append(written[source].filter("outcome = 'quarantined'").select(
            "line_id", F.lit(source).alias("source"), "file_name", "line_no", "reason"))
    delivered, total = lines.count(), sum(rows.count() for rows in written.values())
    if total != delivered:
        raise RuntimeError(f"{delivered} lines were delivered, but {total} written to {out}")
    reduce(DataFrame.unionByName, held).write.parquet(f"{out}/quarantine")
    return {"quarantine": spark.read.parquet(f"{out}/quarantine")} | {
        source: landing.clean_rows(rows, source) for source, rows in written.items()
    }


def landing_file_audit(spark: SparkSession, base: str) -> DataFrame:
    """Line counts per delivered file for load reconciliation."""
    return landing.file_audit(_lines(spark, base))
