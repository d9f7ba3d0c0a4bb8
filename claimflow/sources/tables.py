"""Reading the Parquet tables of a data folder.

A data folder holds one Parquet table per name (``<base>/<name>.parquet``). Reading goes
through ``spark.read.parquet`` so that column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimflow.session import work_path


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` in data folder ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from data folder ``base``."""
    return spark.read.parquet(table_path(base, name))


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh folder of this run and read back, for a costly result that a job
    reads more than once. The written table also cuts the lineage."""
    path = work_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_tables(spark: SparkSession, base: str, *names: str) -> dict[str, DataFrame]:
    """Read several tables of one data folder into a dict keyed by name."""
    return {name: read_table(spark, base, name) for name in names}


def raw_tables(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """The three raw tables: policyholders, policies and claims."""
    return read_tables(spark, base, "policyholders", "policies", "claims")
