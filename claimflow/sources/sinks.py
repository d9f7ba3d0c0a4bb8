"""Writers for published tables: Parquet folders, JDBC tables and headered CSV."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from claimflow import schemas


def write_parquet(tables: Mapping[str, DataFrame], base: str) -> dict[str, str]:
    """Overwrite ``<base>/<name>`` with each table, unpartitioned. ``base`` is required."""
    if not base:
        raise ValueError("a base path is required")
    paths = {}
    for name, df in tables.items():
        path = f"{base.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(path)
        paths[name] = path
    return paths


def write_jdbc(tables: Mapping[str, DataFrame], url: str,
               properties: Mapping[str, str] | None = None) -> None:
    """Replace one database table per DataFrame over JDBC (any driver on the class
    path). Writes run in parallel from the executors, ``batchsize`` rows per insert."""
    props = {"batchsize": "10000", **(properties or {})}
    for name, df in tables.items():
        df.write.jdbc(url, name, mode="overwrite", properties=dict(props))


def read_jdbc(spark: SparkSession, url: str, table: str,
              properties: Mapping[str, str] | None = None) -> DataFrame:
    return spark.read.jdbc(url, table, properties=dict(properties or {}))


def write_csv(tables: Mapping[str, DataFrame], base: str) -> dict[str, str]:
    """Land each table as a headered CSV folder ``<base>/<name>``: ISO dates, amounts with
    their two decimals, NULL as an empty field, fields holding commas or quotes quoted,
    leading and trailing spaces kept. Overwrites earlier output."""
    paths = {}
    for name, df in tables.items():
        path = f"{base.rstrip('/')}/{name}"
        (
            df.write.mode("overwrite")
            .option("header", True)
            .option("dateFormat", "yyyy-MM-dd")
            .option("nullValue", "")
            .option("quoteAll", False)
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path)
        )
        paths[name] = path
    return paths


def read_csv(spark: SparkSession, path: str, schema, line_breaks: bool = False) -> DataFrame:
    """Read headered CSV with a declared schema, permissively: columns bind by position,
    unparsable or missing cells become NULL, extra fields are dropped, no row is lost.
    With ``line_breaks`` quoted fields may hold them; each file is then read by one task."""
    reader = spark.read.option("multiLine", True).option("lineSep", "\n") if line_breaks else spark.read
    return (
        reader.schema(schema)
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("dateFormat", "yyyy-MM-dd")
        .option("escape", '"')
        .option("enforceSchema", True)
        .csv(path)
    )


def read_policyholders(spark: SparkSession, path: str) -> DataFrame:
    """Headered policyholder CSV with the fixed four-column schema."""
    return read_csv(spark, path, schemas.POLICYHOLDERS)


def read_policies(spark: SparkSession, path: str) -> DataFrame:
    """Headered policy CSV with the fixed five-column schema."""
    return read_csv(spark, path, schemas.POLICIES)


def read_claims(spark: SparkSession, path: str) -> DataFrame:
    """Headered claim CSV with the fixed seven-column schema."""
    return read_csv(spark, path, schemas.CLAIMS)
