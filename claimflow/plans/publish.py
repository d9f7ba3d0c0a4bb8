"""Publishing the star schema and landing raw tables as files.

Jobs that write take an output folder; when none is given they write below the session's
shared checkpoint folder (``spark.checkpoint.dir``), never to a machine-local folder.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow import schemas
from claimflow.operators.star import fact_claims
from claimflow.plans.star import Star, build_star
from claimflow.session import work_path
from claimflow.sources import files, sinks
from claimflow.sources.tables import raw_tables

STAR_TABLES = ("dim_policyholder", "dim_policy", "dim_claim_type", "fact_claims")


class PublishInterrupted(RuntimeError):
    """Raised by ``publish_star`` when asked to stop part-way (used to rehearse
    restarts)."""


def publish_star(star: Star, base: str, stop_after: int | None = None) -> dict[str, str]:
    """Overwrite ``<base>/<table>`` for the four star tables.

    A manifest says whether the set is complete, so ``read_published`` never pairs tables of
    different runs. The fact is keyed to the dimension as written. Rerunning after a failure
    rewrites all four tables.
    """
    if not base:
        raise ValueError("a base path is required")
    spark = star.fact_claims.sparkSession
    manifest, run_id = f"{base.rstrip('/')}/_published.json", uuid.uuid4().hex
    files.write_text(spark, manifest, json.dumps({"run_id": run_id, "complete": False}), overwrite=True)
    written = {}
    for i, (name, df) in enumerate(star.tables().items()):
        if stop_after is not None and i >= stop_after:
            raise PublishInterrupted(f"stopped after {stop_after} tables")
        if name == "fact_claims":
            df = fact_claims(star.silver_claims, spark.read.parquet(written["dim_claim_type"]))
        written.update(sinks.write_parquet({name: df}, base))
    files.write_text(
        spark, manifest,
        json.dumps({"run_id": run_id, "complete": True, "tables": list(written)}), overwrite=True,
    )
    return written


def read_published(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """The four published star tables; raises when their last publish did not finish."""
    manifest = f"{base.rstrip('/')}/_published.json"
    if not files.exists(spark, manifest) or not json.loads(files.read_text(spark, manifest))["complete"]:
        raise FileNotFoundError(f"no completely published star under {base}")
    return {name: spark.read.parquet(f"{base.rstrip('/')}/{name}") for name in STAR_TABLES}


def _star_from(spark: SparkSession, data: str) -> Star:
    raw = raw_tables(spark, data)
    return build_star(raw["policyholders"], raw["policies"], raw["claims"])


def publish_star_parquet(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Raw tables to the four star tables as Parquet folders; returns the fact read back."""
    out = out or work_path(spark, "publish_star_parquet")
    publish_star(_star_from(spark, base), out)
    return read_published(spark, out)["fact_claims"]


def export_star(spark: SparkSession, base: str, out: str, jdbc_url: str | None = None,
                jdbc_properties: Mapping[str, str] | None = None) -> dict:
    """Publish Parquet first, then (optionally) replace the four database tables from the
    published Parquet - not by recomputing - so both sinks hold the same run. A database
    failure is reported, never allowed to block or undo the Parquet output."""
    publish_star(_star_from(spark, base), out)
    result = {"parquet": out, "jdbc": None, "jdbc_error": None}
    if jdbc_url:
        try:
            sinks.write_jdbc(read_published(spark, out), jdbc_url, jdbc_properties)
            result["jdbc"] = jdbc_url
        except Exception as exc:
            result["jdbc_error"] = str(exc)
    return result


def export_star_jdbc(spark: SparkSession, base: str, out: str | None = None,
                     jdbc_url: str | None = None,
                     jdbc_properties: Mapping[str, str] | None = None) -> DataFrame:
    """Star tables to Parquet and, when a database URL is given, to four database
    tables. Returns the fact read back from the database when a URL is given, else from
    the Parquet output. Raises when the database could not be written; the Parquet output is
    complete by then."""
    out = out or work_path(spark, "export_star_jdbc")
    result = export_star(spark, base, out, jdbc_url, jdbc_properties)
    if result["jdbc_error"]:
        raise RuntimeError(f"star tables are in {out}, but not in the database: {result['jdbc_error']}")
    parquet_fact = read_published(spark, out)["fact_claims"]
    if not result["jdbc"]:
        return parquet_fact
    props = {"pushDownPredicate": "false", **(jdbc_properties or {})}
    fact = sinks.read_jdbc(spark, jdbc_url, "fact_claims", props)
    # Databases may upper-case names and widen types; restore the published schema.
    by_upper = {c.upper(): c for c in fact.columns}
    return fact.select(
        *[F.col(by_upper[f.name.upper()]).cast(f.dataType).alias(f.name)
          for f in parquet_fact.schema.fields]
    )


def publish_restart_after_failure(spark: SparkSession, base: str, out: str | None = None,
                                  stop_after: int = 2) -> DataFrame:
    """Rehearse a restart: a publish stopped after ``stop_after`` tables, then a complete
    rerun on the same inputs. Returns the fact read back after the rerun."""
    out = out or work_path(spark, "publish_restart_after_failure")
    try:
        publish_star(_star_from(spark, base), out, stop_after=stop_after)
    except PublishInterrupted:
        pass
    publish_star(_star_from(spark, base), out)
    return read_published(spark, out)["fact_claims"]


def csv_to_star(spark: SparkSession, folders: Mapping[str, str], out: str, line_breaks: bool = True) -> DataFrame:
    """Read ``policyholders``, ``policies`` and ``claims`` from headered CSV folders and
    publish the four star tables below ``out``; returns the fact read back. Where no quoted
    field holds a line break, ``line_breaks=False`` lets several tasks read a large file."""
    raw = {name: sinks.read_csv(spark, folders[name], schema, line_breaks=line_breaks)
           for name, schema in schemas.RAW.items()}
    publish_star(build_star(raw["policyholders"], raw["policies"], raw["claims"]), out)
    return read_published(spark, out)["fact_claims"]


def write_raw_csv(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Land the three raw tables as headered CSV folders; returns claims read back."""
    out = out or work_path(spark, "write_raw_csv")
    paths = sinks.write_csv(raw_tables(spark, base), out)
    return sinks.read_csv(spark, paths["claims"], schemas.CLAIMS, line_breaks=True)
