"""Scheduled entry points: the quality run and the report run, which write every result as
its own table and return (report_name, row_count) of what they wrote, and the nightly load."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.operators import landing, merge, quality, reports
from claimflow.plans.landing import split_delivery
from claimflow.plans.merge import KEYS
from claimflow.plans.publish import _star_from, publish_star, read_published
from claimflow.plans.star import build_star
from claimflow.schemas import REQUIRED_FIELDS
from claimflow.session import work_path
from claimflow.sources.tables import raw_tables, read_table
from claimflow.sources.versioned import VersionedTable


def _write_and_count(spark: SparkSession, results: Mapping[str, DataFrame], out: str) -> DataFrame:
    """Overwrite ``<out>/<name>`` with each result and count the rows written. Ordered
    results are written as one file so that their order survives."""
    counts = []
    for name, df in results.items():
        path = f"{out.rstrip('/')}/{name}"
        df.coalesce(1).write.mode("overwrite").parquet(path)
        counts.append(
            spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(name).alias("report_name"), "row_count")
        )
    out_df = counts[0]
    for c in counts[1:]:
        out_df = out_df.unionByName(c)
    return out_df


def quality_reports(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The six quality checks of the raw tables (profiles run on raw, not deduplicated,
    tables)."""
    return {
        "null_profile": quality.null_profile(tables),
        "duplicate_profile": quality.duplicate_profile(tables),
        "row_counts": quality.row_counts(tables),
        "status_distribution": quality.status_distribution(tables["claims"]),
        "region_mismatch": quality.region_mismatch(tables["policies"], tables["policyholders"]),
        "required_field_violations": quality.required_field_violations(tables, REQUIRED_FIELDS),
    }


def quality_report_job(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Profile the raw tables and write every check as a table."""
    out = out or work_path(spark, "quality_report_job")
    return _write_and_count(spark, quality_reports(raw_tables(spark, base)), out)


def star_reports(star: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The five business reports from published star tables."""
    fact = star["fact_claims"]
    return {
        "approval_rate": reports.approval_rate(fact),
        "avg_payout_by_status": reports.avg_payout_by_status(fact),
        "risk_category_counts": reports.risk_category_counts(fact),
        "avg_decision_time": reports.avg_decision_time(fact, star["dim_claim_type"]),
        "monthly_claim_trend": reports.monthly_claim_trend(fact),
    }


def claim_reports_job(spark: SparkSession, base: str, out: str | None = None,
                      star_base: str | None = None) -> DataFrame:
    """Run the five reports on the published Parquet star tables and write each result.
    Publishes the star first when no published folder is given."""
    out = out or work_path(spark, "claim_reports_job")
    if star_base is None:
        star_base = f"{out.rstrip('/')}/star"
        publish_star(_star_from(spark, base), star_base)
    published = read_published(spark, star_base)
    return _write_and_count(spark, star_reports(published), f"{out.rstrip('/')}/reports")


def nightly_delivery_to_star(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Set malformed delivered lines aside, merge the rest into the three raw tables and
    publish the star from them; returns the published fact.

    ``out`` keeps the merged tables between runs. They and the quarantine are committed
    together, and merging the same files again changes nothing, so a stopped run is simply
    repeated."""
    out = out or work_path(spark, "nightly_delivery")
    table = VersionedTable(spark, f"{out}/tables")
    delivered = split_delivery(read_table(spark, base, "landing_lines"), work_path(spark, "delivered"))
    parts = {"quarantine": delivered["quarantine"]}
    for source, key in KEYS.items():
        current = table.read(source) if table.exists() else read_table(spark, base, source)
        parts[source] = merge.upsert(current, landing.latest_by_key(delivered[source], key), key)
    table.commit(parts)
    star = build_star(table.read("policyholders"), table.read("policies"), table.read("claims"))
    publish_star(star, f"{out}/star")
    return read_published(spark, f"{out}/star")["fact_claims"]
