"""Data-quality checks on the raw tables. Each returns a small DataFrame of findings.

The profiles compute every column's count in one aggregation per table (one scan), not
one job per column.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.functions.text import title_case
from claimflow.operators.cleaning import dedup_rows


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, null_count) for every column of every table; one
    aggregation per table, unpivoted."""
    frames = []
    for name, df in tables.items():
        counts = df.agg(
            *[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in df.columns]
        )
        frames.append(
            counts.unpivot([], df.columns, "column_name", "null_count").select(
                F.lit(name).alias("table_name"), "column_name", "null_count"
            )
        )
    return _union_all(frames)


def duplicate_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, total_rows, distinct_rows, duplicate_rows) per table. Rows are grouped
    by all columns with partial aggregation, then the group sizes are summed."""
    frames = []
    for name, df in tables.items():
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
        frames.append(
            groups.agg(
                F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("total_rows"),
                F.count(F.lit(1)).cast("long").alias("distinct_rows"),
            ).select(
                F.lit(name).alias("table_name"),
                "total_rows",
                "distinct_rows",
                (F.col("total_rows") - F.col("distinct_rows")).alias("duplicate_rows"),
            )
        )
    return _union_all(frames)


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) per table, repeats included."""
    return _union_all(
        [
            df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count"
            )
            for name, df in tables.items()
        ]
    )


def status_distribution(claims: DataFrame) -> DataFrame:
    """Rows per exact non-NULL claim status, largest first, ties by status."""
    return (
        claims.filter(F.col("claim_status").isNotNull())
        .groupBy("claim_status")
        .agg(F.count(F.lit(1)).alias("total_claims"))
        .orderBy(F.desc("total_claims"), F.asc("claim_status"))
    )


def required_field_violations(tables: Mapping[str, DataFrame],
                              required: Mapping[str, list[str]]) -> DataFrame:
    """(table_name, column_name, violations): NULLs in each required column; nothing is
    rejected, zero counts are listed."""
    frames = []
    for name, cols in required.items():
        df = tables[name]
        counts = df.agg(*[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in cols])
        frames.append(
            counts.unpivot([], cols, "column_name", "violations").select(
                F.lit(name).alias("table_name"), "column_name", "violations"
            )
        )
    return _union_all(frames)


def region_mismatch(policies: DataFrame, policyholders: DataFrame) -> DataFrame:
    """One row: raw_mismatches (raw tables, pairs where the regions are not both known and
    equal), true_mismatches (cleaned tables, both known and different) and unknown_region
    (cleaned tables, either unknown). Policies without a matching customer do not count.

    The join is on customer_id. One owner can hold very many policies, so the customer
    side is first reduced to per-(customer, region) row counts and the policy side to
    per-(customer, region) counts; pairs are then counted as products of counts, never
    materialised one by one.
    """

    def pair_counts(pol: DataFrame, cust: DataFrame, kind: str) -> DataFrame:
        p = pol.groupBy(F.col("customer_id").alias("cid"), F.col("policy_region").alias("pr")) \
            .agg(F.count(F.lit(1)).alias("np"))
        c = cust.groupBy(F.col("customer_id").alias("cid2"), F.col("customer_region").alias("cr")) \
            .agg(F.count(F.lit(1)).alias("nc"))
        return p.join(c, p.cid == c.cid2, "inner").select(
            F.lit(kind).alias("kind"), "pr", "cr", (F.col("np") * F.col("nc")).alias("pairs")
        )

    clean_pol = dedup_rows(policies).withColumn("policy_region", title_case("policy_region"))
    clean_cust = dedup_rows(policyholders).withColumn("customer_region", title_case("customer_region"))
    pairs = pair_counts(policies, policyholders, "raw").unionByName(
        pair_counts(clean_pol, clean_cust, "clean")
    )
    both_known = F.col("pr").isNotNull() & F.col("cr").isNotNull()
    raw = F.col("kind") == "raw"
    clean = F.col("kind") == "clean"

    def total(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("pairs"))), F.lit(0)).cast("long")

    return pairs.agg(
        total(raw & ~(both_known & (F.col("pr") == F.col("cr")))).alias("raw_mismatches"),
        total(clean & both_known & (F.col("pr") != F.col("cr"))).alias("true_mismatches"),
        total(clean & ~both_known).alias("unknown_region"),
    )


def orphan_claims(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Deduplicated claim rows whose policy_id is NULL or names no policy."""
    known = policies.select("policy_id").filter(F.col("policy_id").isNotNull()).distinct()
    return dedup_rows(claims).join(known, on="policy_id", how="left_anti").select(*claims.columns)


def orphan_policies(policies: DataFrame, policyholders: DataFrame) -> DataFrame:
    """Deduplicated policy rows whose customer_id is NULL or names no policyholder."""
    known = policyholders.select("customer_id").filter(F.col("customer_id").isNotNull()).distinct()
    return dedup_rows(policies).join(known, on="customer_id", how="left_anti").select(*policies.columns)


def conflicting_key_versions(tables: Mapping[str, DataFrame],
                             id_columns: Mapping[str, str]) -> DataFrame:
    """Per table, non-NULL ids with two or more distinct rows: the number of versions and
    the sorted names of the columns whose values (NULL equal to NULL) differ.

    A column differs within an id exactly when the id has more than one distinct value of
    it, NULL counted as a value; that is computed per id with one aggregation.
    """
    frames = []
    for name, df in tables.items():
        key = id_columns[name]
        others = [c for c in df.columns if c != key]
        distinct = dedup_rows(df).filter(F.col(key).isNotNull())
        # Rows are distinct, so a column differs within an id exactly when it holds two
        # different non-NULL values or both a NULL and a non-NULL value. Plain min/max/count
        # aggregates express that without distinct aggregation.
        agg = distinct.groupBy(key).agg(
            F.count(F.lit(1)).alias("versions"),
            *[
                (
                    (F.min(c) != F.max(c))
                    | ((F.count(c) > 0) & (F.count(F.lit(1)) > F.count(c)))
                ).alias(f"__d_{c}")
                for c in others
            ],
        )
        differing = F.array_sort(
            F.filter(
                F.array(*[F.when(F.col(f"__d_{c}"), F.lit(c)) for c in others]),
                lambda x: x.isNotNull(),
            )
        )
        frames.append(
            agg.filter(F.col("versions") >= 2).select(
                F.lit(name).alias("table_name"),
                F.col(key).alias("id"),
                F.col("versions").cast("long").alias("versions"),
                differing.alias("differing_columns"),
            )
        )
    return _union_all(frames)


def date_sanity_violations(silver: DataFrame, as_of: str = "2026-06-30") -> DataFrame:
    """Counts of five independent date checks over enriched claims; all five listed."""
    checks = {
        "before_policy_start": F.col("policy_age_days") < 0,
        "decision_before_claim": F.col("processing_time_days") < 0,
        "missing_claim_date": F.col("claim_date").isNull(),
        "claim_after_2026_06_30": F.col("claim_date") > F.lit(as_of).cast("date"),
        "pending_with_decision": (F.col("claim_status") == "Pending")
        & F.col("decision_date").isNotNull(),
    }
    counts = silver.agg(*[F.count_if(cond).cast("long").alias(n) for n, cond in checks.items()])
    return counts.unpivot([], list(checks), "check_name", "violations")


def region_spelling_audit(policyholders: DataFrame, policies: DataFrame) -> DataFrame:
    """Every raw region spelling with its title-cased form and row count, per source."""

    def spellings(df: DataFrame, column: str, source: str) -> DataFrame:
        return (
            df.filter(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("raw_region"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(
                F.lit(source).alias("source"),
                "raw_region",
                title_case("raw_region").alias("cleaned_region"),
                "rows",
            )
        )

    return spellings(policyholders, "customer_region", "policyholders").unionByName(
        spellings(policies, "policy_region", "policies")
    )


def policies_without_claims(policies: DataFrame, claims: DataFrame) -> DataFrame:
    """Distinct non-NULL policy ids that no claim names, with their smallest type and
    earliest start date."""
    claimed = claims.select("policy_id").filter(F.col("policy_id").isNotNull()).distinct()
    per_policy = (
        policies.filter(F.col("policy_id").isNotNull())
        .groupBy("policy_id")
        .agg(F.min("policy_type").alias("policy_type"),
             F.min("policy_start_date").alias("policy_start_date"))
    )
    return per_policy.join(claimed, on="policy_id", how="left_anti")
