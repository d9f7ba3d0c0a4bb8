"""Repeatable test-table generation and defect planting, as Spark jobs.

Random draws come from a hash of (seed, field, row id) rather than ``rand``, so the same
parameters give the same rows on any number of partitions. Tables of any size are built
from ``spark.range`` and equi-joins on dense parent ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Value lists of the generated tables, in their natural order: the eight policyholder
# regions, the four policy types and the seven claim types.
REGIONS = ["California", "Texas", "Florida", "New York", "Illinois", "Georgia", "Ohio", "Arizona"]
POLICY_TYPES = ["Auto", "Home", "Health", "Life"]
CLAIM_TYPES = ["Collision", "Theft", "Fire", "Flood", "Injury", "Wind", "Water Damage"]

_TWO_32 = float(2**32)


def uniform(seed: int, field: str, row_id: Column) -> Column:
    """A repeatable draw in (0, 1) from the first 8 hex digits of md5(seed:field:id)."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(field), row_id.cast("string")))
    k = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return (k + F.lit(0.5)) / F.lit(_TWO_32)


def uniform_int(seed: int, field: str, row_id: Column, low: int, high: int) -> Column:
    """A repeatable integer in [low, high]."""
    return (F.lit(low) + F.floor(uniform(seed, field, row_id) * F.lit(high - low + 1))).cast("int")


def pick(values: list[str], seed: int, field: str, row_id: Column) -> Column:
    """A repeatable uniform choice from ``values``."""
    idx = uniform_int(seed, field, row_id, 1, len(values))
    return F.element_at(F.array(*[F.lit(v) for v in values]), idx)


def generate_policyholders(spark: SparkSession, n: int, seed: int = 42) -> DataFrame:
    """``n`` customers: CUST%05d ids from 1, age 18-85, one of 8 regions, tenure
    30-3650 days."""
    ids = spark.range(1, n + 1).withColumnRenamed("id", "rid")
    return ids.select(
        F.format_string("CUST%05d", F.col("rid")).alias("customer_id"),
        uniform_int(seed, "age", F.col("rid"), 18, 85).alias("customer_age"),
        pick(REGIONS, seed, "region", F.col("rid")).alias("customer_region"),
        uniform_int(seed, "tenure", F.col("rid"), 30, 3650).alias("customer_tenure_days"),
    )


def generate_policies(customers: DataFrame, n_customers: int, n: int, as_of: str,
                      seed: int = 42, mismatch_rate: float = 0.03) -> DataFrame:
    """``n`` policies: POL%06d ids, a random owner, one of 4 types, start 1-1825 days
    before ``as_of``; the owner's region, or with probability ``mismatch_rate`` one of
    the 7 others."""
    spark = customers.sparkSession
    rid = F.col("rid")
    base = spark.range(1, n + 1).withColumnRenamed("id", "rid").select(
        "rid",
        F.format_string("POL%06d", rid).alias("policy_id"),
        F.format_string("CUST%05d", uniform_int(seed, "owner", rid, 1, n_customers)).alias("customer_id"),
        F.date_sub(F.lit(as_of).cast("date"), uniform_int(seed, "start", rid, 1, 1825)).alias(
            "policy_start_date"
        ),
        pick(POLICY_TYPES, seed, "ptype", rid).alias("policy_type"),
    )
    owners = customers.select("customer_id", F.col("customer_region").alias("__owner_region"))
    joined = base.join(owners, "customer_id", "left")
    regions = F.array(*[F.lit(r) for r in REGIONS])
    owner_idx = F.array_position(regions, F.col("__owner_region"))
    shift = uniform_int(seed, "shift", rid, 1, len(REGIONS) - 1)
    other = F.element_at(regions, (F.pmod(owner_idx - 1 + shift, F.lit(len(REGIONS))) + 1).cast("int"))
    region = F.when(uniform(seed, "mismatch", rid) < mismatch_rate, other).otherwise(F.col("__owner_region"))
    return joined.select("policy_id", "customer_id", "policy_start_date", "policy_type",
                         region.alias("policy_region"))


def generate_claims(policies: DataFrame, n_policies: int, n: int, as_of: str, seed: int = 42) -> DataFrame:
    """``n`` claims: CLM%07d ids, a random policy, one of 7 types, dated 1-730 days after
    the policy start and capped at ``as_of``; 70% Approved (decided 3-30 days later), 15%
    Denied (1-21 days), 15% Pending (undecided); amount Gamma(shape 2, scale 2500) in
    cents, drawn as the sum of two exponentials."""
    spark = policies.sparkSession
    rid = F.col("rid")
    u = uniform(seed, "status", rid)
    status = F.when(u < 0.70, "Approved").when(u < 0.85, "Denied").otherwise("Pending")
    gamma = F.lit(-2500.0) * (F.ln(uniform(seed, "a1", rid)) + F.ln(uniform(seed, "a2", rid)))
    base = spark.range(1, n + 1).withColumnRenamed("id", "rid").select(
        "rid",
        F.format_string("CLM%07d", rid).alias("claim_id"),
        F.format_string("POL%06d", uniform_int(seed, "policy", rid, 1, n_policies)).alias("policy_id"),
        status.alias("claim_status"),
        pick(CLAIM_TYPES, seed, "ctype", rid).alias("claim_type"),
        (F.floor(gamma * 100 + 0.5) / 100).cast("decimal(12,2)").alias("claim_amount"),
        uniform_int(seed, "after", rid, 1, 730).alias("__after"),
        uniform_int(seed, "approve_days", rid, 3, 30).alias("__approve"),
        uniform_int(seed, "deny_days", rid, 1, 21).alias("__deny"),
    )
    starts = policies.select("policy_id", "policy_start_date")
    joined = base.join(starts, "policy_id", "left")
    claim_date = F.least(F.date_add("policy_start_date", F.col("__after")), F.lit(as_of).cast("date"))
    decision = (
        F.when(F.col("claim_status") == "Approved", F.date_add(claim_date, F.col("__approve")))
        .when(F.col("claim_status") == "Denied", F.date_add(claim_date, F.col("__deny")))
    )
    return joined.select(
        "claim_id", "policy_id", claim_date.alias("claim_date"), decision.alias("decision_date"),
        "claim_amount", "claim_status", "claim_type",
    )


def _row_hash(df: DataFrame, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])


def _first(groups: DataFrame, cols: list[str], n: int) -> DataFrame:
    """``groups`` in order of ``__h`` until their ``__copies`` reach ``n``, with ``__take``, how
    many of each count. Positions are summed up within ranges of the hash, then over the ranges,
    so no task orders all groups."""
    ranged = groups.withColumn("__range", F.shiftright("__h", 52))
    before = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranged.groupBy("__range").agg(F.sum("__copies").alias("__size"))
    starts = sizes.select("__range", F.coalesce(F.sum("__size").over(before), F.lit(0)).alias("__start"))
    within = Window.partitionBy("__range").orderBy("__h", *cols).rowsBetween(Window.unboundedPreceding, -1)
    placed = ranged.withColumn("__before", F.coalesce(F.sum("__copies").over(within), F.lit(0))).join(starts, "__range")
    take = F.least(F.col("__copies"), F.lit(n) - F.col("__start") - F.col("__before"))
    return placed.select(*cols, take.alias("__take")).filter(F.col("__take") > 0)


def inject_nulls(df: DataFrame, column: str, n: int, seed: int = 42) -> DataFrame:
    """Blank ``column`` in exactly min(n, rows where it is set) rows chosen by the seed;
    every other value and row stays. Identical rows are interchangeable, so the choice is made on
    distinct rows ordered by a seeded hash of their content (the same on any partitioning), taking whole groups of copies and, for the last group, just enough
    copies."""
    cols = df.columns
    candidates = df.filter(F.col(column).isNotNull())
    if n <= 0:
        return df
    groups = candidates.groupBy(*cols).agg(F.count(F.lit(1)).alias("__copies"))
    groups = groups.withColumn("__h", _row_hash(groups.select(*cols), seed))
    quota = _first(groups, cols, n)
    quota = quota.select(*[F.col(c).alias(f"__q_{c}") for c in cols], "__take")
    cond = None
    for c in cols:
        e = F.col(c).eqNullSafe(F.col(f"__q_{c}"))
        cond = e if cond is None else cond & e
    marked = df.join(quota, cond, "left").select(*cols, "__take")
    # Number copies only within the (at most n) chosen groups.
    copy_no = F.row_number().over(Window.partitionBy(*cols).orderBy(F.lit(1)))
    chosen = marked.filter(F.col("__take").isNotNull()).withColumn("__k", copy_no)
    blanked = chosen.select(
        *[F.when(F.col("__k") <= F.col("__take"), F.lit(None).cast(df.schema[c].dataType))
          .otherwise(F.col(c)).alias(c) if c == column else F.col(c) for c in cols]
    )
    return marked.filter(F.col("__take").isNull()).select(*cols).unionByName(blanked)


def inject_duplicates(df: DataFrame, n: int, seed: int = 42) -> DataFrame:
    """Append one exact copy of each of min(n, distinct rows) distinct rows chosen by a
    seeded hash of their content (the same on any partitioning)."""
    cols = df.columns
    distinct = df.distinct()
    if n <= 0:
        return df
    groups = distinct.select("*", _row_hash(distinct, seed).alias("__h"), F.lit(1).alias("__copies"))
    return df.unionByName(_first(groups, cols, n).select(*cols))
