"""Business analytics over enriched (silver) claims: approval by region, risk mix, the
region x type x status cube, the monthly type pivot, per-customer summaries and top-k
lists, amount percentiles and distributions.

Every report is one declarative aggregation (with map-side partial aggregation) over the
silver claims; the ranking reports sort only per-key aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimflow.functions.numeric import percent_half_up
from claimflow.functions.text import title_case
from claimflow.operators.cleaning import dedup_rows
from claimflow.operators.joins import broadcast_if_small

# The seven standard claim types and the pivot column each one gets.
STANDARD_CLAIM_TYPES = {
    "Collision": "collision",
    "Theft": "theft",
    "Fire": "fire",
    "Flood": "flood",
    "Injury": "injury",
    "Wind": "wind",
    "Water Damage": "water_damage",
}

def approval_rate_by_region(silver: DataFrame) -> DataFrame:
    """Per title-cased policy region (NULL its own group): total claims, approved claims
    and the approval percentage rounded half-up to 2 decimals."""
    agg = silver.groupBy(title_case("policy_region").alias("region")).agg(
        F.count(F.lit(1)).alias("total_claims"),
        F.count_if(F.col("claim_status") == "Approved").cast("long").alias("approved_claims"),
    )
    return agg.select(
        "region", "total_claims", "approved_claims",
        percent_half_up(F.col("approved_claims"), F.col("total_claims")).alias("approval_rate"),
    )


def risk_mix_by_policy_type(silver: DataFrame) -> DataFrame:
    """Claims per (policy type, risk category) and their share of the policy type."""
    counts = silver.groupBy("policy_type", "risk_category").agg(F.count(F.lit(1)).alias("claims"))
    per_type = Window.partitionBy("policy_type")
    return counts.select(
        "policy_type", "risk_category", "claims",
        (F.col("claims") / F.sum("claims").over(per_type)).cast("double").alias("share"),
    )


def claims_cube_region_type_status(silver: DataFrame) -> DataFrame:
    """All 8 grouping sets of (region, claim type, status) with claim counts and amount
    totals; grouping_level has bit 4 for region, 2 for type, 1 for status when rolled up.
    One ``cube`` aggregation: Spark expands each row into the 8 sets before the partial
    aggregation, so the shuffle carries only per-set partial sums."""
    cube = silver.withColumn("region", title_case("policy_region")).cube(
        "region", "claim_type", "claim_status"
    )
    return cube.agg(
        F.grouping_id().cast("int").alias("grouping_level"),
        F.count(F.lit(1)).alias("claims"),
        F.sum("claim_amount").cast("decimal(22,2)").alias("total_amount"),
    ).select("region", "claim_type", "claim_status", "grouping_level", "claims", "total_amount")


def monthly_claims_by_type_pivot(silver: DataFrame) -> DataFrame:
    """Per calendar month (first day) of dated claims: one count column per standard claim
    type (exact spelling) and ``other`` for variants and NULL. Conditional counts in one
    aggregation, so the output columns are fixed whatever the data holds."""
    dated = silver.filter(F.col("claim_date").isNotNull())
    standard = list(STANDARD_CLAIM_TYPES)
    counts = [
        F.count_if(F.col("claim_type") == name).cast("long").alias(col)
        for name, col in STANDARD_CLAIM_TYPES.items()
    ]
    other = F.count_if(
        F.col("claim_type").isNull() | ~F.col("claim_type").isin(*standard)
    ).cast("long").alias("other")
    return dated.groupBy(F.trunc("claim_date", "month").alias("month")).agg(*counts, other)


def policyholder_claim_summary(silver: DataFrame) -> DataFrame:
    """Per customer: claims, distinct policies, approved amount, highest risk score and
    first and last claim dates."""
    owned = silver.filter(F.col("customer_id").isNotNull())
    return owned.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("claims"),
        F.count_distinct("policy_id").alias("policies"),
        F.coalesce(
            F.sum(F.when(F.col("claim_status") == "Approved", F.col("claim_amount"))),
            F.lit(0),
        ).cast("decimal(22,2)").alias("approved_amount"),
        F.max("risk_score").alias("max_risk_score"),
        F.min("claim_date").alias("first_claim_date"),
        F.max("claim_date").alias("last_claim_date"),
    )


def top_n(df: DataFrame, value: str, key: str, n: int = 20) -> DataFrame:
    """The ``n`` rows with the largest ``value``, ties by ``key`` ascending, with rank.
    Spark plans ``orderBy(...).limit(n)`` as a distributed top-k (each partition keeps
    its own n best rows), so nothing unbounded reaches one task."""
    top = df.orderBy(F.desc(value), F.asc(key)).limit(n)
    return top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc(value), F.asc(key))).cast("int")
    )


def top_policies_by_claim_count(claims: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` policies with the most deduplicated claims."""
    counts = (
        dedup_rows(claims)
        .filter(F.col("policy_id").isNotNull())
        .groupBy("policy_id")
        .agg(F.count(F.lit(1)).alias("claims"))
    )
    return top_n(counts, "claims", "policy_id", n).select("policy_id", "claims", "rank")


def top_policyholders_by_approved_amount(silver: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` customers with the largest total approved claim amount."""
    approved = silver.filter(
        F.col("customer_id").isNotNull()
        & F.col("claim_amount").isNotNull()
        & (F.col("claim_status") == "Approved")
    )
    sums = approved.groupBy("customer_id").agg(
        F.sum("claim_amount").cast("decimal(22,2)").alias("approved_amount")
    )
    return top_n(sums, "approved_amount", "customer_id", n).select(
        "customer_id", "approved_amount", "rank"
    )


def nearest_rank_percentiles(df: DataFrame, group: str, value: str,
                             fractions: dict[str, float]) -> DataFrame:
    """Exact nearest-rank percentiles per group: for fraction p the smallest value v with
    at least p of the group's values <= v (rank ceil(p * n)).

    Values are first counted per (group, value) with partial aggregation, so the
    per-group running sum runs over distinct values only - bounded by the value domain
    (cents), not by the number of rows, even for a group holding most of the data.
    """
    counts = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("__c"))
    running = Window.partitionBy(group).orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    whole = Window.partitionBy(group)
    ranked = counts.select(
        group, value,
        F.sum("__c").over(running).alias("__cum"),
        F.sum("__c").over(whole).alias("__n"),
    )
    picks = []
    for name, p in fractions.items():
        # ceil(p * n) in exact integer arithmetic: p is given to 1e-6.
        micro = round(p * 1_000_000)
        need = F.call_function("div", F.col("__n") * F.lit(micro) + F.lit(999_999),
                               F.lit(1_000_000))
        picks.append(F.min(F.when(F.col("__cum") >= need, F.col(value))).alias(name))
    return ranked.groupBy(group).agg(
        F.max("__n").alias("claims"), *picks, F.max(value).alias("max_" + value)
    )


def claim_amount_percentiles_by_type(claims: DataFrame) -> DataFrame:
    """Exact p50, p90 and p99 claim amount per exact claim type (NULL its own group)."""
    amounts = dedup_rows(claims).filter(F.col("claim_amount").isNotNull())
    out = nearest_rank_percentiles(
        amounts, "claim_type", "claim_amount", {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    )
    return out.select(
        "claim_type", "claims", "p50", "p90", "p99",
        F.col("max_claim_amount").alias("max_amount"),
    )


def approx_claim_amount_quantiles(claims: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 per claim type in one pass with a mergeable quantile
    summary (rank error about n / accuracy); the row count is exact."""
    amounts = dedup_rows(claims).filter(F.col("claim_amount").isNotNull())
    agg = amounts.groupBy("claim_type").agg(
        F.count(F.lit(1)).alias("claims"),
        F.percentile_approx("claim_amount", [0.5, 0.9, 0.99], accuracy).alias("__q"),
    )
    return agg.select(
        "claim_type", "claims",
        *[F.col("__q")[i].cast("decimal(12,2)").alias(n) for i, n in enumerate(["p50", "p90", "p99"])],
    )


def approx_distinct_claimants_by_month(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per month of claim date: exact claim count and a HyperLogLog++ estimate of the
    distinct claiming customers (relative standard deviation ``rsd``)."""
    dated = silver.filter(F.col("claim_date").isNotNull() & F.col("customer_id").isNotNull())
    return dated.groupBy(F.trunc("claim_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("claims"),
        F.approx_count_distinct("customer_id", rsd).alias("approx_claimants"),
    )


def heavy_hitter_policies(claims: DataFrame, support: float = 0.001) -> DataFrame:
    """Policies holding at least ``support`` of all claims with a policy id (repeats
    included), none with less than half of that, and approximate counts.

    Each task keeps a sketch of frequent items with a fixed number of counters, and sketches
    merge, so memory doesn't grow with claims or policies. A count is off by at most 3.5 claims
    in each ``counters`` - a fifth of ``support`` - so a bar at three quarters of it parts the two."""
    counters = int(17.5 / support)
    bar = 0.75 * support
    with_policy = claims.filter(F.col("policy_id").isNotNull())
    top = F.expr(f"approx_top_k(policy_id, {int(1 / bar) + 1}, {counters})")
    found = with_policy.agg(top.alias("top"), F.count(F.lit(1)).alias("total"))
    return found.select("total", F.inline("top")).filter(F.col("count") >= bar * F.col("total")).select(
        F.col("item").alias("policy_id"), F.col("count").alias("approx_claims")
    )


def stratified_sample(df: DataFrame, stratum: str, fraction: float = 0.01,
                      seed: int = 42) -> DataFrame:
    """Repeatable stratified Bernoulli sample of ``df`` (already free of exact repeats).

    A row is kept when a seeded hash of its whole content falls below ``fraction`` - the
    same rows on any partitioning - and each stratum also keeps its lowest-hash row, so
    no non-empty stratum comes back empty. Counts per stratum stay within one row of a
    plain Bernoulli sample.
    """
    scale = 1_000_000_000
    h = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns]), F.lit(scale))
    hashed = df.withColumn("__h", h)
    lowest = hashed.groupBy(F.col(stratum).alias("__s")).agg(F.min("__h").alias("__min"))
    lowest = broadcast_if_small(lowest)
    joined = hashed.join(lowest, hashed[stratum].eqNullSafe(lowest["__s"]), "inner")
    keep = (F.col("__h") < F.lit(int(fraction * scale))) | (F.col("__h") == F.col("__min"))
    return joined.filter(keep).select(*df.columns)


PROCESSING_BUCKETS = ["negative", "0-7", "8-14", "15-30", "over_30", "none"]


def processing_time_histogram(silver: DataFrame) -> DataFrame:
    """Claims per (status, bucket of processing_time_days)."""
    d = F.col("processing_time_days")
    bucket = (
        F.when(d.isNull(), "none").when(d < 0, "negative").when(d <= 7, "0-7")
        .when(d <= 14, "8-14").when(d <= 30, "15-30").otherwise("over_30")
    )
    return silver.groupBy("claim_status", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("claims"))


def policy_age_band_report(silver: DataFrame) -> DataFrame:
    """Claims, mean amount and Critical share per band of policy age at claim time."""
    a = F.col("policy_age_days")
    band = (
        F.when(a.isNull(), "unknown").when(a < 0, "negative").when(a <= 29, "0-29")
        .when(a <= 364, "30-364").when(a <= 729, "365-729").otherwise("730+")
    )
    return silver.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("claims"),
        F.avg(F.col("claim_amount").cast("double")).alias("avg_amount"),
        (F.count_if(F.col("risk_category") == "Critical") / F.count(F.lit(1))).cast("double").alias(
            "critical_share"
        ),
    )


def customer_360(policyholders: DataFrame, policies: DataFrame, silver: DataFrame) -> DataFrame:
    """One row per distinct policyholder id with policy and claim totals (zeros when the
    customer has none). Each side is aggregated per customer before the joins."""
    customers = policyholders.select("customer_id").filter(F.col("customer_id").isNotNull()).distinct()
    pol = (
        policies.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count_distinct("policy_id").alias("policies"))
    )
    cl = silver.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("claims"),
        F.count_if(F.col("claim_status") == "Pending").cast("long").alias("pending_claims"),
        F.sum("claim_amount").alias("total_claimed"),
    )
    return (
        customers.join(pol, "customer_id", "left")
        .join(cl, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("policies", F.lit(0)).cast("long").alias("policies"),
            F.coalesce("claims", F.lit(0)).cast("long").alias("claims"),
            F.coalesce("pending_claims", F.lit(0)).cast("long").alias("pending_claims"),
            F.coalesce("total_claimed", F.lit(0)).cast("decimal(22,2)").alias("total_claimed"),
        )
    )
