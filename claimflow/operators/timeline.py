"""Per-policy and per-customer claim timelines.

One fleet policy can carry a large share of all claims, so no operator here sorts a
policy's claim rows in one window. Claims are first reduced to one row per
(policy, day) - or (customer, day) - with partial aggregation; windows run over those
daily rows, whose number per key is bounded by the calendar span, and results are joined
back on (key, day).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimflow.operators.cleaning import dedup_rows
from claimflow.operators.joins import broadcast_if_small

def _dated_claims(claims: DataFrame) -> DataFrame:
    return dedup_rows(claims).filter(F.col("policy_id").isNotNull() & F.col("claim_date").isNotNull())


def days_since_previous_claim(claims: DataFrame) -> DataFrame:
    """For each dated claim with a policy: the policy's latest earlier claim date and the
    days since it (NULL for the policy's earliest date; same-day claims are not previous
    to each other)."""
    dated = _dated_claims(claims)
    days = dated.select("policy_id", "claim_date").distinct()
    w = Window.partitionBy("policy_id").orderBy("claim_date")
    prev = days.select(
        F.col("policy_id").alias("__p"), F.col("claim_date").alias("__d"),
        F.lag("claim_date").over(w).alias("previous_claim_date"),
    )
    joined = dated.join(prev, (dated.policy_id == prev.__p) & (dated.claim_date == prev.__d))
    return joined.select(
        "claim_id", "policy_id", "claim_date", "previous_claim_date",
        F.datediff("claim_date", "previous_claim_date").alias("days_since_previous"),
    )


def claim_sequence_per_policy(claims: DataFrame) -> DataFrame:
    """Dense claim-date number within each policy and the number of the policy's claims
    on that date."""
    dated = _dated_claims(claims)
    days = dated.groupBy("policy_id", "claim_date").agg(F.count(F.lit(1)).alias("claims_same_day"))
    w = Window.partitionBy("policy_id").orderBy("claim_date")
    seq = days.select(
        F.col("policy_id").alias("__p"), F.col("claim_date").alias("__d"), "claims_same_day",
        F.row_number().over(w).cast("int").alias("claim_seq"),
    )
    joined = dated.join(seq, (dated.policy_id == seq.__p) & (dated.claim_date == seq.__d))
    return joined.select("claim_id", "policy_id", "claim_date", "claim_seq", "claims_same_day")


def claim_burst_policies(claims: DataFrame, span_days: int = 28, min_claims: int = 5) -> DataFrame:
    """Policies with at least ``min_claims`` claims dated within some ``span_days``-day
    window ending on a claim date; the largest such count and the earliest date
    achieving it."""
    daily = _dated_claims(claims).groupBy("policy_id", "claim_date").agg(F.count(F.lit(1)).alias("__n"))
    w = Window.partitionBy("policy_id").orderBy(F.unix_date("claim_date")).rangeBetween(
        -(span_days - 1), 0
    )
    windows = daily.select("policy_id", "claim_date", F.sum("__n").over(w).alias("__w"))
    best = windows.groupBy("policy_id").agg(
        F.max(F.struct(F.col("__w"), F.negative(F.unix_date("claim_date")).alias("__neg"))).alias("__b")
    )
    return best.select(
        "policy_id",
        F.col("__b.__w").cast("long").alias("max_claims_28d"),
        F.date_from_unix_date(F.negative(F.col("__b.__neg"))).alias("burst_end_date"),
    ).filter(F.col("max_claims_28d") >= min_claims)


def possible_duplicate_submissions(claims: DataFrame) -> DataFrame:
    """Unordered pairs of distinct claim ids on one policy with equal date, amount and
    type. Only keys holding two or more distinct ids take part in the pairing join, and
    each (key, claim id) appears once however many versions the claim has."""
    keys = ["policy_id", "claim_date", "claim_amount", "claim_type"]
    ids = (
        dedup_rows(claims)
        .filter(F.col("claim_id").isNotNull())
        .dropna(subset=keys)
        .select(*keys, "claim_id")
        .distinct()
    )
    multi = ids.groupBy(*keys).agg(F.count(F.lit(1)).alias("__m")).filter("__m >= 2").drop("__m")
    candidates = ids.join(multi, keys, "left_semi")
    a = candidates.select(*keys, F.col("claim_id").alias("claim_id_a"))
    b = candidates.select(*keys, F.col("claim_id").alias("claim_id_b"))
    pairs = a.join(b, keys).filter(F.col("claim_id_a") < F.col("claim_id_b"))
    return pairs.select("claim_id_a", "claim_id_b", *keys)


def amount_outliers_by_type(claims: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Claims whose amount lies more than ``threshold`` sample standard deviations from
    their claim type's mean; groups of one row or zero spread give none."""
    rows = dedup_rows(claims).filter(F.col("claim_amount").isNotNull())
    stats = rows.groupBy(F.col("claim_type").alias("__t")).agg(
        F.avg(F.col("claim_amount").cast("double")).alias("__mean"),
        F.stddev_samp(F.col("claim_amount").cast("double")).alias("__sd"),
    ).filter(F.col("__sd").isNotNull() & (F.col("__sd") > 0))
    stats = broadcast_if_small(stats)
    joined = rows.join(stats, rows.claim_type.eqNullSafe(stats.__t))
    z = (F.col("claim_amount").cast("double") - F.col("__mean")) / F.col("__sd")
    return joined.select("claim_id", "claim_type", "claim_amount", z.alias("z")).filter(
        F.abs(F.col("z")) > threshold
    )


def cross_policy_claim_pairs(silver: DataFrame, within_days: int = 30) -> DataFrame:
    """Per customer: unordered pairs of claim rows on different policies dated at most
    ``within_days`` apart, and the number of policies involved in such pairs.

    Pairs are counted, never listed: with n(c, d) rows of customer c on day d and N(c, d)
    rows within ``within_days`` of d, the ordered pairs are sum(n * N) - sum(n); the
    same sums per (customer, policy) remove same-policy pairs.
    """
    rows = silver.filter(
        F.col("customer_id").isNotNull() & F.col("policy_id").isNotNull() & F.col("claim_date").isNotNull()
    )
    day = F.unix_date("claim_date")
    cpd = rows.groupBy("customer_id", "policy_id", "claim_date").agg(F.count(F.lit(1)).alias("n_p"))
    cd = cpd.groupBy("customer_id", "claim_date").agg(F.sum("n_p").alias("n_c"))
    w_c = Window.partitionBy("customer_id").orderBy(day).rangeBetween(-within_days, within_days)
    w_p = Window.partitionBy("customer_id", "policy_id").orderBy(day).rangeBetween(
        -within_days, within_days
    )
    cd_w = cd.select(
        F.col("customer_id").alias("__c"), F.col("claim_date").alias("__d"), "n_c",
        F.sum("n_c").over(w_c).alias("near_c"),
    )
    cpd_w = cpd.select("customer_id", "policy_id", "claim_date", "n_p",
                       F.sum("n_p").over(w_p).alias("near_p"))
    both = cpd_w.join(cd_w, (cpd_w.customer_id == cd_w.__c) & (cpd_w.claim_date == cd_w.__d))
    # Ordered pairs of this (customer, policy, day)'s rows with rows of other policies
    # within the span: n_p * (near_c - near_p).
    both = both.withColumn("__cross", F.col("n_p") * (F.col("near_c") - F.col("near_p")))
    per_policy = both.groupBy("customer_id", "policy_id").agg(F.sum("__cross").alias("__x"))
    return (
        per_policy.groupBy("customer_id")
        .agg(
            (F.call_function("div", F.sum("__x"), F.lit(2))).cast("long").alias("close_pairs"),
            F.count_if(F.col("__x") > 0).cast("long").alias("policies_involved"),
        )
        .filter(F.col("close_pairs") > 0)
    )


def decision_backlog_by_month(claims: DataFrame, as_of: str = "2026-06-30") -> DataFrame:
    """Per month end from the earliest claim's month through ``as_of``: claims filed by
    then and not yet decided, and claims filed in that month.

    open(m) = filed up to m minus those whose later of claim and decision date is up to m,
    so per-month +1/-1 totals and a running sum over the (calendar-bounded) month series
    replace any per-claim check against every month.
    """
    rows = dedup_rows(claims).filter(F.col("claim_date").isNotNull())
    limit = F.lit(as_of).cast("date")
    filed = rows.groupBy(F.trunc("claim_date", "month").alias("m")).agg(F.count(F.lit(1)).alias("filed"))
    closed = (
        rows.filter(F.col("decision_date").isNotNull())
        .groupBy(F.trunc(F.greatest("claim_date", "decision_date"), "month").alias("m"))
        .agg(F.count(F.lit(1)).alias("closed"))
    )
    first = rows.agg(F.trunc(F.min("claim_date"), "month").alias("start"))
    months = first.select(
        F.explode(
            F.sequence(F.col("start"), F.trunc(limit, "month"), F.expr("INTERVAL 1 MONTH"))
        ).alias("m")
    ).filter(F.col("m").isNotNull())
    series = months.join(filed, "m", "left").join(closed, "m", "left").na.fill(0, ["filed", "closed"])
    running = Window.orderBy("m").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return series.select(
        F.last_day("m").alias("month_end"),
        (F.sum("filed").over(running) - F.sum("closed").over(running)).cast("long").alias("open_claims"),
        F.col("filed").cast("long").alias("filed_in_month"),
    )


def time_to_first_claim_survival(policies: DataFrame, claims: DataFrame,
                                 as_of: str = "2026-06-30") -> DataFrame:
    """Kaplan-Meier estimate of days from policy start to first claim, censored at
    ``as_of``. Subjects are policy ids whose rows all carry one non-NULL start date on
    or before ``as_of``."""
    limit = F.lit(as_of).cast("date")
    subjects = (
        policies.filter(F.col("policy_id").isNotNull())
        .groupBy("policy_id")
        .agg(
            F.min("policy_start_date").alias("start"),
            F.max("policy_start_date").alias("__max"),
            F.count(F.lit(1)).alias("__rows"),
            F.count("policy_start_date").alias("__dated"),
        )
        .filter(
            (F.col("start") == F.col("__max"))
            & (F.col("__rows") == F.col("__dated"))
            & (F.col("start") <= limit)
        )
        .select("policy_id", "start")
    )
    claim_days = (
        claims.filter(F.col("policy_id").isNotNull() & (F.col("claim_date") <= limit))
        .select("policy_id", "claim_date")
        .distinct()
    )
    first = (
        claim_days.join(subjects, "policy_id")
        .filter(F.col("claim_date") >= F.col("start"))
        .groupBy("policy_id")
        .agg(F.min("claim_date").alias("first_claim"))
    )
    timed = subjects.join(first, "policy_id", "left").select(
        F.when(F.col("first_claim").isNotNull(), F.datediff("first_claim", "start"))
        .otherwise(F.datediff(limit, "start"))
        .alias("t"),
        F.col("first_claim").isNotNull().alias("event"),
    )
    per_time = timed.groupBy("t").agg(
        F.count(F.lit(1)).alias("__ending"), F.count_if("event").cast("long").alias("events")
    )
    suffix = Window.orderBy(F.desc("t")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_risk = per_time.withColumn("at_risk", F.sum("__ending").over(suffix).cast("long"))
    events = with_risk.filter(F.col("events") > 0)
    prefix = Window.orderBy("t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    factor = F.lit(1.0) - F.col("events") / F.col("at_risk")
    return events.select(
        F.col("t").cast("int").alias("t"),
        "at_risk",
        "events",
        F.when(
            F.sum(F.when(factor <= 0, 1).otherwise(0)).over(prefix) > 0, F.lit(0.0)
        ).otherwise(F.exp(F.sum(F.log(F.when(factor > 0, factor))).over(prefix))).alias("survival"),
    )
