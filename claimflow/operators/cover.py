"""Periods of cover: when policies were in force, lapsed, and claimed on.

A term covers the days from ``term_start`` up to, not including, ``term_end``; without an end it
is open. Terms that end on or before their start cover nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# End of cover that has none.
OPEN_END = dt.date(9999, 12, 31)


def valid_terms(terms: DataFrame) -> DataFrame:
    """``policy_id``, ``term_start`` and ``term_end`` of the terms that cover a day."""
    return terms.where("term_end IS NULL OR term_end > term_start").select("policy_id", "term_start", "term_end")


def cover_periods(terms: DataFrame) -> DataFrame:
    """``policy_id``, ``start`` and ``end`` of the longest periods without a gap.

    Terms are first reduced to one for each policy and starting day, so a policy's window is
    bounded by the calendar."""
    daily = valid_terms(terms).groupBy("policy_id", F.col("term_start").alias("start")).agg(
        F.max(F.coalesce("term_end", F.lit(OPEN_END))).alias("end")
    )
    by_start = Window.partitionBy("policy_id").orderBy("start")
    covered_to = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    after_gap = F.when(F.col("start") <= covered_to, 0).otherwise(1)
    return (
        daily.withColumn("after_gap", after_gap)
        .withColumn("period", F.sum("after_gap").over(by_start))
        .groupBy("policy_id", "period").agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("period")
    )


def _with_periods(claims: DataFrame, terms: DataFrame) -> DataFrame:
    """Distinct dated claims of policies with cover, with its ``periods`` as an array."""
    periods = cover_periods(terms).groupBy("policy_id").agg(F.collect_list(F.struct("start", "end")).alias("periods"))
    dated = claims.where("claim_date IS NOT NULL").select("claim_id", "policy_id", "claim_date").distinct()
    return dated.join(periods, "policy_id")


_COVERED = "exists(periods, p -> p.start <= claim_date AND claim_date < p.end)"


def claims_outside_cover(claims: DataFrame, terms: DataFrame) -> DataFrame:
    """Claims dated on a day without cover, with the end of the cover before that day and the
    start of the next. Policies that never had cover are left out."""
    return _with_periods(claims, terms).where(f"NOT {_COVERED}").select(
        "claim_id", "policy_id", "claim_date",
        F.expr("array_max(filter(periods, p -> p.end <= claim_date).end)").alias("last_cover_end"),
        F.expr("array_min(filter(periods, p -> p.start > claim_date).start)").alias("next_cover_start"),
    )


def lapsed_policies(policies: DataFrame, terms: DataFrame, as_of: dt.date) -> DataFrame:
    """Policies whose last cover ended by ``as_of``, a row for each owner they name."""
    ended = valid_terms(terms).groupBy("policy_id").agg(
        F.min("term_start").alias("first_start"),
        F.max("term_start").alias("last_start"),
        F.max(F.coalesce("term_end", F.lit(OPEN_END))).alias("lapsed_on"),
    ).where(F.col("lapsed_on") <= F.lit(as_of))
    return policies.select("policy_id", "customer_id").distinct().join(ended, "policy_id").select(
        "policy_id", "customer_id", "first_start", "last_start", "lapsed_on",
        F.datediff(F.lit(as_of), "lapsed_on").alias("days_lapsed"),
    )


def policy_types(policies: DataFrame) -> DataFrame:
    """One type for each ``policy_id``: that of the latest start, then the smallest."""
    days_back = -F.coalesce(F.unix_date("policy_start_date"), F.lit(-(10**8)))
    latest = F.min(F.struct(days_back.alias("days_back"), "policy_type"))
    return policies.groupBy("policy_id").agg(latest["policy_type"].alias("policy_type"))


def claim_frequency(policies: DataFrame, claims: DataFrame, terms: DataFrame, as_of: dt.date) -> DataFrame:
    """Claims for each year of cover by policy type and calendar year, up to ``as_of``.

    Only claims dated on a covered day count, each once for a type and year."""
    types = policy_types(policies)
    until = F.least("end", F.lit(as_of + dt.timedelta(days=1)))
    years = F.sequence(F.year("start"), F.year(F.date_sub("end", 1)))
    exposure = (
        cover_periods(terms).withColumn("end", until).where("start < end")
        .join(types, "policy_id").withColumn("year", F.explode(years))
        .withColumn("days", F.expr("datediff(least(end, make_date(year + 1, 1, 1)), greatest(start, make_date(year, 1, 1)))"))
        .groupBy("policy_type", "year").agg((F.sum("days") / 365.25).alias("exposure_years"))
    )
    counted = (
        _with_periods(claims, terms).where(_COVERED).where(F.col("claim_date") <= F.lit(as_of))
        .join(types, "policy_id").select("policy_type", F.year("claim_date").alias("year"), "claim_id").distinct()
        .groupBy("policy_type", "year").agg(F.count(F.lit(1)).alias("claims"))
    )
    claims_made = F.coalesce("claims", F.lit(0))
    return exposure.join(counted, ["policy_type", "year"], "left").select(
        "policy_type", "year", "exposure_years", claims_made.alias("claims"),
        (claims_made / F.col("exposure_years")).alias("frequency"),
    )
