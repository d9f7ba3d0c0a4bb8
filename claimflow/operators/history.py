"""Claims joined to the policyholder version that was valid on the claim date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Days before and after all dates, for versions without a start or an end.
SINCE_EVER, FOR_EVER = -(10**9), 10**9


def version_spans(history: DataFrame) -> DataFrame:
    """The version that holds for each customer on each day, as spans of days that don't overlap:
    ``customer_id``, ``start``, ``stop`` (days since 1970, the last one outside) and ``version``.

    Where several versions hold at once, the one of greatest tenure, then age, then region wins.
    """
    version = F.struct("customer_tenure_days", "customer_age", "customer_region", "valid_from")
    held = history.select(
        "customer_id", version.alias("version"),
        F.coalesce(F.unix_date("valid_from"), F.lit(SINCE_EVER)).alias("begin"), F.coalesce(F.unix_date("valid_to"), F.lit(FOR_EVER)).alias("end"),
    ).where("begin < end AND customer_id IS NOT NULL")
    edges = held.select("customer_id", F.explode(F.array("begin", "end")).alias("start")).distinct()
    spans = edges.withColumn("stop", F.lead("start").over(Window.partitionBy("customer_id").orderBy("start"))).where("stop IS NOT NULL")
    return spans.join(held, "customer_id").where("begin <= start AND start < end").groupBy("customer_id", "start", "stop").agg(F.max("version").alias("version"))


def with_version(claims: DataFrame, history: DataFrame) -> DataFrame:
    """``claims`` (``customer_id``, ``claim_date``) with age, region, tenure and ``valid_from`` of the
    policyholder version that holds on the claim date, or NULL. At most one span holds, so no claim is
    lost or multiplied, and the claims of one customer may be split over tasks."""
    spans = version_spans(history).withColumnRenamed("customer_id", "holder_id")
    day = F.unix_date("claim_date")
    joined = claims.join(spans, (F.col("customer_id") == F.col("holder_id")) & (day >= F.col("start")) & (day < F.col("stop")), "left")
    return joined.select(*(claims[name] for name in claims.columns), *(F.col(f"version.{name}") for name in ("customer_age", "customer_region", "customer_tenure_days", "valid_from")))
