"""How claims develop: loss triangles, chain-ladder estimates and the paths claims take."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimflow.functions.dates import utc_month
from claimflow.operators.ranking import grouped_median

MONEY = "decimal(22,2)"
HOUR_MICROS = 3_600_000_000


def loss_triangle(events: DataFrame, as_of: str = "2026-06-30") -> DataFrame:
    """Reported claims and their cost by month of origin and months since, up to the month end
    ``as_of``.

    A claim's origin is the month of its first event. At a month end it has the status and amount of
    its latest events among those that had happened and arrived by then; denied claims cost nothing.
    Its state changes only in months in which events become known, so the triangle adds up these
    changes over time instead of reading the feed for every month end. Redelivered events are equal
    and change nothing.
    """
    end = F.trunc(F.lit(as_of).cast("date"), "month").cast("date")
    latest = lambda column: F.max(F.when(F.col(column).isNotNull(), F.struct("event_time", "event_id", column)))
    months = events.repartition("claim_id").groupBy("claim_id", utc_month(F.greatest("event_time", "ingest_time")).alias("month")).agg(
        F.min("event_time").alias("first"), latest("claim_status").alias("status"), latest("claim_amount").alias("amount")
    )
    claim = Window.partitionBy("claim_id")
    so_far = claim.orderBy("month")
    states = months.select(
        "claim_id", "month", utc_month(F.min("first").over(claim)).alias("origin_month"),
        F.max("status").over(so_far)["claim_status"].alias("status"), F.max("amount").over(so_far)["claim_amount"].alias("amount"),
    )
    cost = F.when(F.col("status") == "Denied", 0).otherwise(F.coalesce("amount", F.lit(0))).cast("decimal(12,2)")
    states = states.withColumn("cost", cost).withColumn("earlier", F.lag("cost").over(so_far))
    changes = states.groupBy("origin_month", "month").agg(
        F.count_if(F.col("earlier").isNull()).alias("reported"), F.sum(F.col("cost") - F.coalesce("earlier", F.lit(0))).alias("change")
    )
    # From here on there is at most a row for each pair of calendar months.
    series = F.explode(F.sequence("origin_month", end, F.expr("INTERVAL 1 MONTH"))).alias("month")
    cells = changes.where(F.col("origin_month") <= end).select("origin_month").distinct().select("origin_month", series)
    upto = Window.partitionBy("origin_month").orderBy("month")
    return cells.join(changes, ["origin_month", "month"], "left").select(
        "origin_month", (F.row_number().over(upto) - 1).alias("development_month"),
        F.sum(F.coalesce("reported", F.lit(0))).over(upto).alias("reported_claims"),
        F.coalesce(F.sum("change").over(upto), F.lit(0)).cast(MONEY).alias("incurred"),
    )


def chain_ladder(triangle: DataFrame) -> DataFrame:
    """The final cost of each origin month's claims, by the chain-ladder method.

    How much cost grows from one development month to the next is taken over all origin months that
    have both; the products of these factors carry each origin's latest cost to the greatest age in
    ``triangle`` (from ``loss_triangle``).
    """
    origin = Window.partitionBy("origin_month").orderBy("development_month")
    pairs = triangle.withColumn("next", F.lead("incurred").over(origin))
    total = lambda column: F.sum(column).cast("double")
    grown = pairs.where("next IS NOT NULL").groupBy("development_month").agg(total("incurred").alias("base"), total("next").alias("grown"))
    factor = F.when(F.col("base") > 0, F.col("grown") / F.col("base")).otherwise(1.0)
    # One row for each age in months.
    onward = grown.select("development_month", F.product(factor).over(Window.orderBy(F.desc("development_month"))).alias("onward"))
    latest = pairs.where("next IS NULL").select("origin_month", "development_month", F.col("incurred").alias("latest_incurred"))
    to_ultimate = F.coalesce("onward", F.lit(1.0))
    return latest.join(onward, "development_month", "left").select(
        "origin_month", "development_month", "latest_incurred", to_ultimate.alias("factor_to_ultimate"),
        (F.col("latest_incurred").cast("double") * to_ultimate).alias("ultimate"),
    )


def process_paths(events: DataFrame) -> DataFrame:
    """Each sequence of steps that claims go through, with how many do and the exact median of the
    seconds from first to last event.

    Steps are event types in order of time, then event_id; a decision adds its outcome. Redelivered
    events are equal and count once.
    """
    step = F.when(F.col("event_type") == "decided", F.concat_ws(":", "event_type", "claim_status")).otherwise(F.col("event_type"))
    taken = events.groupBy("claim_id").agg(F.array_sort(F.collect_set(F.struct(F.unix_micros("event_time").alias("at"), "event_id", step.alias("step")))).alias("steps"))
    lasted = F.element_at("steps", -1)["at"] - F.element_at("steps", 1)["at"]
    paths = taken.select(F.array_join("steps.step", " > ").alias("path"), lasted.alias("micros"))
    return grouped_median(paths, "path", "micros", HOUR_MICROS).select("path", F.col("n").alias("claims"), (F.col("median") / 1_000_000).alias("median_seconds"))
