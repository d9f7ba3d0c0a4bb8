"""Mix the sources of a corpus to target weights.

Each source gets a share of the mix by its weight, but is repeated at most ``max_epochs`` times;
what that cuts off goes to the other sources by weight, until no source is above its limit
(water-filling). A source's target then becomes whole repetitions of all its documents and one
fractional repetition: documents in a seeded order until the target is met.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimflow.llm.tables import saved
from claimflow.sources.tables import read_table

WHITE_SPACE = "[ \\t-\\r]+"
# A source's documents are ordered in so many parts at once.
PARTS = 1024


def text_size(text: str = "text") -> F.Column:
    """Number of words, runs without ASCII white space, of a text; 0 for null."""
    words = F.split(F.coalesce(text, F.lit("")), WHITE_SPACE)
    blank = lambda k: (F.element_at(words, k) == "").cast("long")
    return F.size(words).cast("long") - blank(1) - F.when(F.size(words) > 1, blank(-1)).otherwise(0)


def source_targets(sizes: DataFrame, weights: list[float], total: float, max_epochs: float) -> DataFrame:
    """``source``, ``source_size``, ``target`` for ``sizes``, one row a source.

    ``weights`` go to the sources by code point, null last, and repeat. The targets sum to
    ``total`` times all sizes, or less where all sources are at their limit.

    In order of limit over weight, the sources at their limit come first. The level, target over
    weight of the rest, is highest when exactly those are taken out.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")).cast("double")
    sources = sizes.withColumns({"weight": weight, "most": F.col("source_size") * float(max_epochs)})
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rising = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("most").over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    others = F.sum("weight").over(rising.rowsBetween(0, Window.unboundedFollowing))
    levels = sources.withColumn("level", (F.sum("source_size").over(everything) * float(total) - full) / others)
    return levels.select("source", "source_size", F.least("most", F.col("weight") * F.max("level").over(everything)).alias("target"))


def mixture(docs: DataFrame, weights: list[float], total: float = 1.5, max_epochs: float = 2, seed: int = 0) -> DataFrame:
    """How much of each document the mix takes.

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns are ignored. Returns
    ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target`` (its source's) and
    ``taken``, words with repeats: whole repetitions, and in each source at most one document in
    part, so that the source's words sum to its target within one. Null is a source like others;
    a document without words gives none. The same rows and seed give the same mix.
    """
    order = F.xxhash64(F.lit(seed), "doc_id", F.col("size"))
    sized = saved(docs.select("doc_id", "source", text_size().alias("size")).select("*", order.alias("draw")), "document_sizes")
    sized = sized.withColumn("part", F.pmod("draw", F.lit(PARTS)))
    parts = sized.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    targets = source_targets(parts.groupBy("source").agg(F.sum("part_size").alias("source_size")), weights, total, max_epochs)
    earlier = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("part_start", F.coalesce(F.sum("part_size").over(earlier("source").orderBy("part")), F.lit(0)))
    joined = lambda a, b, *more: a.source.eqNullSafe(b.source) if not more else a.source.eqNullSafe(b.source) & (a.part == b.part)
    parts = parts.join(targets, joined(parts, targets)).select(parts.source, "part", "part_start", "source_size", "target")
    placed = sized.withColumn("start", F.coalesce(F.sum("size").over(earlier("source", "part").orderBy("draw", "doc_id")), F.lit(0)))
    placed = placed.join(parts, joined(placed, parts, "part")).select("doc_id", placed.source, "size", "source_size", "target", (F.col("start") + F.col("part_start")).alias("start"))
    whole = F.floor(F.coalesce(F.try_divide("target", "source_size"), F.lit(0)))
    rest = F.round(F.col("target") - whole * F.col("source_size")).cast("long")
    part = F.greatest(F.lit(0), F.least("size", rest - F.col("start")))
    return placed.select("doc_id", "source", "size", "source_size", "target", (whole * F.col("size") + part).alias("taken"))


def document_mixture(spark: SparkSession, base: str) -> DataFrame:
    """All ``documents`` mixed to half as many words again, sources weighing 5, 2 and 1 in turn."""
    return mixture(read_table(spark, base, "documents"), weights=[5, 2, 1]).select("doc_id", "size", "source_size", "target", "taken")
