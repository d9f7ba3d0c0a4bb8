"""From raw documents to training tokens: grade, deduplicate, decontaminate, mix, encode.

Each stage takes ``(spark, docs, base)``, where ``docs`` is what the stage before it kept and
``base`` the folder of the tables, and returns documents with the columns they came with; the last
one returns what it wrote. Documents without a ``doc_id`` are dropped by the first stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.decontamination import contamination
from claimflow.llm.mixing import mixture
from claimflow.llm.near_duplicates import near_duplicates
from claimflow.llm.quality import graded, label_model
from claimflow.llm.tables import saved
from claimflow.llm.token_files import written_tokens
from claimflow.sources.tables import read_table


def select_quality(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep documents that are probably neither toxic nor of low quality."""
    grades = graded(docs, label_model(docs, read_table(spark, base, "labels")), least_grade=2)
    return docs.join(grades.where("selected").select("doc_id"), "doc_id", "left_semi")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near duplicates."""
    kept = near_duplicates(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])


def drop_contaminated(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = contamination(docs, read_table(spark, base, "benchmark")).where("NOT contaminated")
    return docs.join(found.select("doc_id"), "doc_id", "left_semi")


def mix_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Repeat documents as the mix takes them, a row for each time.

    Texts stay whole: where the mix takes part of a document, it is taken once more if that brings
    its source nearer to the target, and else not."""
    taken = mixture(docs, weights=[5, 2, 1]).select("doc_id", F.expr("(2 * taken + size) div (2 * greatest(size, 1))").alias("times")).where("times > 0")
    return docs.join(taken, "doc_id").withColumn("turn", F.explode(F.sequence(F.lit(1).cast("long"), F.col("times")))).select(docs.columns)


def write_token_files(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Encode the mix, write it in the binary token format and return each document's place,
    length and checksum as read back."""
    return written_tokens(docs)


STAGES = [
    ("select_quality", select_quality),
    ("drop_near_duplicates", drop_near_duplicates),
    ("drop_contaminated", drop_contaminated),
    ("mix_sources", mix_sources),
    ("write_token_files", write_token_files),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages in turn on ``documents``; each result is written and read back."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, base), f"pipeline/{name}")
    return docs
