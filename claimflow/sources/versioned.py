"""Tables that are replaced atomically: each commit writes a new version folder and then
creates one commit marker; readers use the newest committed version.

A job that stops part-way leaves at most an uncommitted version folder, which readers
never see, so a table is always either the old or the new version - never a mix - and a
merge can read the current version while writing the next one. Tables that belong together
are parts of one version, so one marker commits them all.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from claimflow.sources import files

_COMMITS = "_commits"


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _commit_names(self) -> list[str]:
        return [n for n in files.list_names(self.spark, f"{self.root}/{_COMMITS}") if n.endswith(".commit")]

    def current_version(self) -> str | None:
        names = self._commit_names()
        if not names:
            return None
        return files.read_text(self.spark, f"{self.root}/{_COMMITS}/{names[-1]}").strip()

    def exists(self) -> bool:
        return self.current_version() is not None

    def read(self, part: str = "") -> DataFrame:
        """The newest committed version, or one part of it."""
        version = self.current_version()
        if version is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        return self.spark.read.parquet(f"{self.root}/{version}/{part}".rstrip("/"))

    def commit(self, df: DataFrame | Mapping[str, DataFrame]) -> str:
        """Write a table, or several as named parts, as a new version and commit it; returns
        the version name."""
        sequence = len(self._commit_names())
        version = f"v{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
        parts = {"": df} if isinstance(df, DataFrame) else df
        for part, rows in parts.items():
            rows.write.mode("errorifexists").parquet(f"{self.root}/{version}/{part}".rstrip("/"))
        # Creating the marker is the commit: it fails if a concurrent writer took the
        # same sequence number first.
        files.write_text(
            self.spark, f"{self.root}/{_COMMITS}/{sequence:012d}.commit", version, overwrite=False
        )
        return version
