"""Tables stored by month, of which a refresh replaces only some.

Each refresh writes the months it changes to a folder of its own and then commits a list that
says in which folder every month lies. Files of other months are never touched, and a refresh
that stops half-way leaves the table as it was.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.sources import files


class MonthlyTable:
    """Rows with a date column ``month``, NULL included, below the folder ``root``."""

    def __init__(self, spark: SparkSession, root: str, month: str):
        self.spark, self.root, self.month = spark, root.rstrip("/"), month

    def _commits(self) -> list[str]:
        return [n for n in files.list_names(self.spark, f"{self.root}/_commits") if n.endswith(".json")]

    def exists(self) -> bool:
        return bool(self._commits())

    def state(self) -> dict:
        """The last commit: ``schema``, ``folders`` (by month) and ``rewritten``, the months it wrote."""
        return json.loads(files.read_text(self.spark, f"{self.root}/_commits/{self._commits()[-1]}"))

    def read(self) -> DataFrame:
        """All rows, with the column ``month_rewritten``: whether the last refresh wrote their month."""
        state = self.state()
        rewritten = F.coalesce(F.col(self.month).cast("string"), F.lit("none")).isin(state["rewritten"])
        reader = self.spark.read.schema(state["schema"])
        paths = [f"{self.root}/{folder}" for folder in state["folders"].values()]
        rows = reader.parquet(*paths) if paths else self.spark.createDataFrame([], state["schema"])
        return rows.withColumn("month_rewritten", rewritten)

    def replace(self, rows: DataFrame, months: Iterable[date | None]) -> None:
        """Put ``rows`` in the place of everything stored for ``months``."""
        names = {month.isoformat() if month else "none" for month in months}
        folders = dict(self.state()["folders"]) if self.exists() else {}
        if names:
            run = f"run={uuid.uuid4().hex}"
            stored = F.coalesce(F.col(self.month).cast("string"), F.lit("none"))
            # A month's rows meet in few tasks, so that it has few files; a large one is split.
            rows.withColumn("stored", stored).repartition("stored", F.pmod(F.xxhash64(*rows.columns), F.lit(4))).write.partitionBy("stored").parquet(f"{self.root}/{run}")
            written = {n.removeprefix("stored=") for n in files.list_names(self.spark, f"{self.root}/{run}") if n.startswith("stored=")}
            folders = {name: folder for name, folder in folders.items() if name not in names}
            folders |= {name: f"{run}/stored={name}" for name in written}
        schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in rows.schema)
        state = {"schema": schema, "folders": dict(sorted(folders.items())), "rewritten": sorted(names)}
        files.write_text(self.spark, f"{self.root}/_commits/{len(self._commits()):09d}.json", json.dumps(state))
