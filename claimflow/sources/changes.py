"""Tables kept as batches of a stream, and keyed ones of which a batch updates a few keys.

Each micro-batch writes only the rows that it changed; reading takes the latest row of each key.
Now and then a batch also writes a snapshot, so that reading never goes through all changes.
A batch that is repeated after a failure replaces its own earlier output. Folders without
Spark's success marker are not read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.sources import files


class BatchTable:
    """Rows that each micro-batch adds."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _batches(self, kind: str, after: int = -1) -> list[int]:
        """Completely written batches of ``kind`` later than ``after``, in order."""
        names = files.list_names(self.spark, f"{self.root}/{kind}")
        found = sorted(int(n.removeprefix("batch=")) for n in names if n.startswith("batch="))
        return [b for b in found if b > after and files.exists(self.spark, f"{self.root}/{kind}/batch={b}/_SUCCESS")]

    def _read(self, kind: str, batches: list[int]) -> DataFrame:
        folder = f"{self.root}/{kind}"
        return self.spark.read.option("basePath", folder).parquet(*[f"{folder}/batch={b}" for b in batches])

    def append(self, rows: DataFrame, batch: int) -> None:
        """Write the rows of micro-batch ``batch``."""
        rows.write.mode("overwrite").parquet(f"{self.root}/changes/batch={batch}")

    def read(self) -> DataFrame:
        """The rows of all complete batches."""
        batches = self._batches("changes")
        if not batches:
            raise FileNotFoundError(f"no complete batch under {self.root}")
        return self._read("changes", batches).drop("batch")


class ChangeTable(BatchTable):
    """The latest row of each ``key``; batches write those that they changed."""

    def __init__(self, spark: SparkSession, root: str, key: str, snapshot_every: int = 50):
        super().__init__(spark, root)
        self.key = key
        self.snapshot_every = snapshot_every

    def append(self, rows: DataFrame, batch: int) -> None:
        """Write the new rows of the keys that micro-batch ``batch`` changed."""
        super().append(rows, batch)
        if (batch + 1) % self.snapshot_every == 0:
            self.read().write.mode("overwrite").parquet(f"{self.root}/snapshots/batch={batch}")

    def read(self) -> DataFrame:
        """The latest row of each key."""
        snapshot = self._batches("snapshots")[-1:]
        changes = self._batches("changes", after=snapshot[0] if snapshot else -1)
        parts = [self._read(kind, b) for kind, b in (("snapshots", snapshot), ("changes", changes)) if b]
        if not parts:
            raise FileNotFoundError(f"no complete batch under {self.root}")
        rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        columns = [c for c in rows.columns if c != "batch"]
        latest = rows.groupBy(self.key).agg(F.max_by(F.struct(*columns), "batch").alias("row"))
        return latest.select("row.*")
