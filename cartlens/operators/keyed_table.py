"""A folder-backed table that keeps the latest version of every key.

A merge only appends: rows go to a folder of their batch, and reading keeps the
greatest version of each key.  So nothing is lost or applied twice when a batch
runs again, with the same rows or with more, or when a job restarts from an
older point or under a new checkpoint.  A failed write leaves nothing behind.

``compact`` writes the table's rows once into the next generation of the table;
later merges and reads use the newest generation that is complete.  Earlier ones
stay for readers that still use them, until a retention rule removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.operators.versions import latest_version


class LatestVersionTable:
    def __init__(self, spark: SparkSession, root: str, key: str = "line_id", version_col: str = "ingested_at"):
        self.spark, self.root, self.key, self.version_col = spark, root, key, version_col

    def generation(self) -> int | None:
        """The newest complete generation; None for a table without data."""
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        done = hadoop.Path(f"{self.root}/generation=*/_SUCCESS")
        found = done.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(done) or []
        return max((int(f.getPath().getParent().getName().partition("=")[2]) for f in found), default=None)

    def _path(self, generation: int) -> str:
        return f"{self.root}/generation={generation}"

    def merge(self, rows: DataFrame, batch: str | F.Column) -> None:
        """Upsert ``rows``.  ``batch`` names their batch, or is a column that does."""
        name = F.lit(batch) if isinstance(batch, str) else batch.cast("string")
        # A file or a few for each batch, however many batches come at once.
        (rows.withColumn("batch", name).hint("rebalance", "batch").write.mode("append").partitionBy("batch").parquet(self._path(self.generation() or 0)))

    def _stored(self) -> DataFrame:
        generation = self.generation()
        if generation is None:
            raise FileNotFoundError(f"no data in {self.root}")
        return self.spark.read.option("recursiveFileLookup", False).parquet(self._path(generation))

    def last_batch(self) -> str | None:
        """The greatest batch name merged since the table was last compacted: a
        daily job that restarts goes on from that day."""
        return self._stored().agg(F.max(F.col("batch").cast("string"))).first()[0]

    def read(self) -> DataFrame:
        return latest_version(self._stored().drop("batch"), self.key, self.version_col)

    def compact(self) -> None:
        last, rows = self.last_batch(), self.read()
        rows.withColumn("batch", F.lit(last)).write.mode("overwrite").partitionBy("batch").parquet(self._path(self.generation() + 1))
