"""A log table that is written in batches and partitioned by period."""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gatesight.sources import files
from gatesight.sources.versioned import VERSION


@dataclass(frozen=True)
class PartitionedLog:
    """A Parquet table partitioned by the integer column named by `period`, then by batch `version`.

    Reads list and open only the requested periods' partitions, regardless of the size of the log.
    Batches are committed in order. Rewriting a batch replaces it, and reads skip incomplete ones.
    """

    spark: SparkSession
    path: str
    period: str

    def commit(self, version: int, df: DataFrame) -> None:
        """Write one batch and record its commit."""
        df = df.withColumn(VERSION, F.lit(version).cast("long"))
        writer = df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path, "overwrite", [self.period, VERSION])
        commit_json = json.dumps({VERSION: version, "schema": df.schema.jsonValue()})
        files.write_note(self.spark, self._note(version), f"{commit_json}\n")

    def read(
        self,
        period_filter: Callable[[int], bool] = lambda _: True,
        before: int | None = None,
    ) -> DataFrame | None:
        """Return the matching periods' rows with their `version`, or None if there is no commit."""
        commit_texts = (
            files.read_text_file(self.spark, self._note(parity)) for parity in (0, 1)
        )
        commits = [json.loads(text) for text in commit_texts if text.endswith("\n")]
        if not commits:
            return None
        latest_commit = max(commits, key=lambda commit: commit[VERSION])
        schema = StructType.fromJson(latest_commit["schema"])
        periods = map(int, files.partition_values(self.spark, self.path, self.period))
        paths = [
            files.join(self.path, f"{self.period}={n}")
            for n in periods
            if period_filter(n)
        ]
        df = (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )
        end_version = (
            latest_commit[VERSION] + 1
            if before is None
            else min(before, latest_commit[VERSION] + 1)
        )
        return df.filter(F.col(VERSION) < end_version).select(*schema.names)

    def _note(self, version: int) -> str:
        # Alternate between two commit files, so a crash while writing one leaves the other intact.
        return files.join(self.path, f"_commit_{version % 2}")
