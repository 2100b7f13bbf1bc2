"""Parquet table writers and job output directory management."""

import datetime as dt
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gatesight.parallel import run_concurrently
from gatesight.sources import files

Tables = dict[str, DataFrame]

_TABLE_MANIFEST = "_own_tables"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def overwrite_table(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite the table at `path` and return a DataFrame that reads it back."""
    spark = df.sparkSession
    df.write.option("partitionOverwriteMode", "static").parquet(
        path, "overwrite", partition_by
    )
    if partition_by and not files.has_partitions(spark, path, partition_by):
        # An empty partitioned write creates no data files, so readers could not infer the schema.
        empty_df = df.drop(partition_by).limit(0)
        empty_df.write.parquet(files.join(path, f"{partition_by}={_NULL_PARTITION}"))
    return spark.read.schema(df.schema).parquet(path)


class OutputDirectory:
    """A folder with one subfolder per table. `tables` holds DataFrames for those written so far.

    A manifest tracks the tables that jobs have created in the folder. Only those can be
    overwritten, so a job given the wrong output path fails instead of destroying unrelated data.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.tables: Tables = {}

    def path(self, *parts: str) -> str:
        """Return a path under the output folder."""
        return files.join(self.folder, *parts)

    def write(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Create or overwrite a table."""
        self.tables[name] = overwrite_table(df, self._claim(name), partition_by)
        return self.tables[name]

    def write_load(
        self, name: str, df: DataFrame, load_date: dt.date | None
    ) -> DataFrame:
        """Overwrite one `load_date` partition of a table, leaving the others unchanged."""
        partition = f"load_date={load_date or _NULL_PARTITION}"
        self.tables[name] = overwrite_table(
            df, files.join(self._claim(name), partition)
        )
        return self.tables[name]

    def write_all(self, **tables: DataFrame | Callable[[], DataFrame]) -> None:
        """Write tables concurrently. Pass a callable if building a plan triggers Spark jobs."""

        def write_table(
            name: str, source: DataFrame | Callable[[], DataFrame]
        ) -> DataFrame:
            return overwrite_table(
                source if isinstance(source, DataFrame) else source(), self._claim(name)
            )

        outputs = run_concurrently(
            self.spark, (partial(write_table, *table) for table in tables.items())
        )
        self.tables.update(zip(tables, outputs))

    def _claim(self, name: str) -> str:
        path = self.path(name)
        manifest_entry = self.path(_TABLE_MANIFEST, name)
        if not files.exists(self.spark, manifest_entry):
            if files.exists(self.spark, path):
                raise FileExistsError(
                    f"{path} is in the way, and no earlier run wrote it"
                )
            files.write_note(self.spark, manifest_entry, "")
        return path
