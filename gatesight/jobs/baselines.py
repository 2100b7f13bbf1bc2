"""Jobs that build and incrementally update user baselines."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatesight.functions.times import start_of_week
from gatesight.plans import baselines
from gatesight.sources import files, scratch
from gatesight.sources.output import OutputDirectory, Tables
from gatesight.sources.versioned import (
    MergeOnReadTable,
    VersionedTable,
    date_to_version,
    latest_per_key,
    version_date,
)


@scratch.scope()
def build_baselines(spark: SparkSession, events_path: str, out_dir: str) -> Tables:
    """Write each user's profile to `baselines` and resources to `seen_resources` in one scan."""
    out = OutputDirectory(spark, out_dir)
    usage = scratch.materialize(
        baselines.aggregate_usage(spark.read.parquet(events_path)), "usage"
    )
    out.write_all(
        baselines=baselines.build_user_profiles(usage),
        seen_resources=usage.select("user_id", "resource").dropna().distinct(),
    )
    return out.tables


def update_baselines(
    spark: SparkSession,
    store_path: str,
    out_dir: str,
    through: dt.date | None = None,
    weeks_per_step: int = 1,
) -> Tables:
    """Merge pending loads into the stored baselines in weekly increments.

    Processes loads up to `through`, or the latest load. Applied loads are never reread, so a load
    must be complete before it is applied. A larger `weeks_per_step` processes a backlog in fewer
    scans while still keeping a version for every week.
    """
    baseline_store = BaselineStore(spark, out_dir)
    loads = spark.read.parquet(store_path)
    load_date = F.col("load_date")
    if through is not None:
        loads = loads.filter(load_date <= through)
    if last_applied_date := baseline_store.applied_through():
        loads = loads.filter(load_date > last_applied_date)

    weeks = sorted(
        loads.groupBy(start_of_week(load_date)).agg(F.max(load_date)).collect()
    )
    for start in range(0, len(weeks), weeks_per_step):
        week_starts, last_load_dates = zip(*weeks[start : start + weeks_per_step])
        baseline_store.apply(
            loads.filter(load_date.between(week_starts[0], last_load_dates[-1])),
            last_load_dates[-1],
        )

    if not weeks and not last_applied_date:
        empty_baselines = baselines.build_weekly_baselines(
            loads, baselines.find_new_resources(loads)
        )
        return {"current": empty_baselines, "versions": empty_baselines}
    return {
        "current": baseline_store.current.read(),
        "versions": baseline_store.versions(),
    }


class BaselineStore:
    """Versioned storage for the `current` baselines and the resources already counted in them.

    Each step writes to both tables, versioned by its last load date. The upsert into `current`
    runs last and commits the step, so partial writes from an interrupted step are ignored.
    Upserted rows are retained as the baseline version history.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.current = MergeOnReadTable(
            spark, files.join(base_dir, "current"), baselines.last_versions
        )
        self._known = VersionedTable(spark, files.join(base_dir, "known_resources"))

    def applied_through(self) -> dt.date | None:
        """Return the last load date included in the baselines."""
        committed_versions = self.current.changes.versions()
        return version_date(committed_versions[-1]) if committed_versions else None

    def apply(self, loads: DataFrame, last_load_date: dt.date) -> None:
        """Merge events from the next loads into the baselines."""
        committed_versions = self.current.changes.versions()
        version = date_to_version(last_load_date)
        known_resources = (
            self._known.scan(committed_versions) if committed_versions else None
        )
        new_resources = self._known.commit(
            version, baselines.find_new_resources(loads, known_resources)
        )
        self.current.commit(
            version,
            baselines.build_weekly_baselines(
                loads, new_resources, self.current.content()
            ),
        )

    def versions(self) -> DataFrame:
        """Return one row per user and week, keeping the latest if a week spans multiple steps."""
        upserts = self.current.changes
        return latest_per_key("user_id", "load_week")(upserts.scan(upserts.versions()))
