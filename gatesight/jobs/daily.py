"""Compute features for a daily load at a cost that scales with load size, not history length.

Loads entirely before the new load's lookback window are aggregated into a baseline snapshot, so
their event store partitions are not read again. The snapshot advances one week at a time.
"""

import datetime as dt
import hashlib
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatesight.functions.times import utc_midnight
from gatesight.operators.multisets import union_all
from gatesight.plans import history
from gatesight.plans.features import (
    compute_incremental_features,
    get_lookback_start_date,
)
from gatesight.schema import CONTEXT, FEATURES, LABELS
from gatesight.sources import files
from gatesight.sources.versioned import (
    VERSION,
    VersionedTable,
    date_to_version,
    version_date,
)

_LOAD_PARTITION_PATTERN = re.compile(r"/load_date=(\d{4}-\d\d-\d\d)/")


def get_changed_features(
    store: DataFrame, load_date: dt.date | None, out_dir: str
) -> DataFrame:
    """Return the feature rows that a daily load inserts or may update, with their `change_kind`.

    Events in the load are 'inserted'. Previously loaded events that follow one of them in the same
    user's history are 'restated'. Baseline snapshots are stored under `out_dir`.
    """
    in_load = F.col("load_date") == load_date
    snapshots = WeeklyBaselineSnapshots(store, files.join(out_dir, "settled_loads"))
    baseline, events = snapshots.divide(get_lookback_start_date(store.filter(in_load)))
    change_kind = F.when(in_load, "inserted").otherwise("restated").alias("change_kind")
    return (
        compute_incremental_features(events, in_load, baseline)
        .filter(F.col("load_date") <= load_date)
        .select("event_id", change_kind, *CONTEXT, *FEATURES, *LABELS)
    )


class WeeklyBaselineSnapshots:
    """Baseline snapshots, each covering all events loaded and timestamped before a given Monday.

    The few events loaded before that Monday but dated on or after it are stored unaggregated.
    A snapshot is valid only while the store has exactly the source files it was built from.
    """

    def __init__(self, store: DataFrame, base_dir: str):
        self.store = store
        self.spark = store.sparkSession
        self.folder = base_dir
        self._baselines = VersionedTable(self.spark, files.join(base_dir, "baselines"))
        self._ahead = VersionedTable(self.spark, files.join(base_dir, "dated_ahead"))
        partition_matches = filter(
            None, map(_LOAD_PARTITION_PATTERN.search, store.inputFiles())
        )
        self._files = sorted((match[1], match.string) for match in partition_matches)

    def divide(self, cutoff_date: dt.date | None) -> tuple[DataFrame, DataFrame]:
        """Split the store into a baseline of events before the cutoff and all events not in it.

        Without `load_date` partitions, old loads cannot be pruned, so no snapshot is stored.
        """
        if cutoff_date is None:
            return history.build_historical_baseline(self.store.limit(0)), self.store
        if not self._files:
            return _split_at_date(self.store, cutoff_date)
        week_start = cutoff_date - dt.timedelta(days=cutoff_date.weekday())
        if not self._is_current(week_start):
            self._settle(week_start)
        return self._as_of(week_start)

    def _settle(self, week_start: dt.date) -> None:
        snapshot_dates = map(
            version_date,
            reversed(self._baselines.versions(date_to_version(week_start))),
        )
        last_valid_date = next(filter(self._is_current, snapshot_dates), None)
        prior_baseline, events = (
            self._as_of(last_valid_date) if last_valid_date else self.divide(None)
        )
        baseline_delta, future_events = _split_at_date(
            events.filter(F.col("load_date") < week_start), week_start
        )
        files.write_note(self.spark, self._note(week_start), "")
        self._baselines.commit(
            date_to_version(week_start),
            history.merge_historical_baselines(prior_baseline.union(baseline_delta)),
        )
        self._ahead.commit(date_to_version(week_start), future_events)
        files.write_note(
            self.spark, self._note(week_start), self._files_before(week_start)
        )

    def _as_of(self, week_start: dt.date) -> tuple[DataFrame, DataFrame]:
        baseline, future_events = (
            table.scan([date_to_version(week_start)]).drop(VERSION)
            for table in (self._baselines, self._ahead)
        )
        remaining_loads = self.store.filter(
            (F.col("load_date") >= week_start) | F.isnull("load_date")
        )
        return baseline, union_all([remaining_loads, future_events])

    def _is_current(self, week_start: dt.date) -> bool:
        return files.read_text_file(
            self.spark, self._note(week_start)
        ) == self._files_before(week_start)

    def _files_before(self, week_start: dt.date) -> str:
        paths = [
            path
            for load_date, path in self._files
            if load_date < week_start.isoformat()
        ]
        return hashlib.sha256("\n".join(paths).encode()).hexdigest()

    def _note(self, week_start: dt.date) -> str:
        return files.join(self.folder, "made_from", week_start.isoformat())


def _split_at_date(
    events: DataFrame, cutoff_date: dt.date
) -> tuple[DataFrame, DataFrame]:
    before_cutoff = F.col("event_ts") < utc_midnight(F.lit(cutoff_date))
    return history.build_historical_baseline(
        events.filter(before_cutoff)
    ), events.filter(~before_cutoff)
