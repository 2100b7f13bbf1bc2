"""Jobs that build and incrementally refresh the feature table.

The table is partitioned by week so that a refresh rewrites only the latest partitions. Feature
computation partitions events by user, so each task would write a small file to every week. To avoid
this, rows are repartitioned by week before writing, and large weeks are split by row count.
"""

import datetime as dt

from pyspark.sql import SparkSession

from gatesight.functions.events import event_week, has_user_and_timestamp
from gatesight.jobs.daily import get_changed_features
from gatesight.operators.regrouping import repartition_for_write
from gatesight.plans import distributions, features
from gatesight.plans.ingest import latest_load_date
from gatesight.schema import identity_columns
from gatesight.sources import scratch
from gatesight.sources.output import OutputDirectory, Tables
from gatesight.sources.upsert import upsert


@scratch.scope()
def build_features(spark: SparkSession, events_path: str, out_dir: str) -> Tables:
    """Compute features for every event from its user's earlier events.

    Writes `features`, `unattributed` (rows missing a user or timestamp), `feature_report`
    and `label_report`.
    """
    out = OutputDirectory(spark, out_dir)
    events = spark.read.parquet(events_path)
    key, *other_ids = identity_columns(events.columns)
    feature_table = features.build_feature_table(events, key, other_ids)
    weeks = events.filter(has_user_and_timestamp()).select(event_week())
    repartitioned = repartition_for_write(
        feature_table.select("*", event_week()), "event_week", weeks
    )
    stored_features = out.write("features", repartitioned, "event_week")
    out.write_all(
        unattributed=features.get_unattributed_events(events),
        feature_report=lambda: distributions.feature_summary(stored_features, key),
        label_report=lambda: distributions.label_breakdown(stored_features),
    )
    return out.tables


@scratch.scope()
def refresh_features(
    spark: SparkSession, store_path: str, out_dir: str, load_date: dt.date | None = None
) -> Tables:
    """Upsert the changes from one load (the latest by default) into an existing `features` table.

    Run once per load, in any order. The upserted rows are also written to `feature_changes`,
    partitioned by load date.
    """
    out = OutputDirectory(spark, out_dir)
    event_store = spark.read.parquet(store_path)
    load_date = load_date or latest_load_date(event_store)
    changes = get_changed_features(event_store, load_date, out_dir)
    updates = out.write_load("feature_changes", changes, load_date).drop("change_kind")
    upsert(
        updates.select("*", event_week()),
        out.path("features"),
        "event_id",
        "event_week",
    )
    return out.tables
