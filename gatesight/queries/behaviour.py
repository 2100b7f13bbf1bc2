"""Queries for per-user behavioural baselines and rule-based threat hunting."""

from pyspark.sql import DataFrame, SparkSession

from gatesight.jobs import baselines as jobs
from gatesight.plans import baselines, hunts, trimming
from gatesight.sources.scratch import create_temp_folder
from gatesight.sources.tables import read_table, read_tables, table_path


def user_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each user's baseline: hours, daily rate, transfer size, resources and countries."""
    events_path = table_path(data_dir, "access_events")
    return jobs.build_baselines(
        spark, events_path, create_temp_folder(spark, "baselines")
    )["baselines"]


def update_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each user's baseline, one per load week."""
    store_path = table_path(data_dir, "access_events")
    versions = jobs.update_baselines(
        spark, store_path, create_temp_folder(spark, "baselines")
    )["versions"]
    return versions.select(
        "user_id",
        "load_week",
        "new_events",
        "event_count",
        "mean_hour",
        "std_hour",
        "mean_bytes",
        "resource_count",
    )


def user_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's activity by hour of day."""
    return baselines.hour_profile(read_table(spark, data_dir, "access_events"))


def cold_start_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features for new users' first events from organisation-wide history."""
    return baselines.compute_cold_start_features(
        read_table(spark, data_dir, "access_events")
    )


def clean_bytes_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's mean transfer size after trimming outliers."""
    return trimming.compute_trimmed_bytes_baseline(
        read_table(spark, data_dir, "access_events")
    )


def unused_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watched resources that each user has never accessed."""
    return baselines.unused_resources(
        *read_tables(spark, data_dir, "access_events", "watched_resources")
    )


def new_country_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find VPN logins from a country not previously seen for the user."""
    return hunts.find_new_country_logins(read_table(spark, data_dir, "access_events"))


def failed_storm_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find brute-force episodes: bursts of failed logins that end in a success."""
    return hunts.find_brute_force_logins(read_table(spark, data_dir, "access_events"))


def delete_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bursts of deletes on resources that the user has not accessed before."""
    return hunts.find_delete_bursts(read_table(spark, data_dir, "access_events"))
