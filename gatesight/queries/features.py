"""Queries that compute and summarize behavioural features of stored events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatesight.functions.events import event_week
from gatesight.jobs import features as jobs
from gatesight.plans import distributions, features
from gatesight.plans.ingest import latest_load_date
from gatesight.sources.output import OutputDirectory
from gatesight.sources.scratch import create_temp_folder
from gatesight.sources.tables import read_table, read_tables, table_path


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feature job and return every event with its eight features."""
    store_path = table_path(data_dir, "access_events")
    out_dir = create_temp_folder(spark, "features")
    return jobs.build_features(spark, store_path, out_dir)["features"].drop(
        "event_week"
    )


def refresh_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a feature table from earlier loads and return the rows upserted by the latest load."""
    store_path = table_path(data_dir, "access_events")
    out_dir = create_temp_folder(spark, "features")
    events = read_table(spark, data_dir, "access_events")
    latest_date = latest_load_date(events)
    prior_features = features.build_feature_table(
        events.filter(F.col("load_date") < latest_date)
    )
    OutputDirectory(spark, out_dir).write(
        "features", prior_features.select("*", event_week()), "event_week"
    )
    return jobs.refresh_features(spark, store_path, out_dir, latest_date)[
        "feature_changes"
    ]


def history_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much prior history is available for each event."""
    return features.history_depth(read_table(spark, data_dir, "access_events"))


def hour_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how far each event's hour deviates from the user's usual hours."""
    return features.hour_deviation(read_table(spark, data_dir, "access_events"))


def access_count_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute, per event, the ratio of the user's trailing 24-hour count to their daily average."""
    return features.access_count_ratio(read_table(spark, data_dir, "access_events"))


def distinct_resources_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute, per event, the ratio of the user's distinct resources that day to their baseline."""
    return features.distinct_resources_ratio(
        read_table(spark, data_dir, "access_events")
    )


def bytes_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of each transfer's size to the user's mean."""
    return features.bytes_ratio(read_table(spark, data_dir, "access_events"))


def geo_change_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score country changes between a user's consecutive VPN logins."""
    return features.geo_change_score(read_table(spark, data_dir, "access_events"))


def failed_attempt_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the user's failed sign-ins in the 24 hours before each event."""
    return features.failed_attempt_count(read_table(spark, data_dir, "access_events"))


def is_first_time_resource(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each user's first access to a resource."""
    return features.is_first_time_resource(read_table(spark, data_dir, "access_events"))


def is_rare_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how rare each event's action is in the user's history."""
    return features.is_rare_action(read_table(spark, data_dir, "access_events"))


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the distribution of each feature, with exact quartiles."""
    return distributions.feature_summary(read_table(spark, data_dir, "feature_rows"))


def approx_feature_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and 99th percentile of each feature."""
    return distributions.estimate_percentiles(
        read_table(spark, data_dir, "feature_rows")
    )


def label_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count featurized events by anomaly type, in descending order."""
    return distributions.label_breakdown(read_table(spark, data_dir, "feature_rows"))


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute nulls and standardize the features to zero mean and unit variance."""
    return distributions.standardize_features(
        read_table(spark, data_dir, "feature_rows")
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's drift since the last scored period."""
    return distributions.compute_drift(
        *read_tables(spark, data_dir, "scored_archive", "feature_rows")
    )
