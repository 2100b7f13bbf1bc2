"""Analyst dashboard queries on the scored archive."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from gatesight.jobs import dashboard as jobs
from gatesight.plans import explain, triage, views
from gatesight.sources.scratch import create_temp_folder
from gatesight.sources.tables import read_table, read_tables, table_path

BACKUP_ACCOUNT_FILES = triage.Investigation(
    user_id="svc_backup",
    source="file",
    date_from=dt.date(2025, 2, 10),
    date_to=dt.date(2025, 2, 23),
    min_score=0.4,
)

LATE_FEBRUARY = triage.Investigation(
    date_from=dt.date(2025, 2, 10), date_to=dt.date(2025, 3, 2), min_score=0.4
)


def refresh_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the dashboard job and return the ranked table for each saved view."""
    paths = (table_path(data_dir, name) for name in ("scored_archive", "analyst_views"))
    return jobs.refresh_dashboard(
        spark, *paths, create_temp_folder(spark, "dashboard")
    )["ranked_table"]


def investigation_report(
    spark: SparkSession,
    data_dir: str,
    investigation: triage.Investigation = LATE_FEBRUARY,
) -> DataFrame:
    """Report an investigation's ranked events, selected event explanation, histogram and labels."""
    scored_path = table_path(data_dir, "scored_archive")
    out_dir = create_temp_folder(spark, "report")
    outputs = jobs.investigate(
        spark, scored_path, out_dir, investigation, all_findings=False
    )
    return outputs["panels"]


def filter_events(
    spark: SparkSession,
    data_dir: str,
    investigation: triage.Investigation = BACKUP_ACCOUNT_FILES,
) -> DataFrame:
    """Rank all events that match an investigation's filters."""
    return triage.investigate(
        read_table(spark, data_dir, "scored_archive"), investigation
    )


def ranked_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's global and per-user rank."""
    return triage.rank_events(read_table(spark, data_dir, "scored_archive"))


def filter_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the filter options: users, sources, and date and score bounds."""
    return triage.filter_choices(
        triage.user_totals(read_table(spark, data_dir, "scored_archive"))
    )


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard's headline metrics."""
    return triage.compute_headline_metrics(
        read_table(spark, data_dir, "scored_archive")
    )


def user_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily activity and anomaly metrics for each user."""
    return triage.user_timeline(read_table(spark, data_dir, "scored_archive"))


def alert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's flagged events into incidents."""
    return triage.group_into_incidents(read_table(spark, data_dir, "scored_archive"))


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the score histogram for each saved view."""
    return _load_panels(spark, data_dir).score_histograms()


def view_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count labelled events by attack pattern for each saved view."""
    return _load_panels(spark, data_dir).label_counts()


def view_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a human-readable explanation for each event in each saved view's ranked table."""
    return views.reasons(_load_panels(spark, data_dir).listed_events())


def event_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the selected event for each saved view."""
    return _load_panels(spark, data_dir).opened_events()


def feature_vs_normal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each event's features with their normal upper bounds."""
    return explain.compare_to_normal_bounds(
        read_table(spark, data_dir, "scored_archive")
    )


def user_normal_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each flagged event's features with the user's normal ranges."""
    return explain.compare_to_user_ranges(read_table(spark, data_dir, "scored_archive"))


def rule_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the single-feature rules on each event."""
    return explain.rule_flags(read_table(spark, data_dir, "scored_archive"))


def explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a human-readable explanation for each event."""
    return explain.explanations(read_table(spark, data_dir, "scored_archive"))


def severity_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each score to a percentage and a severity band."""
    return explain.severity_bands(read_table(spark, data_dir, "scored_archive"))


def top_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three features that most exceed their bounds for each flagged event."""
    return explain.top_deviations(read_table(spark, data_dir, "scored_archive"))


def _load_panels(spark: SparkSession, data_dir: str) -> views.Panels:
    return views.Panels(
        *read_tables(spark, data_dir, "scored_archive", "analyst_views")
    )
