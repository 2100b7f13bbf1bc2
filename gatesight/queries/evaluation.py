"""Queries that evaluate the scored archive against its ground-truth labels."""

from pyspark.sql import DataFrame, SparkSession

from gatesight.plans import evaluation
from gatesight.sources.tables import read_table, read_tables


def validate_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and confusion counts for the top 50/100/200 and flagged events."""
    return evaluation.compute_validation_metrics(
        read_table(spark, data_dir, "scored_archive")
    )


def pattern_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events of each attack pattern that rank in the top 200."""
    return evaluation.pattern_detection(read_table(spark, data_dir, "scored_archive"))


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC AUC and average precision for each attack pattern."""
    return evaluation.ranking_quality(read_table(spark, data_dir, "scored_archive"))


def rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each rule fires on each attack pattern and on normal events."""
    return evaluation.rule_coverage(read_table(spark, data_dir, "scored_archive"))


def zscore_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the forest's top-k results with those of a baseline z-score detector."""
    return evaluation.zscore_comparison(read_table(spark, data_dir, "scored_archive"))


def alerts_by_persona(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flagged events and false positives for each user persona."""
    return evaluation.alerts_by_persona(
        *read_tables(spark, data_dir, "scored_archive", "user_directory")
    )
