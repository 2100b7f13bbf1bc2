"""Queries for fitting isolation forests and scoring events."""

from pyspark.sql import DataFrame, SparkSession

from gatesight.jobs import detect as jobs
from gatesight.jobs import end_to_end, retraining
from gatesight.jobs.ingest import IngestOptions
from gatesight.model import bags, store, training
from gatesight.model.forest import ForestSettings
from gatesight.model.scoring import DEFAULT_CUTOFF, with_scores
from gatesight.plans import detection, tuning
from gatesight.sources.scratch import create_temp_folder
from gatesight.sources.tables import feeds_as_csv, read_table, table_path

_EVENT_COLUMNS = ("event_id", "user_id", "event_ts")


def detect_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a forest on the feature rows, score them and flag the top 1%."""
    features_path = table_path(data_dir, "feature_rows")
    out_dir = create_temp_folder(spark, "detect")
    return jobs.detect_anomalies(spark, features_path, out_dir)["scored"].drop(
        "event_week"
    )


def feeds_to_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feeds as CSV, run the end-to-end pipeline and return the scored, ranked events."""
    out_dir = create_temp_folder(spark, "stages")
    with feeds_as_csv(spark, data_dir) as raw_dir:
        outputs = end_to_end.feeds_to_scores(
            spark, raw_dir, out_dir, intake=IngestOptions(multiline=True)
        )
    return outputs["ranked"]


def score_latest_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and rank the latest load with the saved forest, using full history for features."""
    paths = (table_path(data_dir, name) for name in ("access_events", "forest_nodes"))
    return jobs.score_load(spark, *paths, create_temp_folder(spark, "daily"))[
        "load_scores"
    ]


def forest_bags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events sampled to train each tree."""
    return bags.sample_bags(
        read_table(spark, data_dir, "feature_rows").select("event_id")
    )


def fit_forest(
    spark: SparkSession, data_dir: str, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Fit a forest on the feature rows, save it and return the saved split and leaf nodes."""
    forest = training.fit(read_table(spark, data_dir, "feature_rows"), settings)
    model_path = create_temp_folder(spark, "model")
    store.save(spark, store.Model(forest, seed=settings.seed), model_path)
    return store.read_nodes(spark, model_path)


def score_with_saved_forest(
    spark: SparkSession, data_dir: str, cutoff: float = DEFAULT_CUTOFF
) -> DataFrame:
    """Score the feature rows with the saved forest."""
    model = store.load(spark, table_path(data_dir, "forest_nodes"))
    scored = with_scores(
        read_table(spark, data_dir, "feature_rows"), model.forest, cutoff
    )
    return scored.select(
        *_EVENT_COLUMNS, "mean_path_length", "anomaly_score", "predicted_anomaly"
    )


def score_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's contribution to isolating each event in the saved forest."""
    model = store.load(spark, table_path(data_dir, "forest_nodes"))
    return detection.compute_feature_contributions(
        read_table(spark, data_dir, "feature_rows"), model.forest
    )


def forest_leaf_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the leaf distributions of the feature rows and the saved forest's training rows."""
    model = store.load(spark, table_path(data_dir, "forest_nodes"))
    return detection.compute_leaf_distribution(
        read_table(spark, data_dir, "feature_rows"), model.forest
    )


def score_new_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a model on the archive, then reload it to score the feature rows."""
    model_path = create_temp_folder(spark, "model")
    out_dir = create_temp_folder(spark, "score")
    jobs.train_model(spark, table_path(data_dir, "scored_archive"), model_path)
    outputs = jobs.score_events(
        spark, table_path(data_dir, "feature_rows"), model_path, out_dir
    )
    return outputs["scored"].select(
        *_EVENT_COLUMNS, "anomaly_score", "cutoff", "predicted_anomaly"
    )


def weekly_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each week's feature rows with a model trained on the previous week."""
    features_path = table_path(data_dir, "feature_rows")
    out_dir = create_temp_folder(spark, "weekly")
    return retraining.retrain_weekly(spark, features_path, out_dir)["weekly_scores"]


def tune_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ranking quality across nine combinations of tree count and sample size."""
    return tuning.compare_forest_sizes(read_table(spark, data_dir, "feature_rows"))


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drop in detection quality when each feature is omitted."""
    return tuning.ablate_features(read_table(spark, data_dir, "feature_rows"))


def contamination_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and evaluate the exact score thresholds that flag 1%, 1.5% and 2% of the archive."""
    return detection.evaluate_thresholds(read_table(spark, data_dir, "scored_archive"))


def approx_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the score threshold that flags 1% of the archive."""
    return detection.estimate_threshold(read_table(spark, data_dir, "scored_archive"))
