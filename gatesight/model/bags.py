"""Draw each tree's training sample (its *bag*) from the full feature table."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatesight.functions.draws import uniform
from gatesight.model.forest import ForestSettings


def sample_bags(
    df: DataFrame, settings: ForestSettings = ForestSettings(), key: str = "event_id"
) -> DataFrame:
    """Draw a uniform sample without replacement for each `tree_no`, with rows numbered by `slot`.

    Each row is a candidate for each tree with a small probability, and a tree keeps the candidates
    with the smallest random values. One geometric draw per row gives its first candidate tree, so
    nearly all rows of a large table cost one hash and are filtered out before the fixed-size
    shuffle. Random values are hashes of the unique `key`, so the samples do not depend on row order
    or partitioning.
    """
    probability = _required_candidate_mean(settings.sample_size) / max(df.count(), 1)
    last_tree = settings.tree_count - 1
    if probability < 1:
        skipped_trees = F.log1p(
            -uniform(settings.seed, "first tree", key)
        ) / math.log1p(-probability)
        first_tree = F.floor(F.least(skipped_trees, F.lit(settings.tree_count))).cast(
            "int"
        )
    else:
        first_tree = F.lit(0)

    eligible = df.withColumn("first_tree", first_tree).filter(
        F.col("first_tree") <= last_tree
    )
    exploded = eligible.withColumn(
        "tree_no", F.explode(F.sequence("first_tree", F.lit(last_tree)))
    )
    is_later_candidate = (
        uniform(settings.seed, "later tree", key, "tree_no") < probability
    )
    candidates = exploded.filter(
        (F.col("tree_no") == F.col("first_tree")) | is_later_candidate
    )

    sort_key = uniform(settings.seed, "slot", key, "tree_no")
    tree_window = Window.partitionBy("tree_no").orderBy(sort_key, key)
    # Tree training is CPU-heavy for its input size, so stop Spark from coalescing it into one task.
    num_partitions = min(
        settings.tree_count, df.sparkSession.sparkContext.defaultParallelism
    )
    return (
        candidates.repartition(num_partitions, "tree_no")
        .withColumn("slot", F.row_number().over(tree_window) - 1)
        .filter(F.col("slot") < settings.sample_size)
        .select("tree_no", "slot", *df.columns)
    )


def _required_candidate_mean(sample_size: int) -> float:
    """Return the mean candidate count for which P(count < sample_size) < 1e-21 (Chernoff bound)."""
    return (5 + math.sqrt(25 + sample_size)) ** 2
