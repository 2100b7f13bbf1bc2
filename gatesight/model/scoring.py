"""Apply a forest to events. There is no shuffle, and only the features cross into Python."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatesight.functions.columns import eval_once
from gatesight.functions.events import model_inputs
from gatesight.model.forest import Forest
from gatesight.model.trees import LeafFinder, expected_path_length
from gatesight.schema import FEATURES, to_ddl

# The score above which an event is flagged when a model brings no cut-off of its own.
DEFAULT_CUTOFF = 0.6

# The score of every event under a forest that had too few rows to tell any apart.
NEUTRAL_SCORE = 0.5


def mean_path_lengths(forests: Sequence[Forest]) -> Column:
    """An array that tells, for each forest, how many splits isolate the event on average."""
    models = [
        (tuple(forest.leaves), max(len(forest.tree_numbers), 1)) for forest in forests
    ]

    @F.arrow_udf("array<double>")
    def walk_forests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finders = [
            (LeafFinder(tree_no, low, high), path_length, tree_count)
            for (tree_no, _, path_length, low, high), tree_count in models
        ]
        for batch in batches:
            columns = [column.to_numpy() for column in batch.flatten()]
            means = [
                finder.sum_over_trees(columns, lengths) / n
                for finder, lengths, n in finders
            ]
            offsets = np.arange(len(batch) + 1, dtype=np.int32) * len(finders)
            yield pa.ListArray.from_arrays(offsets, np.column_stack(means).ravel())

    # Declared non-deterministic only so that a filter on the score does not compute it again.
    return walk_forests.asNondeterministic()(F.struct(*model_inputs()))


def path_savings(forest: Forest) -> Column:
    """A struct of the event's mean `path_length` and of each feature's mean saving."""
    tree_no, _, path_length, low, high = forest.leaves
    values = np.column_stack([path_length, forest.savings()])
    names = ["path_length", *FEATURES]
    tree_count = max(len(forest.tree_numbers), 1)

    @F.arrow_udf(to_ddl(dict.fromkeys(names, "double")))
    def walk_forest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finder = LeafFinder(tree_no, low, high)
        for batch in batches:
            sums = finder.sum_over_trees(
                [column.to_numpy() for column in batch.flatten()], values
            )
            yield pa.StructArray.from_arrays(list(sums.T / tree_count), names)

    return eval_once(walk_forest(F.struct(*model_inputs())))


def path_length_to_score(path_length: Column, forest: Forest) -> Column:
    """The anomaly score in (0, 1] for a mean path length: the sooner isolated, the higher."""
    typical = expected_path_length(forest.sample_size)
    return F.pow(2.0, -path_length / typical) if typical else F.lit(NEUTRAL_SCORE)


def with_scores(
    features: DataFrame, forest: Forest, cutoff: float = DEFAULT_CUTOFF
) -> DataFrame:
    """Add `mean_path_length`, `anomaly_score` and `predicted_anomaly`, true above the cut-off."""
    return (
        features.withColumn("mean_path_length", mean_path_lengths([forest])[0])
        .withColumn(
            "anomaly_score", path_length_to_score(F.col("mean_path_length"), forest)
        )
        .withColumn("predicted_anomaly", F.col("anomaly_score") > cutoff)
    )


def count_events_per_leaf(features: DataFrame, forest: Forest) -> DataFrame:
    """`event_count` per `tree_no` and `node_no` reached. A task emits one count per leaf."""
    tree_no, node_no, _, low, high = forest.leaves

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = LeafFinder(tree_no, low, high)
        counts = np.zeros(len(tree_no), dtype=np.int64)
        for batch in batches:
            counts += finder.count_rows([column.to_numpy() for column in batch.columns])
        position = {
            "tree_no": tree_no.astype(np.int32),
            "node_no": node_no.astype(np.int32),
        }
        yield pa.record_batch(position | {"event_count": counts}).filter(counts > 0)

    partial = features.select(*model_inputs()).mapInArrow(
        count, "tree_no int, node_no int, event_count bigint"
    )
    return partial.groupBy("tree_no", "node_no").agg(
        F.sum("event_count").alias("event_count")
    )
