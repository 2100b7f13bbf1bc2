"""Save and load a model as two Parquet tables, `nodes` and `settings`."""

from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from gatesight.model.forest import Forest, InvalidForestError
from gatesight.model.scoring import DEFAULT_CUTOFF
from gatesight.schema import FOREST_NODE, to_ddl
from gatesight.sources import files
from gatesight.sources.output import OutputDirectory

_SETTINGS_SCHEMA = "tree_count int, sample_size int, seed bigint, cutoff double"

_STATUS_MARKER = "_status"
_STATUS_SAVED = "saved"


@dataclass(frozen=True)
class Model:
    """A trained forest with its anomaly score cutoff and training seed."""

    forest: Forest
    cutoff: float = DEFAULT_CUTOFF
    seed: int | None = None


def save(spark: SparkSession, model: Model, path: str) -> None:
    """Save the model, overwriting any existing one. It is loadable only once fully written."""
    forest = model.forest
    settings = {
        "tree_count": len(forest.tree_numbers),
        "sample_size": forest.sample_size,
        "seed": model.seed,
        "cutoff": model.cutoff,
    }
    settings_df = spark.createDataFrame(
        pa.Table.from_pylist([settings]), _SETTINGS_SCHEMA
    )
    nodes_df = spark.createDataFrame(forest.nodes)
    output_dir = OutputDirectory(spark, path)
    files.write_note(spark, output_dir.path(_STATUS_MARKER), "saving")
    output_dir.write_all(nodes=nodes_df.coalesce(1), settings=settings_df)
    files.write_note(spark, output_dir.path(_STATUS_MARKER), _STATUS_SAVED)


def is_saved(spark: SparkSession, path: str) -> bool:
    """Return whether a `save` to this path completed."""
    return (
        files.read_text_file(spark, files.join(path, _STATUS_MARKER)) == _STATUS_SAVED
    )


def read_nodes(spark: SparkSession, path: str) -> DataFrame:
    """Read the split and leaf nodes of a saved model."""
    return spark.read.parquet(files.join(path, "nodes"))


def load(spark: SparkSession, path: str, cutoff: float | None = None) -> Model:
    """Load a saved model or a standalone node table; raise `InvalidForestError` if incomplete.

    If given, `cutoff` overrides the saved cutoff.
    """
    if is_saved(spark, path):
        settings = (
            spark.read.schema(_SETTINGS_SCHEMA)
            .parquet(files.join(path, "settings"))
            .first()
        )
        forest = Forest.from_nodes(read_nodes(spark, path)).require_complete(
            settings.tree_count
        )
        model = Model(forest, settings.cutoff, settings.seed)
    elif files.exists(spark, files.join(path, _STATUS_MARKER)):
        raise InvalidForestError(f"the model at {path} was not saved to its end")
    else:
        nodes_df = spark.read.schema(to_ddl(FOREST_NODE)).parquet(path)
        model = Model(Forest.from_nodes(nodes_df).require_complete())
    return model if cutoff is None else replace(model, cutoff=cutoff)
