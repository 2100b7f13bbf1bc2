"""Train forests: sample one bag per tree, shuffle by tree, and grow the trees in parallel.

Features do not need to be standardized. Each threshold is drawn uniformly between a node's minimum
and maximum, so centering and scaling a feature yields identical trees and scores. Skipping that
step saves a pass over the table and keeps the thresholds in the features' original units.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from gatesight.functions.events import model_inputs
from gatesight.model.bags import sample_bags
from gatesight.model.forest import Forest, ForestSettings
from gatesight.model.trees import grow_tree

_NODE_SCHEMA = pa.schema(
    {
        "forest_no": pa.int32(),
        "tree_no": pa.int32(),
        "node_no": pa.int32(),
        "depth": pa.int32(),
        "feature": pa.string(),
        "threshold": pa.float64(),
        "sample_count": pa.int32(),
        "path_length": pa.float64(),
    }
)


def fit(
    features: DataFrame,
    settings: ForestSettings = ForestSettings(),
    key: str = "event_id",
) -> Forest:
    """Fit a forest on a feature table, reading only the unique `key` and the feature columns."""
    return fit_many(features, [settings], key)[0]


def fit_many(
    features: DataFrame, configs: Sequence[ForestSettings], key: str = "event_id"
) -> list[Forest]:
    """Fit several forests in one pass on shared bags. Smaller samples use a prefix of each bag."""
    max_settings = ForestSettings(
        tree_count=max(cfg.tree_count for cfg in configs),
        sample_size=max(cfg.sample_size for cfg in configs),
        seed=configs[0].seed,
    )
    bags_df = sample_bags(features.select(key, *model_inputs()), max_settings, key)
    # Safe to collect: `ForestSettings` bounds the node count of each forest.
    nodes = _grow_trees(bags_df, configs).toArrow()
    return [
        Forest(
            nodes.filter(pc.field("forest_no") == forest_no).drop_columns("forest_no")
        )
        for forest_no in range(len(configs))
    ]


def _grow_trees(bags_df: DataFrame, configs: Sequence[ForestSettings]) -> DataFrame:
    forest_params = [
        (cfg.tree_count, cfg.sample_size, cfg.seed, cfg.features) for cfg in configs
    ]

    def grow_from_bag(bag: pa.Table) -> pa.Table:
        tree_no = bag["tree_no"][0].as_py()
        bag = bag.sort_by("slot")
        nodes = []
        for forest_no, (tree_count, sample_size, seed, names) in enumerate(
            forest_params
        ):
            if tree_no < tree_count:
                rows = np.column_stack(
                    [bag[name].to_numpy()[:sample_size] for name in names]
                )
                tree = grow_tree(rows, names, np.random.default_rng([seed, tree_no]))
                nodes += (
                    {"forest_no": forest_no, "tree_no": tree_no, **node}
                    for node in tree
                )
        return pa.Table.from_pylist(nodes, _NODE_SCHEMA)

    return bags_df.groupBy("tree_no").applyInArrow(
        grow_from_bag, from_arrow_schema(_NODE_SCHEMA)
    )
