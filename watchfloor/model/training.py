"""Training of the scaler, the isolation forest and its threshold, in three passes over the events.

Sampling is deterministic: it hashes the event id and the seed, so each tree's sample is
independent of partitioning, row order and task retries.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    sequence,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from watchfloor.model.scaler import Scaler, feature_values, fit_scaler
from watchfloor.model.scoring import MAX_NODES, AnomalyModel
from watchfloor.model.thresholds import CONTAMINATION, exact_threshold, score_counts
from watchfloor.model.trees import grow_tree
from watchfloor.schemas import FEATURES, INT, LONG, TREE_NODES, build_schema

TREES_SCHEMA = build_schema(tree_id=LONG, sample_size=INT, nodes=TREE_NODES)


@dataclass(frozen=True)
class ForestSettings:
    """Forest hyperparameters. ``contamination`` is the fraction of training events to flag."""

    trees: int = 100
    sample_size: int = 256
    contamination: float = CONTAMINATION
    seed: int = 42

    def __post_init__(self) -> None:
        if self.trees < 1 or self.sample_size < 2 or not 0 < self.contamination <= 0.5:
            raise ValueError(
                "Need trees >= 1, sample_size >= 2 and contamination in (0, 0.5]."
            )
        if self.trees * (2 * self.sample_size - 1) > MAX_NODES:
            raise ValueError(f"Such a forest could have more than {MAX_NODES} nodes.")


def train_model(
    events: DataFrame, id_column: str, settings: ForestSettings = ForestSettings()
) -> AnomalyModel | None:
    """Train on all ``events``, uniquely keyed by ``id_column``. Return None for empty input."""
    scaler, event_count = fit_scaler(events)
    if not event_count:
        return None
    candidates = _sample_candidates(events, id_column, event_count, settings)
    model = AnomalyModel(
        scaler, _grow_trees(candidates, scaler, settings).toArrow(), 0.0
    )
    threshold = exact_threshold(score_counts(events, model), settings.contamination)
    return replace(model, threshold=threshold)


def _sample_candidates(
    events: DataFrame, id_column: str, event_count: int, settings: ForestSettings
) -> DataFrame:
    """Sample candidates uniformly for each ``tree_id``, with a safety margin over the sample size.

    One hash per event selects a pool whose size does not grow with the data. Only that pool is
    replicated across the trees, and each tree uses the candidates with the lowest ``draw``.
    """
    # More than twelve standard deviations above the sample size, so every tree gets enough rows.
    candidates_per_tree = 2 * settings.sample_size + 150
    pool_size = min(
        event_count, max(settings.trees * settings.sample_size, candidates_per_tree)
    )
    event_id = col(id_column)
    seed = lit(settings.seed)
    return (
        events.where(_deterministic_uniform(seed, event_id) < pool_size / event_count)
        .select(
            id_column,
            explode(sequence(lit(0), lit(settings.trees - 1))).alias("tree_id"),
            *feature_values(events),
        )
        .withColumn("draw", _deterministic_uniform(seed, event_id, col("tree_id")))
        .where(col("draw") < candidates_per_tree / pool_size)
        .drop(id_column)
    )


def _deterministic_uniform(*columns: Column) -> Column:
    """Hash ``columns`` to a deterministic pseudorandom value in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(2**53)


def _grow_trees(
    candidates: DataFrame, scaler: Scaler, settings: ForestSettings
) -> DataFrame:
    """Fit the trees in parallel and return one row per tree."""
    means = np.array(scaler.means)
    scales = np.array(scaler.scales)
    sample_size = settings.sample_size
    seed = settings.seed
    schema = to_arrow_schema(TREES_SCHEMA)

    def fit_tree(rows: pa.Table) -> pa.Table:
        tree_id = rows["tree_id"][0].as_py()
        sample = rows.sort_by("draw").slice(0, sample_size)
        scaled = (
            np.column_stack([sample[name].to_numpy() for name in FEATURES]) - means
        ) / scales
        nodes = grow_tree(scaled, FEATURES, np.random.default_rng([seed, tree_id]))
        tree = {"tree_id": tree_id, "sample_size": len(scaled), "nodes": nodes}
        return pa.Table.from_pylist([tree], schema)

    return candidates.groupBy("tree_id").applyInArrow(fit_tree, TREES_SCHEMA)
