"""Anomaly scoring with a trained model. Supports batch and streaming input and never shuffles."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit

from watchfloor.functions.columns import with_pushdown_barrier
from watchfloor.functions.scores import round_score
from watchfloor.model.scaler import Scaler, feature_values
from watchfloor.model.trees import Forest, iter_leaves
from watchfloor.schemas import DOUBLE, FEATURES

# The whole forest is shipped to every task, so its size is capped. The node count is bounded by
# the training settings, not by the data: it is at most 51,100 by default.
MAX_NODES = 1_000_000


@dataclass(frozen=True)
class AnomalyModel:
    """A scaler, its ``trees`` (tree_id, sample_size, nodes) and the minimum inlier raw score."""

    scaler: Scaler
    trees: pa.Table
    threshold: float

    def __post_init__(self) -> None:
        node_count = len(pc.list_flatten(self.trees["nodes"]))
        if node_count > MAX_NODES:
            raise ValueError(
                f"The forest has {node_count} nodes; the limit is {MAX_NODES}."
            )

    @cached_property
    def raw_score(self) -> Callable[..., Column]:
        """The vectorised UDF that computes the raw score from the nine feature columns."""
        means = np.array(self.scaler.means)
        scales = np.array(self.scaler.scales)
        # A fixed summation order keeps scores bitwise identical before and after saving.
        trees = self.trees.sort_by("tree_id").to_pylist()
        forest = Forest(
            [
                iter_leaves(tree["nodes"], tree["sample_size"], FEATURES)
                for tree in trees
            ]
        )

        @arrow_udf(DOUBLE)
        def isolation_score(*features: pa.Array) -> pa.Array:
            rows = np.column_stack([feature.to_numpy() for feature in features])
            return pa.array(forest.raw_scores((rows - means) / scales))

        return isolation_score


def with_raw_score(events: DataFrame, model: AnomalyModel) -> DataFrame:
    """Add ``raw_score``: the negated isolation score, from -1 (most anomalous) to 0."""
    return events.withColumn(
        "raw_score", with_pushdown_barrier(model.raw_score(*feature_values(events)))
    )


def with_anomaly_scores(events: DataFrame, model: AnomalyModel | None) -> DataFrame:
    """Add ``raw_score``, ``threshold``, their difference ``anomaly_score``, and ``is_anomaly``.

    Without a model, the first two are null, ``anomaly_score`` is 0 and no event is flagged.
    """
    if model is None:
        null_score = lit(None).cast("double")
        defaults = {"anomaly_score": lit(0.0), "is_anomaly": lit(False)}
        return events.withColumns(
            {"raw_score": null_score, "threshold": null_score, **defaults}
        )
    raw_score = col("raw_score")
    threshold = lit(model.threshold)
    return with_raw_score(events, model).withColumns(
        {
            "threshold": threshold,
            "anomaly_score": round_score(raw_score - threshold),
            "is_anomaly": raw_score < threshold,
        }
    )
