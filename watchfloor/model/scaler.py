"""Standardisation of the nine features. Null or missing features default to 0."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from watchfloor.schemas import FEATURES, TABLE_SCHEMAS


@dataclass(frozen=True)
class Scaler:
    """The mean and scale of each feature, in the order of ``FEATURES``."""

    means: tuple[float, ...]
    scales: tuple[float, ...]

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Convert the scaler to a DataFrame with the ``saved_scaler`` schema."""
        schema = TABLE_SCHEMAS["saved_scaler"]
        table = pa.table([FEATURES, self.means, self.scales], names=schema.names)
        return spark.createDataFrame(table, schema)


def feature_values(events: DataFrame) -> list[Column]:
    """Return the model's input columns as non-null doubles, aliased to their feature names."""
    columns = set(events.columns)
    return [
        expr(f"coalesce(double({name if name in columns else 'NULL'}), 0D) AS {name}")
        for name in FEATURES
    ]


def fit_scaler(events: DataFrame) -> tuple[Scaler, int]:
    """Fit a scaler to ``events`` in a single pass and return it with the event count.

    Each scale is the population standard deviation, or 1 for a constant feature.
    """
    means_sql = ", ".join(f"coalesce(avg({name}), 0D)" for name in FEATURES)
    scales_sql = ", ".join(
        f"if(min({name}) < max({name}), stddev_pop({name}), 1D)" for name in FEATURES
    )
    features = events.select(*feature_values(events))
    stats = features.selectExpr(
        f"array({means_sql})", f"array({scales_sql})", "count(*)"
    ).first()
    return Scaler(tuple(stats[0]), tuple(stats[1])), stats[2]


def standardize(
    events: DataFrame, scaler: Scaler, *passthrough_columns: str
) -> DataFrame:
    """Select ``passthrough_columns`` and the z-score of each feature as ``z_<feature>``."""
    features = zip(FEATURES, feature_values(events), scaler.means, scaler.scales)
    return events.select(
        *passthrough_columns,
        *[
            ((value - mean) / scale).alias(f"z_{name}")
            for name, value, mean, scale in features
        ],
    )
