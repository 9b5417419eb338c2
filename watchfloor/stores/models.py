"""Model persistence. Each model is a matching pair of ``saved_scaler`` and ``saved_forest`` tables."""

import logging
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from watchfloor.model.scaler import Scaler
from watchfloor.model.scoring import MAX_NODES, AnomalyModel
from watchfloor.schemas import FEATURES, TABLE_SCHEMAS
from watchfloor.sources import files
from watchfloor.sources.tables import overwrite_table, read_table, table_path
from watchfloor.stores.versions import Piece, Versions

logger = logging.getLogger(__name__)

SCALER, FOREST = "saved_scaler", "saved_forest"

# A stored node takes under 16 bytes, so a larger table is rejected before it is read.
MAX_FOREST_BYTES = 16 * MAX_NODES


class ModelVersion(NamedTuple):
    """A saved model's name, such as ``model-2``, and the directory containing its tables."""

    name: str
    folder: str


def save_scaler(spark: SparkSession, scaler: Scaler, directory: str) -> None:
    """Write the scaler table to ``directory``."""
    overwrite_table(scaler.to_table(spark).coalesce(1), table_path(directory, SCALER))


def save_model(spark: SparkSession, model: AnomalyModel, model_dir: str) -> None:
    """Save ``model`` as the latest version, to be returned by ``load_model``.

    Both tables are committed in one new version, so a reader never pairs one model's scaler with
    another's forest, and an interrupted save leaves the previous model in use.
    """
    versions = Versions(spark, model_dir)
    forest_df = spark.createDataFrame(model.trees).withColumn(
        "score_offset", lit(model.threshold)
    )
    version = versions.new_version()
    state = versions.state
    directory = versions.folder(version)
    save_scaler(spark, model.scaler, directory)
    forest_df.select(*TABLE_SCHEMAS[FOREST].names).coalesce(1).write.parquet(
        table_path(directory, FOREST)
    )
    segment = Piece(version, "", files.size_in_bytes(spark, directory))
    versions.commit(f"model#{state.number + 1}", added=[segment], removed=state.pieces)


def get_latest_version(spark: SparkSession, model_dir: str) -> ModelVersion | None:
    """Return the latest version committed by ``save_model``, if any."""
    versions = Versions(spark, model_dir)
    name = f"model-{versions.state.number}"
    segments = versions.state.pieces
    return (
        ModelVersion(name, versions.folder(segments[0].version)) if segments else None
    )


def load_model(spark: SparkSession, model_dir: str | None) -> AnomalyModel | None:
    """Load the latest model version, falling back to unversioned tables directly in ``model_dir``.

    Return None if either table is missing or empty, in which case callers analyse without a model.
    """
    if model_dir is None:
        return None
    version = get_latest_version(spark, model_dir)
    directory = version.folder if version else model_dir
    if not all(
        files.exists(spark, table_path(directory, name)) for name in (SCALER, FOREST)
    ):
        logger.warning("There is no saved model in %s.", model_dir)
        return None

    if files.size_in_bytes(spark, table_path(directory, FOREST)) > MAX_FOREST_BYTES:
        raise ValueError(
            f"The forest in {directory} takes more than {MAX_FOREST_BYTES} bytes."
        )
    trees = read_table(spark, directory, FOREST).toArrow()
    scaler_rows = read_table(spark, directory, SCALER).take(len(FEATURES) + 1)
    if not trees.num_rows or not scaler_rows:
        return None
    if sorted(row.feature for row in scaler_rows) != sorted(FEATURES):
        raise ValueError(
            f"The scaler in {directory} needs one row for each of {FEATURES}."
        )

    _, means, scales = zip(
        *sorted(scaler_rows, key=lambda row: FEATURES.index(row.feature))
    )
    threshold = trees["score_offset"][0].as_py()
    return AnomalyModel(
        Scaler(means, scales), trees.drop_columns("score_offset"), threshold
    )


def require_model(spark: SparkSession, model_dir: str) -> AnomalyModel:
    """Load a model like ``load_model``, but raise ``FileNotFoundError`` if there is none."""
    model = load_model(spark, model_dir)
    if model is None:
        raise FileNotFoundError(f"There is no saved model in {model_dir}.")
    return model
