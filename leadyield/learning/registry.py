"""Persist fitted models and their holdout metrics alongside the warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from leadyield.operators.rows import create_local_df
from leadyield.sources.warehouse import Warehouse

TRAIN = "train"
TEST = "test"


def save_model(warehouse: Warehouse, name: str, model: PipelineModel) -> PipelineModel:
    """Save a model as the latest version of ``name`` and return the reloaded model.

    The model is written to a draft path and then moved, so a partial write is never loaded.
    """
    version = datetime.now(UTC).strftime("%Y%m%dT%H%M%S%f")
    model.save(warehouse.root.path(f"_models/{name}/draft/{version}"))
    warehouse.root.move(
        f"_models/{name}/draft/{version}", f"_models/{name}/saved/{version}"
    )
    return load_model(warehouse, name)


def load_model(warehouse: Warehouse, name: str) -> PipelineModel:
    """Load the latest saved version of the named model."""
    versions = warehouse.root.names(f"_models/{name}/saved")
    if not versions:
        raise LookupError(f"there is no model {name} in {warehouse.root.location}")
    return PipelineModel.load(
        warehouse.root.path(f"_models/{name}/saved/{versions[-1]}")
    )


def save_model_metrics(
    warehouse: Warehouse, name: str, metrics: Mapping[str, float | None]
) -> None:
    """Overwrite ``<name>_quality`` with a model's metrics. Null marks an unmeasurable metric."""
    columns = {"metric": list(metrics), "value": list(metrics.values())}
    metrics_df = create_local_df(
        warehouse.spark, columns, "metric string, value double"
    )
    warehouse.replace(f"{name}_quality", metrics_df.coalesce(1))


def rows_of(examples: DataFrame, split: str) -> DataFrame:
    """Return the examples whose ``data_split`` equals ``split``."""
    return examples.where(examples["data_split"] == split)
