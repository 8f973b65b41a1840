"""Shared ML utilities: the train/test cutoff date, model persistence and holdout metrics."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from caseloom.sources.tables import Warehouse

log = logging.getLogger(__name__)

# Train on data before this date and test on the rest, to mirror production use.
TRAIN_UNTIL = date(2024, 7, 1)


def save_model(warehouse: Warehouse, name: str, model: PipelineModel) -> None:
    model.write().overwrite().save(warehouse.folder("models", name))


def load_model(warehouse: Warehouse, name: str) -> PipelineModel:
    """Load the most recently saved model to score new rows without refitting."""
    return PipelineModel.load(warehouse.folder("models", name))


def report_metric(
    warehouse: Warehouse,
    name: str,
    holdout: DataFrame,
    metric_name: str,
    model: Column,
    baseline: Column,
    rows: Column | None = None,
) -> Row:
    """Compute a metric for the model and its baseline, log it and save it as report `name`.

    If `holdout` is pre-aggregated, pass `rows` as an aggregate giving the underlying row count.
    """
    metrics = holdout.agg(
        F.lit(metric_name).alias("measure"),
        (F.count("*") if rows is None else rows).alias("held_out_rows"),
        model.alias("model"),
        baseline.alias("baseline"),
    )
    result = warehouse.report(name).replace(metrics).first()
    log.info("%s: %s on %d held-out rows is %s; the baseline's is %s", name, *result)
    return result
