"""Predict at intake how many days a request will take to close.

Fits a ridge regression on ln(1 + days) using a few categorical features. Requests with identical
features are first aggregated into one weighted row. The least-squares problem is equivalent, but
each iteration scans only the distinct feature combinations rather than the full history.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseloom.functions.dates import day_of, timestamp_literal
from caseloom.functions.nulls import not_null
from caseloom.functions.text import fold
from caseloom.learning.models import TRAIN_UNTIL, report_metric, save_model, load_model
from caseloom.model.vocabulary import CLOSED_STATES
from caseloom.operators.skew import salted_join
from caseloom.sources.collections import Source
from caseloom.sources.scratch import materialize
from caseloom.sources.tables import Warehouse

NAME = "dias_hasta_cierre"
# Regularization halves the coefficient of a category with roughly this many requests.
_SHRINKAGE_REQUESTS = 10
_HASHED_FEATURES = 2**14


def _intake_features() -> dict[str, Column]:
    return {
        "tipo": F.col("tipo"),
        "area": F.col("area"),
        "canal": F.col("canal"),
        "urgencia": fold(F.col("urgencia")),
        "tipolugar": F.col("lugar.tipo"),
    }


def with_days_to_close(
    requests: DataFrame, entries: DataFrame, states: DataFrame
) -> DataFrame:
    """Keep requests with an intake date; add `actual_days` to the first closing entry, or null."""
    closed_states = (
        states.filter(F.col("nombre").isin(*CLOSED_STATES)).select("_id").toDF("estado")
    )
    closing_entries = salted_join(
        entries.select("_id", "peticion", "estado", "fecha"), closed_states, "estado"
    )
    dated_requests = requests.filter(not_null("fechaIngreso"))
    intake_dates = dated_requests.select(F.col("_id").alias("peticion"), "fechaIngreso")
    days_to_close = (
        salted_join(closing_entries, intake_dates, "peticion")
        .filter(F.col("fecha") >= F.col("fechaIngreso"))
        .groupBy(F.col("peticion").alias("_id"))
        .agg(
            F.min(F.datediff(day_of("fecha"), day_of("fechaIngreso"))).alias(
                "actual_days"
            )
        )
    )
    return dated_requests.join(days_to_close, "_id", "left")


def predict_days(
    requests: DataFrame, warehouse: Warehouse, train_until: date = TRAIN_UNTIL
) -> DataFrame:
    """Fit a model on `with_days_to_close` output, save it and return `predicted_days` per row."""
    split = (
        F.when(F.col("actual_days").isNull(), "open")
        .when(F.col("fechaIngreso") < timestamp_literal(train_until), "train")
        .otherwise("test")
    )
    features = _intake_features()
    cases = requests.withColumns({**features, "split": split})
    cases = materialize(cases.select("_id", "split", "actual_days", *features), "cases")
    output_cols = ["_id", "split", "actual_days"]
    target = F.log1p("actual_days")

    train = cases.filter(F.col("split") == "train")
    train_count, mean_target = train.agg(F.count("*"), F.avg(target)).first()
    if not train_count:
        return cases.select(
            *output_cols, F.lit(None).cast("double").alias("predicted_days")
        )
    agg_exprs = [F.avg(target).alias("label"), F.count("*").alias("weight")]
    weighted_train = materialize(
        train.groupBy(*features).agg(*agg_exprs), "combinations"
    )
    save_model(
        warehouse, NAME, _fit_pipeline(weighted_train, list(features), train_count)
    )

    predicted_days = F.greatest(F.expm1("prediction"), F.lit(0.0)).alias(
        "predicted_days"
    )
    scored = (
        load_model(warehouse, NAME)
        .transform(cases)
        .select(*output_cols, predicted_days)
    )
    scored = warehouse.table(NAME).replace(scored)
    report_metric(
        warehouse,
        NAME,
        scored.filter(F.col("split") == "test"),
        "mean absolute error of ln(1 + days)",
        model=F.avg(F.abs(target - F.log1p("predicted_days"))),
        baseline=F.avg(F.abs(target - mean_target)),
    )
    return scored


def _fit_pipeline(
    weighted_train: DataFrame, feature_cols: list[str], requests: int
) -> PipelineModel:
    hasher = FeatureHasher(
        inputCols=feature_cols, outputCol="features", numFeatures=_HASHED_FEATURES
    )
    ridge = LinearRegression(
        weightCol="weight",
        regParam=_SHRINKAGE_REQUESTS / requests,
        standardization=False,
        solver="l-bfgs",
        tol=1e-4,
    )
    return Pipeline(stages=[hasher, ridge]).fit(weighted_train)


def predict_days_to_close(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict how many days each request will stay open, for workload planning by area."""
    read = Source(spark, source_dir).read
    requests = with_days_to_close(
        read("peticions"), read("avances"), read("avanceestados")
    )
    return predict_days(requests, Warehouse.scratch(spark))
