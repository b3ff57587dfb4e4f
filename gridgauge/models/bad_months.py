"""Predict each set's risk of long outages next month, by logistic regression on its history."""

import logging
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    exp,
    greatest,
    lag,
    lit,
    try_divide,
    when,
)

from gridgauge.functions.dates import period_start
from gridgauge.operators.ordering import with_running_totals
from gridgauge.plans.current_values import read_current_series
from gridgauge.storage.workspace import materialize_with_metrics

log = logging.getLogger(__name__)

BAD_MONTH_HOURS = 3.0
HOLDOUT_START = date(2025, 7, 1)

# Hours added before the log transform, to avoid log(0) for months without outages.
LOG_OFFSET = 0.1
REGULARIZATION = 0.001

_RESULT_COLUMNS = ("set_id", "year", "month", "previous_dec", "is_bad")


def predict_bad_months(
    spark: SparkSession, data_dir: str, held_out_from: date = HOLDOUT_START
) -> DataFrame:
    """Train on months before ``held_out_from`` and predict the bad-month risk for the rest."""
    is_training = period_start(col("period")) < held_out_from
    examples, train_metrics = materialize_with_metrics(
        _build_examples(read_current_series(spark, data_dir, ["DEC"])),
        bad_share=avg(when(is_training, col("is_bad").cast("double"))),
    )
    base_rate = (
        0.5 if train_metrics["bad_share"] is None else train_metrics["bad_share"]
    )
    if train_metrics["bad_share"] in (None, 0, 1):
        risk = lit(base_rate)
    else:
        risk = _train(examples.filter(is_training))
    predictions = examples.filter(~is_training).select(
        *_RESULT_COLUMNS, risk.alias("risk")
    )
    log.info(
        "Held-out area under the ROC curve: %(risk_auc)s, against %(previous_dec_auc)s for last "
        "month's hours. Mean squared error: %(risk_error)s, against %(share_error)s for the "
        "training share",
        evaluate_predictions(predictions, base_rate),
    )
    return predictions


def evaluate_predictions(
    predictions: DataFrame, base_rate: float
) -> dict[str, float | None]:
    """Compute the exact ROC AUC and the mean squared error, each with a baseline."""
    positives = col("bad")
    negatives = col("good")
    score = col("score")
    score_counts = (
        predictions.unpivot("is_bad", ["risk", "previous_dec"], "scorer", "score")
        .groupBy("scorer", "score")
        .agg(count_if("is_bad").alias("bad"), count_if(~col("is_bad")).alias("good"))
    )
    cumulative_counts = with_running_totals(
        score_counts, ["scorer"], ["score"], ["good"]
    )

    def weighted_mean(scorer: str, weighted_value: Column, weight: Column) -> Column:
        matches_scorer = col("scorer") == scorer
        return try_divide(
            F.sum(when(matches_scorer, weighted_value)),
            F.sum(when(matches_scorer, weight)),
        )

    def roc_auc(scorer: str) -> Column:
        negative_fraction_below = try_divide(
            col("running_good") - negatives / 2, "total_good"
        )
        return weighted_mean(scorer, positives * negative_fraction_below, positives)

    def mean_squared_error(risk: Column) -> Column:
        return weighted_mean(
            "risk",
            positives * (1 - risk) ** 2 + negatives * risk**2,
            positives + negatives,
        )

    metrics = cumulative_counts.agg(
        roc_auc("risk").alias("risk_auc"),
        roc_auc("previous_dec").alias("previous_dec_auc"),
        mean_squared_error(score).alias("risk_error"),
        mean_squared_error(lit(base_rate)).alias("share_error"),
    )
    return metrics.first().asDict()


def _build_examples(durations: DataFrame) -> DataFrame:
    """Build an example for each month that follows a reported one, using only lagged features."""
    window = Window.partitionBy("set_id").orderBy("period")
    log_hours = col("level")
    historical_mean = avg(log_hours).over(
        window.rangeBetween(Window.unboundedPreceding, -1)
    )
    seasonal_mean = avg(log_hours).over(window.rangeBetween(-13, -11))
    features = array(
        lag(log_hours).over(window),
        historical_mean,
        coalesce(seasonal_mean, historical_mean),
    )
    return (
        durations.withColumn("level", F.log(greatest("value", lit(0.0)) + LOG_OFFSET))
        .select(
            "set_id",
            "year",
            "month",
            "period",
            (lag("period").over(window) == col("period") - 1).alias("follows_on"),
            lag("value").over(window).alias("previous_dec"),
            (col("value") >= BAD_MONTH_HOURS).alias("is_bad"),
            features.alias("past"),
        )
        .filter("follows_on")
    )


def _train(examples: DataFrame) -> Column:
    """Fit the model and return its predicted probability as an expression over ``past``."""
    training_data = examples.select(
        array_to_vector("past").alias("features"),
        col("is_bad").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=REGULARIZATION, tol=1e-4).fit(training_data)
    terms = (
        col("past")[i] * float(weight) for i, weight in enumerate(model.coefficients)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
