"""Metrics for evaluating predictions on held-out data."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlab.functions.aggregates import total
from meterlab.operators.ranks import with_running_total

# Hourly models are trained on days before this date and tested on the rest.
TEST_FROM = date(2010, 1, 1)


def errors(predictions: DataFrame, actual: str, pred_cols: Sequence[str]) -> DataFrame:
    """Return one row with each prediction column's RMSE over the ``n_rows`` complete rows."""
    return predictions.dropna(subset=[actual, *pred_cols]).agg(
        F.count("*").alias("n_rows"),
        *(
            F.sqrt(F.avg((F.col(c) - F.col(actual)) ** 2)).alias(f"rmse_{c}")
            for c in pred_cols
        ),
    )


def evaluate_classifier(predictions: DataFrame, label: str) -> DataFrame:
    """Return one row with the exact ROC AUC of ``score`` (ties count as 0.5) and the accuracy."""
    score_counts = (
        predictions.filter(F.col(label).isNotNull())
        .groupBy(F.lit("all").alias("scope"), "score")
        .agg(
            F.count_if(label).alias("positives"),
            F.count_if(~F.col(label)).alias("negatives"),
            F.count_if(F.col(label) == F.col("predicted")).alias("hits"),
        )
    )
    score = F.col("score")
    negatives = F.col("negatives")
    concordant_pairs = F.col("positives") * (F.col("weight_before") + negatives / 2)
    n_positive = total("positives")
    n_negative = total(negatives)
    return with_running_total(score_counts, ["scope"], score, negatives).agg(
        n_positive.alias("n_positive"),
        n_negative.alias("n_negative"),
        F.try_divide(F.sum(concordant_pairs), n_positive * n_negative).alias("auc"),
        F.try_divide(F.sum("hits"), n_positive + n_negative).alias("accuracy"),
    )
