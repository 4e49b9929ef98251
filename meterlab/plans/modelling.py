"""Jobs that train a model, write its predictions and report evaluation metrics."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlab.models import clustering, evaluation, forecast, heating, water_heater
from meterlab.models.evaluation import TEST_FROM
from meterlab.models.shapes import compute_load_shapes
from meterlab.schema import DAY, HOUR, METER
from meterlab.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def run_day_clustering(usage: DataFrame, output: Warehouse, k: int = 4) -> DataFrame:
    """Write ``k`` load shape centroids to ``load_shape_centres`` and return each day's cluster."""
    result = clustering.cluster_shapes(compute_load_shapes(usage, [METER, DAY]), k)
    centres = (
        output.spark.range(1)
        .select(F.posexplode(F.lit(result.centres)).alias("cluster", "shape"))
        .select("cluster", F.posexplode("shape").alias(HOUR, "share"))
    )
    output.write("load_shape_centres", centres)
    return result.assignments


def run_forecast(
    usage: DataFrame, output: Warehouse, test_from: date = TEST_FROM
) -> DataFrame:
    """Write hourly forecasts, and error metrics for the model and a previous-day baseline."""
    forecasts = output.write(
        "hourly_forecasts", forecast.forecast_hourly_load(usage, test_from)
    )
    errors = evaluation.errors(forecasts, "actual_kw", ["forecast_kw", "baseline_kw"])
    _write_and_log_metrics("forecast_errors", errors, output)
    return forecasts


def run_water_heater_estimate(
    series: DataFrame, output: Warehouse, test_from: date = TEST_FROM
) -> DataFrame:
    """Write hourly estimates, and error metrics for the model and a mean baseline."""
    estimates = water_heater.estimate_water_heater(series, test_from)
    estimates = output.write("water_heater_estimates", estimates)
    errors = evaluation.errors(
        estimates, "actual_wh", ["estimated_wh", "mean_guess_wh"]
    )
    _write_and_log_metrics("water_heater_errors", errors, output)
    return estimates.drop("mean_guess_wh")


def run_heating_classifier(
    readings: DataFrame, meters: DataFrame, output: Warehouse
) -> DataFrame:
    """Write each home's score, and evaluation metrics on held-out labels."""
    scores = output.write("heating_scores", heating.classify_heating(readings, meters))
    _write_and_log_metrics(
        "heating_quality", evaluation.evaluate_classifier(scores, heating.LABEL), output
    )
    return scores


def _write_and_log_metrics(
    table_name: str, metrics: DataFrame, output: Warehouse
) -> None:
    log.info("%s: %s", table_name, output.write(table_name, metrics).first().asDict())
