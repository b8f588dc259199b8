"""Batch jobs that fit models to stored readings and save the results."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.analytics.cycles import predict_hourly_temperatures, fit_daily_cycles
from gaugeline.analytics.forecast import ForecastModel, build_features, history_window
from gaugeline.analytics.quantiles import exact_quantiles
from gaugeline.readings import is_measurement
from gaugeline.sinks.base import save_table
from gaugeline.storage.locations import Location


def learn_limits(
    readings: DataFrame, output: str, *, tail_percent: int = 1, least_readings: int = 30
) -> DataFrame:
    """Save each sensor's normal range to the ``limits`` table, excluding ``tail_percent`` from each tail."""
    tail_fraction = Fraction(tail_percent, 100)
    limits_df = exact_quantiles(
        readings.where(is_measurement()),
        ["id"],
        "temperature",
        low_limit=tail_fraction,
        high_limit=1 - tail_fraction,
    )
    return save_table(limits_df.where(F.col("cnt") >= least_readings), output, "limits")


def learn_daily_cycles(readings: DataFrame, output: str) -> DataFrame:
    """Fit each sensor's daily temperature curve, save it to ``curves`` and return hourly predictions."""
    return predict_hourly_temperatures(
        save_table(fit_daily_cycles(readings), output, "curves")
    )


def train_forecast(
    readings: DataFrame, output: str, *, held_out: int | None = None
) -> str:
    """Train a model to predict a temperature from the previous three, and return the saved model's path.

    Readings from the ``held_out`` delivery are not used as training examples.
    """
    model_location = Location(readings.sparkSession, output) / "model.json"
    if model_location.exists():
        raise FileExistsError(
            f"{model_location.path} exists already; choose a new output folder"
        )
    is_example = F.lit(True) if held_out is None else F.col("delivery") != held_out
    valid_df = readings.where(is_measurement()).select(
        "seq", "id", "temperature", is_example.alias("is_example")
    )
    features_df = build_features(
        history_window().prepare(valid_df), "temperature", "is_example"
    )
    ForecastModel.train(features_df.where("is_example")).save(model_location)
    return model_location.path
