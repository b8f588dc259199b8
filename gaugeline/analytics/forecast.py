"""Forecast a sensor's next temperature from its last three readings.

The baseline is their mean. The model adds a linear correction based on each reading's deviation from their
median, used both in full and clipped to one degree, so it tracks small changes and ignores spikes. Training
minimises absolute error by iteratively reweighted least squares (IRLS): each iteration is one Spark
aggregation that returns a 6 x 6 system of equations.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.operators.moving import RowWindow
from gaugeline.storage.locations import Location, materialize

LAGS = (1, 2, 3)
# The wide cap only prevents extreme temperatures from overflowing the sums.
WIDE_CAP, NARROW_CAP = 1000.0, 1.0
FEATURES = [f"{kind}_{lag}" for kind in ("wide", "narrow") for lag in LAGS]

FIT_ITERATIONS = 5
# Floor on the absolute residual, in degrees, so that exact predictions do not get infinite weight.
MIN_ERROR = 0.05
# Shrinks the correction towards zero, and the prediction towards the baseline, when training data is scarce.
RIDGE_PENALTY = 25.0


def history_window() -> RowWindow:
    return RowWindow(["id"], ["seq"], max(LAGS))


def build_features(prepared_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Add ``baseline`` and features to rows prepared for ``history_window``, dropping rows without three lags."""
    window = history_window()
    lagged_df = window.select(
        prepared_df,
        *passthrough_cols,
        *(F.lag("temperature", n).over(window.ordering).alias(f"t{n}") for n in LAGS),
    )
    t1, t2, t3 = lag_cols = [F.col(f"t{lag}") for lag in LAGS]
    total = t1 + t2 + t3
    baseline = F.when(F.abs(total) < math.inf, total / 3).otherwise(
        _clip(t1 / 3 + t2 / 3 + t3 / 3, np.finfo(float).max)
    )
    median = F.greatest(F.least(t1, t2), F.least(F.greatest(t1, t2), t3))
    features = [
        _clip(value - median, cap)
        for cap in (WIDE_CAP, NARROW_CAP)
        for value in lag_cols
    ]
    feature_cols = (feature.alias(name) for feature, name in zip(features, FEATURES))
    return lagged_df.where(t3.isNotNull()).select(
        *passthrough_cols, baseline.alias("baseline"), *feature_cols
    )


@dataclass(frozen=True)
class ForecastModel:
    """Linear correction model with one weight per feature. All-zero weights predict the baseline."""

    weights: tuple[float, ...] = (0.0,) * len(FEATURES)

    @classmethod
    def train(cls, labelled_df: DataFrame) -> ForecastModel:
        """Fit the model to ``build_features`` output that includes the actual ``temperature``."""
        target = _clip(F.col("temperature") - F.col("baseline"), WIDE_CAP)
        training_df = materialize(labelled_df.select(*FEATURES, target.alias("target")))
        model = cls()
        for _ in range(FIT_ITERATIONS):
            model = model._improved(training_df)
        return model

    @classmethod
    def load(cls, file: Location) -> ForecastModel:
        weights_by_feature = file.read_json()
        return cls(tuple(weights_by_feature[name] for name in FEATURES))

    def save(self, file: Location) -> None:
        file.publish_json(dict(zip(FEATURES, self.weights)))

    def prediction(self) -> Column:
        """Return the predicted temperature column for the output of ``build_features``."""
        return (F.col("baseline") + self._correction()).alias("predicted")

    def _correction(self) -> Column:
        return F.expr(
            " + ".join(
                f"{weight!r}D * {name}" for weight, name in zip(self.weights, FEATURES)
            )
        )

    def _improved(self, training_df: DataFrame) -> ForecastModel:
        columns = [*FEATURES, "target"]
        pairs = list(combinations_with_replacement(range(len(columns)), 2))
        sample_weight = 1 / F.greatest(
            F.abs(F.col("target") - self._correction()), F.lit(MIN_ERROR)
        )
        weighted_df = training_df.withColumn("weight", sample_weight)
        sums = weighted_df.selectExpr(
            *(f"sum(weight * {columns[i]} * {columns[j]})" for i, j in pairs)
        ).first()
        moments = np.zeros((len(columns), len(columns)))
        for (i, j), total in zip(pairs, sums):
            moments[i, j] = moments[j, i] = total or 0.0
        weights = np.linalg.solve(
            moments[:-1, :-1] + RIDGE_PENALTY * np.eye(len(FEATURES)), moments[:-1, -1]
        )
        return ForecastModel(tuple(weights.tolist()))


def _clip(value: Column, cap: float) -> Column:
    return F.greatest(F.lit(-float(cap)), F.least(F.lit(float(cap)), value))
