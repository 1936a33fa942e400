"""Logistic regression that is stored as a small, readable table and scored with native column expressions."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.functions.stats import array_sum
from searchlens.sources.formats import single_row_df

log = logging.getLogger(__name__)

_REGULARIZATION = 1e-3
# Fitting sums across tasks in nondeterministic order. Rounding removes that noise, so predictions are reproducible.
_WEIGHT_DECIMALS = 5
# Keeps probabilities strictly between 0 and 1, even when all examples had the same label.
_MAX_LOG_ODDS = 30.0


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model with one name and one weight per element of the ``features`` array column."""

    names: Sequence[str]
    weights: Sequence[float]
    intercept: float

    @classmethod
    def fit(
        cls, examples: DataFrame, label_col: str, names: Sequence[str]
    ) -> LogisticModel:
        """Fit the model. If ``examples`` is empty, log a warning and return a model that always predicts 0.5."""
        if examples.isEmpty():
            log.warning(
                "no training examples for %s: every probability will be 0.5", label_col
            )
            return cls(names, [0.0] * len(names), 0.0)
        train_df = examples.select(
            array_to_vector("features").alias("features"),
            F.col(label_col).cast("double"),
        )
        fitted = LogisticRegression(
            labelCol=label_col, regParam=_REGULARIZATION, family="binomial"
        ).fit(train_df)
        weights = [
            round(float(weight), _WEIGHT_DECIMALS)
            for weight in fitted.coefficients.toArray()
        ]
        return cls(names, weights, round(fitted.intercept, _WEIGHT_DECIMALS))

    @classmethod
    def from_table(cls, table: DataFrame) -> LogisticModel:
        return cls(**table.first().asDict())

    def as_table(self, spark: SparkSession) -> DataFrame:
        fields = {
            "names": list(self.names),
            "weights": list(self.weights),
            "intercept": self.intercept,
        }
        return single_row_df(spark).select(
            *[F.lit(value).alias(name) for name, value in fields.items()]
        )

    def probability(self) -> Column:
        terms = F.zip_with(
            "features", F.lit(list(self.weights)), lambda value, weight: value * weight
        )
        log_odds = F.least(
            F.greatest(array_sum(terms) + self.intercept, F.lit(-_MAX_LOG_ODDS)),
            F.lit(_MAX_LOG_ODDS),
        )
        return 1 / (1 + F.exp(-log_odds))
