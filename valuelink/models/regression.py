"""Base class and feature helpers shared by the four regression models."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Iterable
from typing import Self

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuelink.session import checkpoint

log = logging.getLogger(__name__)


class RegressionModel(ABC):
    """A generalised linear model with L2 (ridge) regularisation.

    Features are stateless column expressions, so the coefficients are the only fitted state.
    Fitting takes one pass over the training data, or a few for logistic regression.
    """

    family: str
    penalty = 1e-3

    def __init__(self, fitted_model: GeneralizedLinearRegressionModel) -> None:
        self._fitted = fitted_model

    @staticmethod
    @abstractmethod
    def with_features(df: DataFrame) -> DataFrame:
        """Add the ``features`` vector. It must be finite even if every input is null."""

    @classmethod
    def fit(
        cls, examples: DataFrame, label: Column, weight: Column | None = None
    ) -> Self:
        """Fit the model on labelled examples, with optional sample weights."""
        weight = F.lit(1.0) if weight is None else weight
        weighted = examples.withColumns(
            {"label": label.cast("double"), "weight": weight}
        )
        # Two low-weight rows with null inputs, labelled 0 and 1, keep the fit defined on empty or single-class data.
        prior = examples.sparkSession.range(0, 2, numPartitions=1).selectExpr(
            "double(id) AS label", "1e-3 AS weight"
        )
        train_df = cls.with_features(
            weighted.unionByName(prior, allowMissingColumns=True)
        )
        estimator = GeneralizedLinearRegression(
            family=cls.family, regParam=cls.penalty, weightCol="weight", tol=1e-3
        )
        return cls(
            estimator.fit(checkpoint(train_df.select("features", "label", "weight")))
        )

    @classmethod
    def load(cls, path: str) -> Self:
        """Load a model written by ``save``."""
        return cls(GeneralizedLinearRegressionModel.load(path))

    def save(self, path: str) -> None:
        """Save the model to ``path``, which must not already exist."""
        self._fitted.save(path)
        log.info("%s is saved at %s", type(self).__name__, path)

    def _predict(self, df: DataFrame, output_col: str) -> DataFrame:
        return self._fitted.transform(self.with_features(df)).select(
            *df.columns, F.col("prediction").alias(output_col)
        )


def feature_vector(features: Iterable[Column]) -> Column:
    """Assemble numeric and boolean columns into a vector, replacing nulls with 0."""
    return array_to_vector(
        F.array(
            *(F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features)
        )
    )


def clip(column: Column, low: float, high: float) -> Column:
    """Clip values to ``[low, high]`` so that outliers cannot dominate a fit. Null and NaN both return null."""
    return F.when(
        ~F.isnan(column) & column.isNotNull(),
        F.least(F.greatest(column, F.lit(low)), F.lit(high)),
    )
