"""Logistic regression on sparse vectors built from arrays on the executors, with Platt scaling of its margins."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField

from tallyhouse.llm.ragged import Ragged

FEATURES_FIELD = StructField("features", VectorUDT())


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def build_sparse_vectors(indices: Ragged, values: np.ndarray, size: int) -> pa.Array:
    """Build the ``FEATURES_FIELD`` column from each row's ascending indices and their values."""
    fields = {
        "type": np.zeros(len(indices), np.int8),
        "size": np.full(len(indices), size, np.int32),
        "indices": indices.with_values(indices.values.astype(np.int32)).to_lists(),
        "values": indices.with_values(values.astype(np.float64)).to_lists(),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


@dataclass(frozen=True)
class LinearModel:
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        penalty: float,
        lasso_share: float = 0.0,
        max_iter: int = 40,
    ) -> "LinearModel":
        """Fit a model to ``examples`` with ``features``, a ``label`` of 0 or 1 and an optional ``weight`` column."""
        estimator = LogisticRegression(
            regParam=penalty, elasticNetParam=lasso_share, maxIter=max_iter, tol=1e-4
        )
        if "weight" in examples.columns:
            estimator.setWeightCol("weight")
        model = estimator.fit(examples)
        return cls(model.coefficients.toArray(), model.intercept)

    def calibrated(self, margins: np.ndarray, labels: np.ndarray) -> "LinearModel":
        """Return a model calibrated on held-out margins and labels with Platt scaling (Platt, 1999).

        The model is returned unchanged if a class is missing or if calibration would reverse the ranking.
        """
        n_positive = labels.sum()
        n_negative = len(labels) - labels.sum()
        if not (n_positive and n_negative):
            return self
        targets = np.where(
            labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
        )
        inputs = np.column_stack([margins, np.ones(len(margins))])
        coefficients = np.zeros(2)
        for _ in range(50):
            probabilities = sigmoid(inputs @ coefficients)
            hessian = (
                inputs.T * (probabilities * (1 - probabilities))
            ) @ inputs + 1e-6 * np.eye(2)
            coefficients -= np.linalg.solve(
                hessian, inputs.T @ (probabilities - targets)
            )
        slope, intercept = coefficients
        return (
            LinearModel(self.weights * slope, self.bias * slope + intercept)
            if slope > 0
            else self
        )
