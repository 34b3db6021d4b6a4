"""Linear mixed model with a random intercept and random slopes per group (Laird and Ware 1982).

The rows are aggregated once into per-group cross products. Maximum likelihood estimation then takes one
pass over those per iteration of parameter-expanded EM (Liu, Rubin and Wu 1998).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.models import warn_unconverged
from aislewise.models.passes import as_matrix, to_square_matrices, repeated_passes
from aislewise.sources.tables import literal_table

_MIN_VARIANCE = 1e-10


@dataclass(frozen=True)
class MixedModel:
    """Fixed effects, a square root of the random-effects covariance, and the residual variance."""

    fixed: np.ndarray
    loadings: np.ndarray
    residual_variance: float

    @property
    def covariance(self) -> np.ndarray:
        return self.loadings @ self.loadings.T

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a single-row DataFrame."""
        row = (self.fixed.tolist(), self.loadings.tolist(), self.residual_variance)
        schema = "fixed array<double>, loadings array<array<double>>, residual_variance double"
        return literal_table(spark, [row], schema)

    @classmethod
    def from_table(cls, df: DataFrame) -> "MixedModel":
        """Load a model from the output of ``to_table``."""
        row = df.first()
        return cls(np.array(row.fixed), np.array(row.loadings), row.residual_variance)

    def group_coefficients(self, moments_df: DataFrame, key: str) -> DataFrame:
        """Return each group's ``rows`` count and ``coefficients`` (fixed effects plus predicted random effects)."""

        def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                moments = to_square_matrices(as_matrix(batch["moments"]))
                coefficients = (
                    self.fixed + self._posterior(moments)[0] @ self.loadings.T
                )
                row_counts = moments[:, 0, 0].round().astype(np.int64)
                yield pa.record_batch(
                    {
                        key: batch[key],
                        "rows": row_counts,
                        "coefficients": list(coefficients),
                    }
                )

        return moments_df.mapInArrow(
            predict,
            f"{key} {dict(moments_df.dtypes)[key]}, rows bigint, coefficients array<double>",
        )

    def _posterior(self, moments: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        """Return the posterior mean and covariance of each group's standardized random effects, and total deviance."""
        gram = moments[:, :-1, :-1]
        residual_weights = np.append(-self.fixed, 1.0)
        precision = (
            np.eye(len(self.fixed))
            + self.loadings.T @ gram @ self.loadings / self.residual_variance
        )
        covariance = np.linalg.inv(precision)
        information_vector = (
            moments[:, :-1] @ residual_weights @ self.loadings / self.residual_variance
        )
        mean = np.einsum("gij,gj->gi", covariance, information_vector)
        pooled_moments = moments.sum(axis=0)
        quadratic_form = (
            residual_weights
            @ pooled_moments
            @ residual_weights
            / self.residual_variance
            - (information_vector * mean).sum()
        )
        deviance = (
            quadratic_form
            + pooled_moments[0, 0] * np.log(self.residual_variance)
            + np.linalg.slogdet(precision)[1].sum()
        )
        return mean, covariance, deviance

    def expectations(self, block: np.ndarray) -> np.ndarray:
        """Run the E-step on a block of groups and return three sums in one flat array.

        With v = [1, standardized random effects], these are the deviance, E[vv'], and the outer product
        of E[vv'] with the group's moments.
        """
        mean, covariance, deviance = self._posterior(to_square_matrices(block))
        augmented_mean = np.c_[np.ones(len(mean)), mean]
        second_moments = augmented_mean[:, :, None] * augmented_mean[
            :, None, :
        ] + np.pad(covariance, ((0, 0), (1, 0), (1, 0)))
        flattened = second_moments.reshape(len(block), -1)
        return np.r_[deviance, flattened.sum(axis=0), (flattened.T @ block).ravel()]


def fit_mixed_model(
    moments_df: DataFrame, terms: int, max_steps: int = 200, tolerance: float = 1e-5
) -> MixedModel:
    """Fit the model on ``compute_cross_products`` output; ``terms`` counts the features plus the intercept.

    Stops when a step lowers the deviance by less than ``tolerance`` per row.
    """
    model = MixedModel(np.zeros(terms), np.eye(terms), 1.0)
    if moments_df.isEmpty():
        return model
    size = terms + 1
    previous_deviance = np.inf
    with repeated_passes(moments_df, F.col("moments")) as run_pass:
        for _ in range(max_steps):
            (deviance,), second_moments, joint_moments = np.split(
                run_pass(model.expectations), [1, 1 + size**2]
            )
            group_count, row_count = second_moments[0], joint_moments[0]
            model = _m_step(
                second_moments.reshape(size, size) / group_count,
                joint_moments.reshape((size,) * 4),
            )
            if previous_deviance - deviance < tolerance * row_count:
                break
            previous_deviance = deviance
        else:
            warn_unconverged("The mixed model", f"{max_steps} steps")
    return model


def _m_step(second_moments: np.ndarray, joint_moments: np.ndarray) -> MixedModel:
    """Run the M-step: regress the label on the features times v, then restandardize the random effects.

    ``second_moments`` is the mean of E[vv']. ``joint_moments`` has two axes for v and two for the group
    moments, whose last entry is the label.
    """
    terms = len(second_moments) - 1
    gram = (
        joint_moments[:, :, :-1, :-1]
        .transpose(0, 2, 1, 3)
        .reshape((terms + 1) * terms, -1)
    )
    rhs = joint_moments[:, 0, :-1, -1].ravel()
    solution = np.linalg.lstsq(gram, rhs, rcond=1e-12)[0]
    variance = (joint_moments[0, 0, -1, -1] - solution @ rhs) / joint_moments[
        0, 0, 0, 0
    ]
    fixed_effects = solution[:terms]
    loadings = solution[terms:].reshape(terms, terms).T

    mean = second_moments[0, 1:]
    eigenvalues, eigenvectors = np.linalg.eigh(
        second_moments[1:, 1:] - np.outer(mean, mean)
    )
    covariance_sqrt = eigenvectors * np.sqrt(eigenvalues.clip(0)) @ eigenvectors.T
    return MixedModel(
        fixed_effects + loadings @ mean,
        loadings @ covariance_sqrt,
        max(float(variance), _MIN_VARIANCE),
    )
