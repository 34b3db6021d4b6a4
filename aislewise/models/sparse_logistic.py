"""Logistic regression on numeric features and categorical features of any cardinality.

Rows store category codes rather than one-hot vectors. The models for all folds and penalties are trained
with L-BFGS in shared passes, which aggregate gradients rather than full Hessians. ``logistic`` needs fewer
passes, but its Hessians grow quadratically with the number of features.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.functions.numeric import fill_null, vector
from aislewise.models import lbfgs, warn_unconverged
from aislewise.models.encoding import Dictionary, code_column
from aislewise.models.logistic import (
    SCORES_SCHEMA,
    LogisticSearchConfig,
    select_best_penalties,
    count_distinct_rows,
    sigmoid,
)
from aislewise.models.passes import AggregationPass, as_matrix, repeated_passes
from aislewise.models.scaling import compute_feature_stats
from aislewise.operators.ranking import with_row_number
from aislewise.session import materialize

_TOLERANCE_PER_ROW = 1e-9
# Penalties are split into batches only if their combined weight count would exceed this limit.
_WEIGHTS_PER_PASS = 1 << 21


@dataclass(frozen=True)
class _CoefficientLayout:
    """Layout of the coefficient vector: the intercept, the numeric features, then one per dictionary entry.

    Input rows hold the numeric features followed by the category codes. A missing code is encoded as
    ``flags``, the number of one-hot features.
    """

    numbers: int
    flags: int

    @property
    def count(self) -> int:
        return 1 + self.numbers + self.flags

    def log_odds(self, coefficients: np.ndarray, inputs: np.ndarray) -> np.ndarray:
        """Compute the log-odds for each model and row."""
        dense = (
            coefficients[:, :1]
            + coefficients[:, 1 : 1 + self.numbers] @ inputs[:, : self.numbers].T
        )
        return sum(
            (
                coefficients.take(indices, 1, mode="clip") * (indices < self.count)
                for indices in self._places(inputs)
            ),
            dense,
        )

    def totals(
        self, row_weights: np.ndarray, inputs: np.ndarray, power: int = 1
    ) -> np.ndarray:
        """For each model and term, compute the weighted sum over rows of the term's value raised to ``power``."""
        totals = np.zeros((len(row_weights), self.count + 1))
        totals[:, 0] = row_weights.sum(axis=1)
        totals[:, 1 : 1 + self.numbers] = (
            row_weights @ inputs[:, : self.numbers] ** power
        )
        for indices in self._places(inputs):
            order = np.argsort(indices)
            group_starts = np.flatnonzero(np.diff(indices[order], prepend=-1))
            totals[:, indices[order[group_starts]]] += np.add.reduceat(
                row_weights[:, order], group_starts, axis=1
            )
        return totals[:, :-1]

    def _places(self, inputs: np.ndarray) -> np.ndarray:
        return inputs[:, self.numbers :].T.astype(np.intp) + 1 + self.numbers


@dataclass(frozen=True)
class SparseLogisticModel:
    """A fitted model with a weight and population standard deviation for each ``scaled`` and one-hot feature."""

    scaled: Mapping[str, Column]
    dictionary: Dictionary
    penalty: float
    intercept: float
    weights: np.ndarray
    spreads: np.ndarray

    def with_probability(self, df: DataFrame, name: str) -> DataFrame:
        """Add the positive-class probability, which is 0.5 if the training set was empty."""
        terms = _CoefficientLayout(len(self.scaled), self.dictionary.width)
        coefficients = np.r_[self.intercept, self.weights]

        @F.arrow_udf("double")
        def log_odds(inputs: pa.Array) -> pa.Array:
            return pa.array(terms.log_odds(coefficients[None], as_matrix(inputs))[0])

        inputs = vector(_build_input_columns(self.scaled, self.dictionary))
        return self.dictionary.with_codes(df).select(
            *df.columns, sigmoid(log_odds(inputs)).alias(name)
        )

    def importance(self, spark: SparkSession) -> DataFrame:
        """Rank features by absolute weight times standard deviation. One-hot names come from the dictionary table."""
        codes = np.arange(-len(self.scaled), self.dictionary.width)
        names = pa.concat_arrays(
            [
                pa.array(self.scaled.keys(), pa.string()),
                pa.nulls(self.dictionary.width, "string"),
            ]
        )
        columns = {
            "feature": names,
            "code": codes,
            "coefficient": self.weights,
            "spread": self.spreads,
        }
        importance_df = spark.createDataFrame(
            pa.table(columns | {"importance": self.weights * self.spreads})
        )
        named_df = (
            self.dictionary.named(importance_df)
            .select(F.lit("logistic").alias("model"), "*")
            .drop("code")
        )
        return with_row_number(
            named_df, [], [F.abs("importance").desc(), "feature"]
        ).drop("places")


def fit_sparse_logistic(
    train_df: DataFrame,
    features: Sequence[str],
    categories: Sequence[str],
    label: str,
    row_key: str,
    search: LogisticSearchConfig,
) -> SparseLogisticModel:
    """Fit with the L2 penalty selected by cross-validation. Null and unseen categories are encoded as all zeros."""
    scaled = {
        name: stat.scale(F.col(name), search.scaling)
        for name, stat in compute_feature_stats(train_df, features).items()
    }
    dictionary = Dictionary.fit(train_df, categories)
    terms = _CoefficientLayout(len(scaled), dictionary.width)
    penalties = np.array(search.penalties)
    if train_df.isEmpty():
        return SparseLogisticModel(
            scaled, dictionary, penalties[0], 0.0, *np.zeros((2, terms.count - 1))
        )
    encoded_df = dictionary.with_codes(train_df)
    row_counts_df = materialize(
        count_distinct_rows(
            encoded_df,
            [],
            _build_input_columns(scaled, dictionary),
            label,
            row_key,
            search,
        )
    )

    def compute_moments(block: np.ndarray) -> np.ndarray:
        return np.r_[
            terms.totals(block[:, :2].T, block[:, 3:]),
            terms.totals(block[:, :1].T, block[:, 3:], 2),
        ]

    final_fits, score_dfs = [], []
    penalties_per_batch = max(
        _WEIGHTS_PER_PASS // (terms.count * (search.folds + 1)), 1
    )
    with repeated_passes(row_counts_df, F.col("row")) as run_pass:
        sums, positive_sums, sums_of_squares = run_pass(compute_moments)
        for choices in map(
            np.array, batched(range(len(penalties)), penalties_per_batch)
        ):
            fitted, converged = _fit_cv_models(
                run_pass,
                terms,
                penalties[choices],
                search.folds,
                sums[0],
                positive_sums[0],
            )
            final_fits += zip(fitted[-1], converged.all(axis=0))
            score_dfs.append(
                row_counts_df.mapInArrow(
                    partial(_predict_out_of_fold, terms, fitted, choices), SCORES_SCHEMA
                )
            )
    best_index = (
        select_best_penalties(reduce(DataFrame.union, score_dfs), [], search)
        .first()
        .choice
    )
    coefficients, converged = final_fits[best_index]
    if not converged:
        warn_unconverged("L-BFGS", f"{lbfgs.MAX_PASSES} passes")
    std_devs = np.sqrt(np.maximum(sums_of_squares / sums[0] - (sums / sums[0]) ** 2, 0))
    return SparseLogisticModel(
        scaled,
        dictionary,
        penalties[best_index],
        coefficients[0],
        coefficients[1:],
        std_devs[1:],
    )


def _build_input_columns(
    scaled: Mapping[str, Column], dictionary: Dictionary
) -> list[Column]:
    return [
        *scaled.values(),
        *[fill_null(code_column(name), dictionary.width) for name in dictionary.sizes],
    ]


def _fit_cv_models(
    run_pass: AggregationPass,
    terms: _CoefficientLayout,
    penalties: np.ndarray,
    folds: int,
    rows: float,
    num_positives: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return coefficients and convergence flags by held-out fold and penalty. An extra last fold trains on all rows."""
    shape = (folds + 1, len(penalties))
    held_out_fold = np.repeat(np.arange(folds + 1), len(penalties))[:, None]
    l2_penalties = np.tile(penalties, folds + 1)[:, None] * (np.arange(terms.count) > 0)

    def compute_loss_and_derivatives(
        coefficients: np.ndarray, block: np.ndarray
    ) -> np.ndarray:
        inputs = block[:, 3:]
        train_mask = block[:, 2] != held_out_fold
        counts = block[:, 0] * train_mask
        positives = block[:, 1] * train_mask
        log_odds = terms.log_odds(coefficients, inputs)
        softplus = np.logaddexp(0, log_odds)
        probability = np.exp(log_odds - softplus)
        loss = (counts * softplus - positives * log_odds).sum(axis=1)
        gradient = terms.totals(counts * probability - positives, inputs)
        return np.c_[
            loss,
            gradient,
            terms.totals(counts * probability * (1 - probability), inputs, 2),
        ]

    def evaluate(coefficients: np.ndarray) -> lbfgs.Evaluation:
        loss, gradient, hessian_diag = np.split(
            run_pass(partial(compute_loss_and_derivatives, coefficients)),
            [1, 1 + terms.count],
            axis=1,
        )
        l2_gradient = l2_penalties * coefficients
        return (
            loss[:, 0] + (l2_gradient * coefficients).sum(axis=1) / 2,
            gradient + l2_gradient,
            hessian_diag + l2_penalties + 1e-12,
        )

    initial_coefficients = np.zeros((len(held_out_fold), terms.count))
    positive_rate = np.clip(num_positives / rows, 1e-6, 1 - 1e-6)
    initial_coefficients[:, 0] = np.log(positive_rate / (1 - positive_rate))
    fitted, converged = lbfgs.minimize(
        evaluate, initial_coefficients, _TOLERANCE_PER_ROW * rows
    )
    return fitted.reshape(*shape, -1), converged.reshape(shape)


def _predict_out_of_fold(
    terms: _CoefficientLayout,
    fitted: np.ndarray,
    choices: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the log-odds for each row and penalty, from the model that held out the row's fold."""
    for block in (as_matrix(batch["row"]) for batch in batches if len(batch)):
        for fold in np.unique(block[:, 2]).astype(np.int32):
            rows = block[block[:, 2] == fold]
            scores = terms.log_odds(fitted[fold], rows[:, 3:])
            columns = [
                fold,
                choices.astype(np.int32)[:, None],
                scores,
                rows[:, 1],
                rows[:, 0] - rows[:, 1],
            ]
            names = ["fold", "choice", "score", "positives", "negatives"]
            yield pa.record_batch(
                [column.ravel() for column in np.broadcast_arrays(*columns)], names
            )
