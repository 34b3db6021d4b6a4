"""Logistic regression with a cross-validated L2 penalty.

The penalty search needs one model per group, fold and penalty. All models are updated in the same pass over
the data, so a search costs about as many scans as a single fit, regardless of the number of groups.
"""

import pickle
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from aislewise.functions import ColumnOrName
from aislewise.functions.draws import DEFAULT_SEED, random_bucket
from aislewise.functions.numeric import fill_null, round_for_comparison, vector
from aislewise.models import newton, warn_unconverged
from aislewise.models.linear import MODEL_RECORD, LinearModel
from aislewise.models.passes import as_matrix, repeated_passes
from aislewise.models.scaling import (
    ScalingMethod,
    parse_feature_stats,
    feature_stats_agg,
)
from aislewise.operators.joins import lookup
from aislewise.operators.partitioning import estimate_num_partitions
from aislewise.operators.scoring import roc_auc
from aislewise.session import cached, materialize, get_parallelism

_TOLERANCE = 1e-6
_BLOCK_ROWS = 4096
SCORES_SCHEMA = "fold int, choice int, score double, positives double, negatives double"


@dataclass(frozen=True)
class LogisticSearchConfig:
    """L2 penalty search settings. The defaults compare inverse strengths 1e-10 to 1e9 by exact five-fold AUC."""

    inverse_strengths: tuple[float, ...] = tuple(
        10.0**power for power in range(-10, 10)
    )
    folds: int = 5
    criterion: Literal["auc", "log_loss"] = "auc"
    scaling: ScalingMethod = "range"
    seed: int = DEFAULT_SEED

    @property
    def penalties(self) -> list[float]:
        """The penalties, ordered by log distance from 1 so that ties go to the most moderate one."""
        return [
            1 / value
            for value in sorted(
                self.inverse_strengths, key=lambda value: abs(np.log(value))
            )
        ]


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def fit_logistic(
    train_df: DataFrame,
    features: Sequence[str],
    label: str,
    row_key: str,
    config: LogisticSearchConfig,
) -> LinearModel:
    """Fit a single model. If the training set is empty, the model predicts a probability of 0.5."""
    train_df = train_df.fillna(0, list(features))
    summary = (
        train_df.agg(_training_summary(features, label))
        .first()[0]
        .asDict(recursive=True)
    )
    if not summary["rows"]:
        return LinearModel(0.0, {}, {}, config.scaling, 1.0)
    grid = _ModelGrid(summary, config)
    weighted_df = materialize(
        count_distinct_rows(train_df, [], features, label, row_key, config)
    )
    with repeated_passes(weighted_df, F.col("row")) as run_pass:
        coefficients, _ = newton.minimize(
            lambda trial: run_pass(partial(grid.derivatives, trial)), grid.descent()
        )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            grid.left_out_scores(coefficients, as_matrix(batch["row"]))
            for batch in batches
            if len(batch)
        )

    return grid.model(
        coefficients,
        select_best_penalties(
            weighted_df.mapInArrow(score_batches, SCORES_SCHEMA), [], config
        )
        .first()
        .choice,
    )


def fit_logistic_by_group(
    train_df: DataFrame,
    group_col: str,
    features: Sequence[str],
    label: str,
    row_key: str,
    config: LogisticSearchConfig,
) -> DataFrame:
    """Return one ``MODEL_RECORD`` row per value of ``group_col`` (including null), with its own scaling and penalty.

    Each group's rows are stored in blocks of bounded size. Each pass joins the group's coefficients to its blocks,
    sums their derivatives and takes a Newton step, all on the executors.
    """

    def apply_per_group(func: Callable, return_type: str, column: str) -> Column:
        arrow_type = to_arrow_type(DataType.fromDDL(return_type))

        @F.arrow_udf(return_type)
        def group_udf(
            summaries: pa.Array, states: pa.Array, values: pa.Array
        ) -> pa.Array:
            grids = (_ModelGrid(summary, config) for summary in summaries.to_pylist())
            results = [
                func(grid, grid.descent(state), value)
                for grid, state, value in zip(grids, states.to_pylist(), values)
            ]
            return pa.array(results, arrow_type)

        return group_udf("summary", "state", column)

    def compute_derivatives(
        grid: _ModelGrid, optimizer: newton.NewtonOptimizer, block: pa.Scalar
    ) -> np.ndarray:
        return grid.derivatives(optimizer.trial, as_matrix(block.values)).ravel()

    def step_optimizer(
        grid: _ModelGrid, optimizer: newton.NewtonOptimizer, sums: pa.Scalar
    ) -> tuple[bytes, bool]:
        done = not sums.is_valid or optimizer.advance(sums.values.to_numpy())
        return pickle.dumps(optimizer.progress), done

    def build_record(
        grid: _ModelGrid, optimizer: newton.NewtonOptimizer, penalty_index: pa.Scalar
    ) -> dict:
        return grid.model(optimizer.best, penalty_index.as_py()).record()

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group_key, summary, state, block in zip(
                *batch.select(["_model", "summary", "state", "block"]).columns
            ):
                grid = _ModelGrid(summary.as_py(), config)
                scores = grid.left_out_scores(
                    grid.descent(state.as_py()).best, as_matrix(block.values)
                )
                yield scores.append_column("_model", pa.repeat(group_key, len(scores)))

    # Encode the group as JSON to get a null-safe join key.
    keyed_df = train_df.fillna(0, list(features)).withColumn(
        "_model", F.to_json(F.array(group_col))
    )
    groups_df = keyed_df.groupBy("_model", group_col).agg(
        _training_summary(features, label).alias("summary")
    )
    initial_state = {"state": F.lit(None).cast("binary"), "done": F.lit(False)}
    groups_df = materialize(
        groups_df.withColumns(
            {"blocks": F.ceil(F.col("summary.rows") / _BLOCK_ROWS), **initial_state}
        )
    )
    weighted_df = count_distinct_rows(
        keyed_df, ["_model"], features, label, row_key, config
    )
    blocks_df = (
        lookup(weighted_df, groups_df.select("_model", "blocks"), ["_model"])
        .withColumn("number", F.pmod(F.xxhash64("row"), "blocks"))
        .repartition(get_parallelism(train_df.sparkSession), "_model", "number")
        .groupBy("_model", "number")
        .agg(F.sort_array(F.collect_list("row")).alias("block"))
    )

    def join_blocks(state_df: DataFrame) -> DataFrame:
        block_ids = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
        return blocks_df.join(
            state_df.withColumn("number", block_ids).hint("merge"), ["_model", "number"]
        )

    derivatives = array_to_vector(
        apply_per_group(compute_derivatives, "array<double>", "block")
    ).alias("part")
    derivative_sums = vector_to_array(Summarizer.sum(F.col("part"))).alias("sums")
    next_state = apply_per_group(step_optimizer, "state binary, done boolean", "sums")
    with cached(blocks_df):
        for _ in range(newton.MAX_PASSES):
            unconverged_df = groups_df.where("not done")
            if unconverged_df.isEmpty():
                break
            sums_df = (
                join_blocks(unconverged_df)
                .select("_model", derivatives)
                .groupBy("_model")
                .agg(derivative_sums)
            )
            updated_df = groups_df.join(sums_df, "_model", "left").withColumn(
                "next", next_state
            )
            groups_df = materialize(
                updated_df.select("_model", group_col, "summary", "blocks", "next.*")
            )
        else:
            warn_unconverged("Newton's method", f"{newton.MAX_PASSES} passes")
        scores_df = join_blocks(groups_df).mapInArrow(
            score_batches, f"{SCORES_SCHEMA}, _model string"
        )
        num_scores = groups_df.agg(fill_null(F.sum("summary.rows"))).first()[0] * len(
            config.penalties
        )
        best_penalties_df = select_best_penalties(
            scores_df,
            ["_model"],
            config,
            estimate_num_partitions(train_df.sparkSession, num_scores),
        )
        models_df = groups_df.join(best_penalties_df, "_model").select(
            group_col,
            apply_per_group(build_record, MODEL_RECORD, "choice").alias("model"),
        )
        return materialize(models_df.select(group_col, "model.*"))


def _training_summary(features: Sequence[str], label: str) -> Column:
    positive_rate = F.avg(F.col(label).cast("double"))
    return F.struct(
        F.count("*").alias("rows"),
        positive_rate.alias("rate"),
        feature_stats_agg(features).alias("stats"),
    )


def count_distinct_rows(
    train_df: DataFrame,
    keys: Sequence[str],
    features: Sequence[ColumnOrName],
    label: str,
    row_key: str,
    config: LogisticSearchConfig,
) -> DataFrame:
    """Deduplicate by keys, fold and features into ``row`` arrays of [count, positive count, fold, *features]."""
    values = vector(
        [random_bucket(row_key, config.folds, config.seed), *features]
    ).alias("values")
    counts = vector([F.count("*"), F.sum(F.col(label).cast("double"))]).alias("counts")
    return (
        train_df.groupBy(*keys, values)
        .agg(counts)
        .select(*keys, F.concat("counts", "values").alias("row"))
    )


def select_best_penalties(
    scores_df: DataFrame,
    keys: Sequence[str],
    config: LogisticSearchConfig,
    num_partitions: int | None = None,
) -> DataFrame:
    """Return, per group, the index of the penalty whose out-of-fold log-odds score best."""
    if config.criterion == "auc":
        fold_auc_df = roc_auc(scores_df, [*keys, "choice", "fold"], num_partitions)
        losses_df = fold_auc_df.groupBy(*keys, "choice").agg(
            (-F.avg(fill_null("auc", 0.5))).alias("loss")
        )
    else:
        score = F.col("score")
        weight = F.col("positives") + F.col("negatives")
        loss = (
            weight * (F.greatest(score, F.lit(0.0)) + F.log1p(F.exp(-F.abs(score))))
            - F.col("positives") * score
        )
        losses_df = scores_df.groupBy(*keys, "choice").agg(
            (F.sum(loss) / F.sum(weight)).alias("loss")
        )
    return losses_df.groupBy(*keys).agg(
        F.min(F.struct(round_for_comparison("loss"), "choice"))["choice"].alias(
            "choice"
        )
    )


class _ModelGrid:
    """All models for one group, indexed by held-out fold and penalty.

    One extra fold holds the final models, trained on all rows. A block is a matrix of ``count_distinct_rows`` output.
    """

    def __init__(self, summary: Mapping, config: LogisticSearchConfig):
        self.search = config
        self.rows = summary["rows"]
        self.rate = summary["rate"]
        self.stats = parse_feature_stats(summary["stats"])
        self.origins = np.array(
            [stat.origin(config.scaling) for stat in self.stats.values()]
        )
        self.factors = np.array(
            [stat.factor(config.scaling) for stat in self.stats.values()]
        )

    def descent(self, state: bytes | None = None) -> newton.NewtonOptimizer:
        """Create a Newton optimizer, initialized at the base rate or restored from a serialized state."""
        initial_coefficients = np.zeros(
            (self.search.folds + 1, len(self.search.penalties), 1 + len(self.stats))
        )
        base_rate = np.clip(self.rate, 1e-6, 1 - 1e-6)
        initial_coefficients[..., 0] = np.log(base_rate / (1 - base_rate))
        optimizer = newton.NewtonOptimizer(
            initial_coefficients, np.array(self.search.penalties), self.rows, _TOLERANCE
        )
        if state:
            optimizer.progress = pickle.loads(state)
        return optimizer

    def derivatives(self, coefficients: np.ndarray, block: np.ndarray) -> np.ndarray:
        """Compute a block's contribution to the loss, gradient and Hessian of every model that trains on it."""
        *grid_shape, num_terms = coefficients.shape
        sums = np.zeros((*grid_shape, 1 + num_terms + num_terms * (num_terms + 1) // 2))
        for fold, counts, positives, design in self._folds(block):
            train_mask = np.arange(grid_shape[0]) != fold
            log_odds = design @ coefficients[train_mask].reshape(-1, num_terms).T
            softplus = np.maximum(log_odds, 0) + np.log1p(np.exp(-np.abs(log_odds)))
            probability = np.exp(log_odds - softplus)
            loss = counts * softplus - positives * log_odds
            expected_positives = counts * probability
            fold_sums = newton.derivatives(
                design,
                loss,
                expected_positives - positives,
                expected_positives * (1 - probability),
            )
            sums[train_mask] += fold_sums.reshape(-1, *sums.shape[1:])
        return sums

    def left_out_scores(
        self, coefficients: np.ndarray, block: np.ndarray
    ) -> pa.RecordBatch:
        """Return the out-of-fold log-odds of each row under each penalty."""
        penalty_indices = np.arange(coefficients.shape[1], dtype=np.int32)
        fold_scores = []
        for fold, counts, positives, design in self._folds(block):
            columns = [
                np.int32(fold),
                penalty_indices,
                design @ coefficients[fold].T,
                positives,
                counts - positives,
            ]
            fold_scores.append(
                [column.ravel() for column in np.broadcast_arrays(*columns)]
            )
        names = ["fold", "choice", "score", "positives", "negatives"]
        return pa.record_batch(list(map(np.concatenate, zip(*fold_scores))), names)

    def model(self, coefficients: np.ndarray, penalty_index: int) -> LinearModel:
        """Build the final model for the given penalty."""
        intercept, *weights = coefficients[-1, penalty_index].tolist()
        penalty = self.search.penalties[penalty_index]
        scaling = self.search.scaling
        return LinearModel(
            intercept,
            dict(zip(self.stats, weights)),
            self.stats,
            scaling,
            penalty,
            self.rows,
            self.rate,
        )

    def _folds(self, block: np.ndarray) -> Iterator[tuple]:
        """Yield the fold index, row counts, positive counts and scaled design matrix for each fold in a block."""
        for fold in np.unique(block[:, 2].astype(int)):
            rows = block[block[:, 2] == fold]
            yield fold, rows[:, :1], rows[:, 1:2], np.c_[
                np.ones(len(rows)), (rows[:, 3:] - self.origins) * self.factors
            ]
