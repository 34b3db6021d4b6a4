"""Test trees trained in shared data passes against a reference implementation and separate fits."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from aislewise.models import passes
from aislewise.models.tree_classifiers import fit_tree_classifier, with_probability
from aislewise.models.tree_settings import TreeSettings
from aislewise.sources.outputs import Outputs
from aislewise.sources.tables import literal_table
from tests.comparison import to_pandas, pairwise_auc

FEATURES = ["a", "b", "c"]
HOLDOUT_SPLIT_EXPR = "if(id % 4 = 0, 'validate', 'train')"


@pytest.fixture(scope="module")
def rows(spark):
    """Return synthetic data where ``label`` depends on ``a``, ``b`` and ``kind``, and ``noise`` is independent."""
    rng = np.random.default_rng(5)
    x = rng.integers(0, 20, (3, 800))
    category = rng.choice(["x", "y", "z", None], 800)
    label = (
        5.0 * (x[0] > 11)
        + 0.02 * x[0] * x[1]
        + 2 * (category == "y")
        + rng.normal(0, 0.3, 800)
    )
    columns = (
        range(800),
        *x,
        category,
        label,
        rng.uniform(1, 3, 800),
        rng.normal(size=800),
    )
    schema = "id bigint, a bigint, b bigint, c bigint, kind string, label double, weight double, noise double"
    return literal_table(spark, zip(*columns), schema)


def fit_reference_tree(
    splits: np.ndarray,
    residual: np.ndarray,
    weight: np.ndarray,
    depth: int,
    min_leaf_size: int,
) -> np.ndarray:
    """Fit a regression tree by trying every split at each node and return each sample's leaf value.

    Each row of ``splits`` is a boolean mask of the samples assigned to the left child.
    """

    def compute_squared_error(mask: np.ndarray) -> float:
        return (
            weight[mask]
            @ (residual[mask] - np.average(residual[mask], weights=weight[mask])) ** 2
        )

    valid_splits = [
        left for left in splits if min(left.sum(), (~left).sum()) >= min_leaf_size
    ]
    leaf_values = np.full(len(residual), np.average(residual, weights=weight))
    if depth and valid_splits:
        best_split = min(
            valid_splits,
            key=lambda left: compute_squared_error(left) + compute_squared_error(~left),
        )
        for mask in (best_split, ~best_split):
            leaf_values[mask] = fit_reference_tree(
                splits[:, mask], residual[mask], weight[mask], depth - 1, min_leaf_size
            )
    return leaf_values


def test_classifier_can_be_saved_and_loaded(spark, rows, tmp_path):
    labeled_df = rows.withColumn("high", F.col("label") > 4)
    outputs = Outputs(spark, str(tmp_path))
    outputs.write_model(
        "model",
        fit_tree_classifier(
            labeled_df, FEATURES, "high", "id", TreeSettings(depth=2, trees=2)
        ),
    )
    predictions = to_pandas(
        with_probability(labeled_df, outputs.read_model("model"), "chance")
    )
    assert pairwise_auc(predictions.high, predictions.chance) > 0.9
