"""Bagged linear regression: average MLlib least-squares models fitted on random subsamples."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, Transformer
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.functions.draws import is_sampled
from aislewise.functions.numeric import fill_null, total
from aislewise.models.encoding import Dictionary, code_column
from aislewise.models.scaling import compute_feature_stats
from aislewise.session import materialize, run_concurrently

# Full one-hot encodings are collinear; a tiny L2 penalty selects the minimum-norm solution.
_TIE_BREAK_PENALTY = 1e-4


def make_sample_filters(
    row_key: str, num_samples: int, fraction: float, seed: int
) -> list[Column]:
    """Return filter conditions that each select an independent random sample of the rows."""
    return [is_sampled(row_key, fraction, seed, f"bag {i}") for i in range(num_samples)]


def with_bagged_prediction(
    df: DataFrame,
    is_training: Column,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    label: str,
    sample_filters: Sequence[Column],
) -> DataFrame:
    """Add ``prediction``, averaged over one model per sample of the training rows.

    Numeric features are range-scaled and categorical features are one-hot encoded. A level unseen in
    training is encoded as all zeros. If every sample is empty, the mean label is predicted.
    """
    train_df = df.filter(is_training)
    label_mean, *sample_sizes = train_df.agg(
        F.avg(label), *map(F.count_if, sample_filters)
    ).first()
    nonempty_samples = {
        f"_bag_{i}": condition
        for i, condition in enumerate(sample_filters)
        if sample_sizes[i]
    }
    if not nonempty_samples:
        return df.withColumn("prediction", F.lit(label_mean or 0.0))

    scaled_cols = {
        f"_{name}": stats.scale(F.col(name), "range")
        for name, stats in compute_feature_stats(train_df, numeric_cols).items()
    }
    dictionary = Dictionary.fit(train_df, categorical_cols)
    # Levels are indexed per column. Unseen levels share the index after the last, which the encoder drops.
    unseen_indices = {
        code_column(name): max(size, 1) for name, size in dictionary.sizes.items()
    }
    offsets = dict(zip(unseen_indices, dictionary.first_codes.values()))
    index_cols = {
        name: fill_null(F.col(name) - offsets[name], index)
        for name, index in unseen_indices.items()
    }
    one_hot_cols = [f"_{name}_flags" for name in categorical_cols]
    stages = [
        OneHotEncoder(inputCols=list(index_cols), outputCols=one_hot_cols),
        VectorAssembler(inputCols=[*scaled_cols, *one_hot_cols], outputCol="features"),
    ]
    max_index_df = df.sparkSession.range(1).withColumns(
        {name: F.lit(index) for name, index in unseen_indices.items()}
    )
    input_df = dictionary.with_codes(df).withColumns(scaled_cols | index_cols)
    encoded_df = materialize(
        Pipeline(stages=stages)
        .fit(max_index_df)
        .transform(input_df)
        .select(*df.columns, "features")
    )

    def fit_sample(name: str) -> Transformer:
        estimator = LinearRegression(
            labelCol=label, predictionCol=name, regParam=_TIE_BREAK_PENALTY
        )
        return estimator.fit(encoded_df.filter(is_training & nonempty_samples[name]))

    scored_df = encoded_df
    for model in run_concurrently(df.sparkSession, fit_sample, nonempty_samples):
        scored_df = model.transform(scored_df)
    return scored_df.select(
        *df.columns,
        (total(map(F.col, nonempty_samples)) / len(nonempty_samples)).alias(
            "prediction"
        ),
    )
