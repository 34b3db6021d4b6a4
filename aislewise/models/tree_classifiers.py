"""Train a single MLlib random forest or gradient-boosted binary classifier on numeric features."""

import math
from collections.abc import Sequence

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.functions.draws import seeded_hash
from aislewise.models.tree_settings import TreeSettings
from aislewise.session import materialize, get_parallelism

_MIN_ROWS_PER_TASK = 50_000
_MAX_ROWS_PER_TASK = 2_000_000


def fit_tree_classifier(
    train_df: DataFrame,
    features: Sequence[str],
    label: str,
    row_key: str,
    settings: TreeSettings,
) -> PipelineModel | None:
    """Fit a classifier, or return None if the training set is empty. Features must be non-null.

    Rows are first repartitioned and sorted by a seeded hash, so the fit does not depend on the input partitioning.
    """
    row_count = train_df.count()
    if not row_count:
        return None
    min_partitions = min(
        get_parallelism(train_df.sparkSession),
        math.ceil(row_count / _MIN_ROWS_PER_TASK),
    )
    assembler = VectorAssembler(inputCols=list(features), outputCol="_features")
    shuffle_key = seeded_hash(F.struct(row_key), settings.seed, "layout").alias(
        "_ticket"
    )
    examples_df = (
        assembler.transform(train_df)
        .select("_features", F.col(label).cast("double").alias("_label"), shuffle_key)
        .repartition(
            max(min_partitions, math.ceil(row_count / _MAX_ROWS_PER_TASK)), "_ticket"
        )
        .sortWithinPartitions("_ticket")
    )
    return PipelineModel(
        [assembler, _build_estimator(settings).fit(materialize(examples_df))]
    )


def with_probability(
    df: DataFrame, model: PipelineModel | None, name: str
) -> DataFrame:
    """Add the positive-class probability, which is 0.5 if ``model`` is None."""
    if model is None:
        return df.withColumn(name, F.lit(0.5))
    return model.transform(df).select(
        *df.columns, (1 - vector_to_array(F.col("_chances"))[0]).alias(name)
    )


def _build_estimator(settings: TreeSettings) -> Estimator:
    common_params = {
        "featuresCol": "_features",
        "labelCol": "_label",
        "predictionCol": "_prediction",
        "probabilityCol": "_chances",
        "rawPredictionCol": "_margins",
        "maxDepth": settings.depth,
        "subsamplingRate": settings.subsample,
        "minInstancesPerNode": settings.min_leaf_rows,
        "seed": settings.seed,
    }
    if settings.learner == "forest":
        # With many one-hot features, the default sqrt strategy would rarely sample a numeric feature.
        estimator = RandomForestClassifier(
            numTrees=settings.trees, featureSubsetStrategy="onethird"
        )
    else:
        estimator = GBTClassifier(
            maxIter=settings.trees, stepSize=settings.learning_rate
        )
    return estimator.copy(
        {estimator.getParam(name): value for name, value in common_params.items()}
    )
