"""Feature scaling that is fitted on training data and can be applied to, or inverted on, any DataFrame."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.sources.tables import literal_table

ScalingMethod = Literal["standard", "range"]


@dataclass(frozen=True)
class FeatureStats:
    """Training-set summary statistics for one feature; ``sd`` is the sample standard deviation."""

    mean: float
    sd: float
    minimum: float
    maximum: float

    @property
    def varies(self) -> bool:
        return self.minimum < self.maximum

    def origin(self, scaling: ScalingMethod) -> float:
        """Return the raw value that scales to 0."""
        return self.mean if scaling == "standard" else self.minimum

    def unit(self, scaling: ScalingMethod) -> float:
        """Return the scaling divisor (standard deviation or range), or 0 for a constant feature."""
        if not self.varies:
            return 0.0
        return self.sd if scaling == "standard" else self.maximum - self.minimum

    def factor(self, scaling: ScalingMethod) -> float:
        """Return the change in the scaled feature per raw unit."""
        return 1 / self.unit(scaling) if self.varies else 0.0

    def scale(self, value: Column, scaling: ScalingMethod) -> Column:
        """Scale raw values. A feature that was constant in training scales to 0."""
        return (
            (value - self.origin(scaling)) / self.unit(scaling)
            if self.varies
            else F.lit(0.0)
        )

    def unscale(self, value: Column, scaling: ScalingMethod) -> Column:
        """Convert scaled values back to the original scale."""
        return value * self.unit(scaling) + self.origin(scaling)


def feature_stats_agg(features: Sequence[str]) -> Column:
    """Build an aggregate expression for per-feature statistics, to be parsed by ``parse_feature_stats``."""
    agg_functions = ("avg", "stddev_samp", "min", "max")
    agg_sql = {
        name: ", ".join(
            f"coalesce({func}(double(`{name}`)), 0)" for func in agg_functions
        )
        for name in features
    }
    return F.struct(
        *[F.expr(f"array({sql})").alias(name) for name, sql in agg_sql.items()]
    )


def parse_feature_stats(
    aggregated: Mapping[str, Sequence[float]],
) -> dict[str, FeatureStats]:
    """Parse a ``feature_stats_agg`` result into statistics keyed by feature name."""
    return {name: FeatureStats(*values) for name, values in aggregated.items()}


def compute_feature_stats(
    train_df: DataFrame, features: Sequence[str]
) -> dict[str, FeatureStats]:
    """Compute statistics for all features in a single pass."""
    return parse_feature_stats(
        train_df.agg(feature_stats_agg(features)).first()[0].asDict()
    )


def stats_to_table(spark: SparkSession, stats: Mapping[str, FeatureStats]) -> DataFrame:
    """Convert feature statistics to a DataFrame for storage."""
    rows = [(name, s.mean, s.sd, s.minimum, s.maximum) for name, s in stats.items()]
    return literal_table(
        spark,
        rows,
        "feature string, mean double, sd double, minimum double, maximum double",
    )


def stats_from_table(stats_df: DataFrame) -> dict[str, FeatureStats]:
    """Load feature statistics from a table produced by ``stats_to_table``."""
    return {row.feature: FeatureStats(*row[1:]) for row in stats_df.collect()}
