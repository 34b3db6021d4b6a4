"""Predict ride durations from start and end coordinates and start time."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aislewise.functions.dates import (
    from_epoch_seconds,
    hour_range_flag,
    is_weekend,
    utc_to_local,
)
from aislewise.functions.draws import DEFAULT_SEED
from aislewise.functions.numeric import finite, to_indicator
from aislewise.models.bagging import make_sample_filters, with_bagged_prediction
from aislewise.operators.neighbors import nearest_neighbors
from aislewise.operators.reshape import stack_columns
from aislewise.plans.trips.durations import publish_predictions, with_role
from aislewise.session import materialize
from aislewise.sources.outputs import Outputs
from aislewise.sources.tables import read_table, read_tables

TIME_ZONE = "America/New_York"
# Maximum absolute value of each coordinate, in degrees.
COORDINATE_LIMITS = {"start_lng": 180, "start_lat": 90, "end_lng": 180, "end_lat": 90}
CELLS_PER_DEGREE = 100
RUSH_HOURS = ((5, 8), (15, 18))

DELTA_COLUMNS = ("lng_delta", "lat_delta")
CELL_COLUMNS = tuple(f"{axis}_cell" for axis in COORDINATE_LIMITS)
TIME_FLAG_COLUMNS = ("is_weekend", "is_rush_hour", "is_holiday")


def filter_valid_rides(deliveries: DataFrame) -> DataFrame:
    """Return deduplicated rides that have a start time and all four coordinates in range."""
    rides = deliveries.filter(F.col("ride.start_epoch").isNotNull())
    for axis, limit in COORDINATE_LIMITS.items():
        rides = rides.filter(F.col(f"ride.{axis}").between(-limit, limit))
    return (
        rides.select("order_id", "ride.*")
        .withColumn("duration", finite("duration"))
        .distinct()
    )


def build_ride_features(
    deliveries: DataFrame, calendar: DataFrame, time_zone: str = TIME_ZONE
) -> DataFrame:
    """Return valid rides with ``DELTA_COLUMNS``, ``CELL_COLUMNS`` and ``TIME_FLAG_COLUMNS`` added."""
    holidays = calendar.filter(
        F.coalesce("holiday", "observed_holiday").isNotNull()
    ).select("cal_date")
    features = {
        **{
            f"{coord}_delta": F.abs(F.col(f"end_{coord}") - F.col(f"start_{coord}"))
            for coord in ("lng", "lat")
        },
        **{f"{axis}_cell": _cell(axis) for axis in COORDINATE_LIMITS},
        "is_weekend": is_weekend("clock"),
        "is_rush_hour": hour_range_flag("clock", *RUSH_HOURS),
        "is_holiday": to_indicator(F.col("cal_date").isNotNull()),
    }
    return (
        filter_valid_rides(deliveries)
        .withColumn(
            "clock", utc_to_local(from_epoch_seconds("start_epoch"), F.lit(time_zone))
        )
        .join(holidays, F.col("clock").cast("date") == F.col("cal_date"), "left")
        .withColumns(features)
    )


def ride_features(
    spark: SparkSession, data_dir: str, time_zone: str = TIME_ZONE
) -> DataFrame:
    """Compute distance, grid cell and local time features for every valid ride."""
    return _read_ride_features(spark, data_dir, time_zone).select(
        "order_id", "duration", *DELTA_COLUMNS, *CELL_COLUMNS, *TIME_FLAG_COLUMNS
    )


def ride_cell_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count labeled and unlabeled rides per grid cell to find cells with no training data."""
    labeled_count = F.count("duration")
    unlabeled_count = F.count_if(F.col("duration").isNull())
    coverage = (
        F.when(unlabeled_count == 0, "labelled_only")
        .when(labeled_count == 0, "scoring_only")
        .otherwise("both")
    )
    return (
        filter_valid_rides(read_table(spark, data_dir, "deliveries"))
        .select(
            "duration",
            stack_columns(
                {axis: _cell(axis) for axis in COORDINATE_LIMITS}, "axis", "cell"
            ),
        )
        .groupBy("axis", "cell")
        .agg(
            labeled_count.alias("labelled_rides"),
            unlabeled_count.alias("scoring_rides"),
            coverage.alias("coverage"),
        )
    )


def ride_nearest_neighbors(
    spark: SparkSession, data_dir: str, k: int = 5, time_zone: str = TIME_ZONE
) -> DataFrame:
    """Find the ``k`` nearest labeled rides for each unlabeled ride, using their mean duration as the prediction."""
    feature_cols = [*COORDINATE_LIMITS, *TIME_FLAG_COLUMNS]
    rides = materialize(
        _read_ride_features(spark, data_dir, time_zone).select(
            "order_id", "duration", *feature_cols
        )
    )
    labeled_rides = rides.filter(F.col("duration").isNotNull())
    neighbors = nearest_neighbors(
        rides.filter(F.col("duration").isNull()),
        labeled_rides,
        "order_id",
        feature_cols,
        k,
        ["duration"],
    )
    return neighbors.withColumn(
        "prediction", F.avg("duration").over(Window.partitionBy("order_id"))
    ).drop("duration")


def ride_duration_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    models: int = 8,
    fraction: float = 0.2,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Predict ride duration in seconds with bagged linear models, each fit on a random ``fraction`` of the training set.

    Writes ``ride_errors`` and ``ride_predictions``.
    """
    rides = with_role(ride_features(spark, data_dir), seed)
    sample_filters = make_sample_filters("order_id", models, fraction, seed)
    is_train = F.col("role") == "train"
    predictions = with_bagged_prediction(
        rides,
        is_train,
        [*DELTA_COLUMNS, *TIME_FLAG_COLUMNS],
        CELL_COLUMNS,
        "duration",
        sample_filters,
    )
    return publish_predictions(Outputs(spark, out_dir), "ride", predictions)


def _read_ride_features(
    spark: SparkSession, data_dir: str, time_zone: str
) -> DataFrame:
    return build_ride_features(
        *read_tables(spark, data_dir, "deliveries", "calendar_days"), time_zone
    )


def _cell(axis: str) -> Column:
    return F.rint(F.col(axis) * CELLS_PER_DEGREE).cast("int")
