"""Data profiling and feature engineering for listing nights."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.functions.dates import is_weekend
from aislewise.functions.numeric import finite, to_indicator, fill_null
from aislewise.operators.profiling import profile_columns, compute_correlations
from aislewise.operators.quantiles import exact_median
from aislewise.sources.outputs import Outputs
from aislewise.sources.tables import read_table

NUMERIC_COLUMNS = (
    "price",
    "cleaning_fee",
    "guests",
    "minimum_nights",
    "reviews",
    "page_views",
    "image_score",
    "occupancy",
    "click_score",
    "nearby_price",
)
ROOM_TYPES = {
    "is_home": "entire home",
    "is_private": "private room",
    "is_shared": "shared room",
}


def build_night_features(
    nights: DataFrame, calendar: DataFrame, train_df: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Return ``row_id``, ``passthrough_cols``, then the features. Imputed values and offsets come from ``train_df``."""
    price = F.col("price")
    fee = fill_null("cleaning_fee")
    price_diff = F.coalesce(price - F.col("nearby_price"), price / 2)
    min_price_diff = train_df.agg(F.min(price_diff)).first()[0]
    is_fee_ratio_capped = (price <= 0) | (fee > price)
    features = {
        "occupancy": fill_null("occupancy"),
        "click_score": fill_null("click_score"),
        "image_score": fill_null("image_score", exact_median(train_df, "image_score")),
        "fee_ratio": F.when(fee == 0, 0.0)
        .when(is_fee_ratio_capped, 1.0)
        .otherwise(F.try_divide(fee, price)),
        "log_true_price": finite(F.log1p(F.try_divide(fee + price, "guests"))),
        "log_price_diff": finite(F.log1p(price_diff - min_price_diff)),
        "log_minimum_nights": F.log(fill_null("minimum_nights", 1)),
        "log_reviews": F.log1p(fill_null("reviews")),
        "log_views": F.log1p(fill_null("page_views")),
        "is_weekend": is_weekend("night"),
        "is_holiday": to_indicator(
            F.array_contains("holiday_markets", F.col("market"))
        ),
        "is_peak": to_indicator(F.array_contains("peak_markets", F.col("market"))),
        "is_instant": to_indicator("instant_book"),
        **{
            name: to_indicator(F.col("room_type") == room_type)
            for name, room_type in ROOM_TYPES.items()
        },
    }
    joined_df = nights.join(calendar, F.col("night") == F.col("cal_date"), "left")
    return joined_df.select(
        "row_id",
        *passthrough_cols,
        *[expr.alias(name) for name, expr in features.items()]
    )


def listing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build price, calendar, room and popularity features for each listing night, imputing missing values."""
    nights = read_table(spark, data_dir, "listing_nights")
    return build_night_features(
        nights, read_table(spark, data_dir, "calendar_days"), nights
    )


def listing_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each numeric column: null and distinct counts, mean, standard deviation, min, max and exact quartiles."""
    return profile_columns(
        read_table(spark, data_dir, "listing_nights"), NUMERIC_COLUMNS
    )


def listing_correlations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, above: float = 0.3
) -> DataFrame:
    """Return the column pairs whose absolute correlation exceeds ``above``. Writes ``listing_correlations``."""
    columns = [*NUMERIC_COLUMNS, "requested", "instant_book"]
    correlations = compute_correlations(
        read_table(spark, data_dir, "listing_nights"), columns
    )
    outputs = Outputs(spark, out_dir)
    outputs.write_csv(
        "listing_correlations", correlations.filter(F.abs("correlation") > above)
    )
    return outputs.read_table("listing_correlations")
