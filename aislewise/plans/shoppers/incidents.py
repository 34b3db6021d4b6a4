"""Poisson regression of shopper incident counts on recruiting channel and speed."""

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.functions.numeric import fill_null, total
from aislewise.functions.tiers import one_hot_encode
from aislewise.models.poisson import fit_poisson
from aislewise.operators.quantiles import exact_median
from aislewise.plans.shoppers.scores import CHANNELS
from aislewise.sources.outputs import Outputs
from aislewise.sources.tables import literal_table, read_table

BASELINE_CATEGORY = "other"


def incident_count_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict the incident count of every active shopper, labeled or not. Writes ``incident_coefficients``.

    A channel with no incidents has no finite estimate, so it is excluded from the fit and its predictions are null.
    """
    active_shoppers = (
        read_table(spark, data_dir, "shoppers")
        .filter(F.col("first_trip_date").isNotNull())
        .withColumns(
            {
                "is_training": fill_null(F.col("incidents") >= 0, False),
                "channel": F.when(
                    F.col("channel").isin(*CHANNELS), F.col("channel")
                ).otherwise(BASELINE_CATEGORY),
            }
        )
    )
    median_speed = exact_median(
        active_shoppers.filter("is_training"), "minutes_per_item"
    )
    channels_with_incidents = {
        row.channel
        for row in active_shoppers.filter("incidents > 0")
        .select("channel")
        .distinct()
        .collect()
    }
    channels = [
        name
        for name in (BASELINE_CATEGORY, *CHANNELS)
        if name in channels_with_incidents
    ]

    # The first channel in the fit is the reference category, absorbed by the intercept.
    channel_indicators = one_hot_encode("channel", channels[1:], "channel")
    dataset = active_shoppers.withColumns(
        {
            "speed": fill_null("minutes_per_item", median_speed),
            "intercept": F.lit(1),
            **channel_indicators,
        }
    )
    is_modeled_channel = F.col("channel").isin(channels)
    training = dataset.filter(F.col("is_training") & is_modeled_channel)
    estimates = (
        fit_poisson(training, ["speed", *channel_indicators], "incidents")
        if channels
        else []
    )

    schema = "term string, coefficient double, std_error double, z_value double, p_value double"
    Outputs(spark, out_dir).write_csv(
        "incident_coefficients", literal_table(spark, map(astuple, estimates), schema)
    )
    log_mean = total(
        fill_null(estimate.term) * estimate.coefficient for estimate in estimates
    )
    expected_incidents = F.when(is_modeled_channel, F.exp(log_mean))
    return dataset.select(
        "shopper_id",
        "is_training",
        "speed",
        expected_incidents.alias("expected_incidents"),
    )
