"""Publish hourly forecasts to a single table shared by the jobs for all zones and forecast types."""

from threading import Barrier

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.functions.dates import split_hour_index, make_hour_index
from aislewise.plans.demand.hourly import hourly_forecasts
from aislewise.plans.marketplace import ZONE_HOUR_KEYS
from aislewise.plans.supply.features import HORIZON_HOURS, gap_lag_features
from aislewise.session import materialize, run_concurrently
from aislewise.sources.keyed_table import KeyedTable
from aislewise.sources.outputs import Outputs
from aislewise.sources.tables import read_table

FORECAST_TYPES = ("gap", "demand")
_SCHEMA = "zone_id bigint, local_date date, local_hour int, forecast_type string, forecast double"
# Each job writes all dates for one type and a subset of zones, so daily partitions would only add more files.
_PARTITION_EXPRESSIONS = (
    "forecast_type",
    "trunc(local_date, 'month')",
    "pmod(zone_id, 16)",
)


def get_forecast_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the forecast table, keyed by zone, local date and hour, and forecast type."""
    return KeyedTable(
        spark,
        path,
        _SCHEMA,
        [*ZONE_HOUR_KEYS, "forecast_type"],
        "local_date",
        "zone_id",
        part_by=_PARTITION_EXPRESSIONS,
    )


def build_forecast_records(
    spark: SparkSession, data_dir: str, forecast_type: str
) -> DataFrame:
    """Build naive 'gap' forecasts, keyed by target hour, or hourly 'demand' forecasts for all zones."""
    if forecast_type == "gap":
        target_hour_cols = split_hour_index(
            make_hour_index("local_date", "local_hour") + HORIZON_HOURS
        )
        naive_df = gap_lag_features(spark, data_dir).filter("naive is not null")
        forecasts_df = naive_df.select(
            "zone_id", *target_hour_cols, F.col("naive").alias("forecast")
        )
    elif forecast_type == "demand":
        forecasts_df = hourly_forecasts(read_table(spark, data_dir, "zone_days"))
    else:
        raise ValueError(
            f"Unknown forecast type {forecast_type!r}; choose from {', '.join(FORECAST_TYPES)}"
        )
    return forecasts_df.select(
        *ZONE_HOUR_KEYS, F.lit(forecast_type).alias("forecast_type"), "forecast"
    )


def publish_zone_forecasts(
    spark: SparkSession,
    data_dir: str,
    table_path: str,
    forecast_type: str,
    zones: tuple[int, ...] = (),
) -> DataFrame:
    """Upsert 'gap' or 'demand' forecasts for ``zones`` (all by default) into a shared table and return its contents.

    The job is idempotent and safe to run concurrently, including from separate Spark applications.
    """
    forecasts_df = build_forecast_records(spark, data_dir, forecast_type)
    table = get_forecast_table(spark, table_path)
    table.upsert(
        materialize(
            forecasts_df.filter(F.col("zone_id").isin(*zones))
            if zones
            else forecasts_df
        )
    )
    return table.read()


def shared_forecast_publish(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    writers_per_type: int = 2,
) -> DataFrame:
    """Publish all gap and demand forecasts to ``hourly_forecasts`` using concurrent writers sharded by zone.

    The writers start simultaneously and run independently of each other.
    """
    path = Outputs(spark, out_dir).path("hourly_forecasts")
    forecast_dfs = run_concurrently(
        spark,
        lambda forecast_type: materialize(
            build_forecast_records(spark, data_dir, forecast_type)
        ),
        FORECAST_TYPES,
    )
    zone_shard = F.pmod("zone_id", F.lit(writers_per_type))
    batches = [
        df.filter(zone_shard == shard_id)
        for df in forecast_dfs
        for shard_id in range(writers_per_type)
    ]
    start_barrier = Barrier(len(batches))

    def upsert_batch(batch_df: DataFrame) -> None:
        start_barrier.wait()
        get_forecast_table(spark, path).upsert(batch_df)

    run_concurrently(spark, upsert_batch, batches, at_once=len(batches))
    return get_forecast_table(spark, path).read()
