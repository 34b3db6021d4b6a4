"""Export and import daily traffic as one CSV file per store."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aislewise.plans.traffic.counts import daily_traffic
from aislewise.session import get_parallelism
from aislewise.sources.delimited import normalize_names, read_keyed_files
from aislewise.sources.outputs import Outputs
from aislewise.sources.tables import read_table

_FILE_SCHEMA = "ROW_NUMBER bigint, CAL_DATE date, IN_COUNT bigint, OUT_COUNT bigint"
# Extracts the store ID from a partition directory ("store_id=12") or a file name ("traffic_12.csv").
_STORE_ID_PATTERN = r"((?<=/store_id=)-?\d+(?=/[^/]*$)|\d+(?=[^/\d]*$))"


def export_store_files(outputs: Outputs, daily_df: DataFrame) -> str:
    """Write ``store_files`` as one CSV of numbered rows per store. The store ID appears only in the path."""
    row_number = F.row_number().over(Window.partitionBy("store_id").orderBy("cal_date"))
    columns = [
        F.col(name).alias(name.upper())
        for name in ("cal_date", "in_count", "out_count")
    ]
    # Opening a file costs more than writing its rows, so set the partition count to stop AQE coalescing by size.
    partitioned = daily_df.repartition(get_parallelism(outputs.spark), "store_id")
    numbered = partitioned.select("store_id", row_number.alias("ROW_NUMBER"), *columns)
    return outputs.write_csv("store_files", numbered, by="store_id")


def read_store_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a directory of per-store files into a single DataFrame."""
    return normalize_names(
        read_keyed_files(spark, folder, _FILE_SCHEMA, "store_id", _STORE_ID_PATTERN)
    ).drop("row_number")


def traffic_store_files_gather(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folder: str | None = None,
    first_day: date = date(2018, 6, 3),
    last_day: date = date(2018, 10, 13),
) -> DataFrame:
    """Combine per-store files over a date range into a single output, ``stacked_traffic``.

    If ``folder`` is not given, the daily totals are first exported as per-store files.
    """
    outputs = Outputs(spark, out_dir)
    folder = folder or export_store_files(
        outputs, daily_traffic(read_table(spark, data_dir, "store_traffic"))
    )
    in_date_range = F.col("cal_date").between(first_day, last_day)
    outputs.write_csv(
        "stacked_traffic", read_store_files(spark, folder).filter(in_date_range)
    )
    return outputs.read_table("stacked_traffic")
