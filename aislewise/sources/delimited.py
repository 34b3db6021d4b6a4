"""Readers for delimited spreadsheet exports with a header, an optional byte-order mark and any line ending."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.functions.dates import parse_date
from aislewise.operators.reshape import drop_empty_columns
from aislewise.session import get_parallelism

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    separator: str = ",",
    check_header: bool = True,
) -> DataFrame:
    """Read CSV or TSV files; without a schema, types are inferred in an extra pass.

    With ``check_header``, the read fails if the header does not match the schema.
    """
    reader = spark.read.options(
        sep=separator, header=True, escape='"', recursiveFileLookup=True
    )
    return reader.csv(
        path, schema=schema, inferSchema=schema is None, enforceSchema=not check_header
    )


def read_keyed_files(
    spark: SparkSession, directory: str, schema: str, key_col: str, pattern: str
) -> DataFrame:
    """Read all CSV files under a directory, extracting an id from each file path with a single-group regex."""
    path_id = F.regexp_extract(F.col("_metadata.file_path"), pattern, 1)
    # Cap the listing parallelism: by default, Spark launches one listing task per subdirectory.
    original_parallelism = spark.conf.get(_LISTING_PARALLELISM_KEY)
    spark.conf.set(
        _LISTING_PARALLELISM_KEY, min(int(original_parallelism), get_parallelism(spark))
    )
    try:
        df = read_delimited(spark, directory, schema, check_header=False)
    finally:
        spark.conf.set(_LISTING_PARALLELISM_KEY, original_parallelism)
    return df.select(path_id.cast("bigint").alias(key_col), "*")


def read_date_sheet(
    spark: SparkSession, path: str, key_col: str, value_col: str
) -> DataFrame:
    """Unpivot a sheet with ids in its first column and one column per date into ``cal_date`` and a string value.

    Blank rows, blank columns and columns whose header is not a date are ignored.
    """
    sheet_df = read_delimited(spark, path)
    sheet_df = drop_empty_columns(
        sheet_df.withColumnRenamed(sheet_df.columns[0], key_col).dropna(
            subset=[key_col]
        )
    )
    long_df = sheet_df.unpivot(
        key_col,
        [F.col(f"`{name}`").cast("string") for name in sheet_df.columns[1:]],
        "header",
        value_col,
    )
    parsed_df = long_df.select(
        F.col(key_col).cast("bigint"), parse_date("header").alias("cal_date"), value_col
    )
    return parsed_df.dropna(subset=["cal_date"])


def normalize_names(df: DataFrame, letters_only: bool = False) -> DataFrame:
    """Trim and lowercase column names, optionally keeping only letters. Raise ValueError if names collide."""
    names = [name.strip().lower() for name in df.columns]
    if letters_only:
        names = [re.sub("[^a-z]", "", name) for name in names]
    duplicate_names = sorted({name for name in names if names.count(name) > 1})
    if duplicate_names:
        raise ValueError(
            f"Column names collide after normalizing: {', '.join(duplicate_names)}"
        )
    return df.toDF(*names)
