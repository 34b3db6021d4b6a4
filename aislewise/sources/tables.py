"""Readers for the input tables. Top-level NaN and infinite values are replaced with null on read."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aislewise.functions.numeric import finite
from aislewise.sources.delimited import read_delimited
from aislewise.sources.folders import Folder
from aislewise.sources.schemas import SCHEMAS


def read_table(
    spark: SparkSession, data_dir: str, name: str, required: Sequence[str] = ()
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, either a single file or a directory of extracts.

    Raise ValueError if a ``required`` column is missing; any other missing column is read as null.
    """
    path = f"{data_dir}/{name}.parquet"
    if required:
        require_columns(spark.read.parquet(path), required)
    return read_extracts(spark, [path], name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables from one directory."""
    return [read_table(spark, data_dir, name) for name in names]


def fingerprint_inputs(spark: SparkSession, data_dir: str, *names: str) -> str | None:
    """Hash the tables' file paths, sizes and mtimes without opening the files. Return None if a table is missing."""
    paths = [f"{data_dir}/{name}.parquet" for name in names]
    try:
        files_df = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return str(
        files_df.selectExpr(
            "bit_xor(xxhash64(path, length, modificationTime))"
        ).first()[0]
    )


def read_extracts(spark: SparkSession, paths: Sequence[str], name: str) -> DataFrame:
    """Union a table's Parquet extracts by column name, filling missing columns with null."""
    return _nullify_non_finite(spark.read.schema(SCHEMAS[name]).parquet(*paths))


def read_export(
    spark: SparkSession, path: str, name: str, separator: str = ","
) -> DataFrame:
    """Read a table from delimited text with a header. Malformed fields become null."""
    return _nullify_non_finite(read_delimited(spark, path, SCHEMAS[name], separator))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream that processes each file once, oldest first."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = f"{data_dir}/{name}.parquet"
    # The file stream source requires a directory or a glob, so wrap a single file's name in a brace glob.
    source = path if Folder(spark, path).exists() else f"{data_dir}/{{{name}.parquet}}"
    return _nullify_non_finite(reader.parquet(source))


def run_sql(
    spark: SparkSession,
    data_dir: str,
    sql: str,
    parameters: Mapping[str, object] | None = None,
    **dfs: DataFrame,
) -> DataFrame:
    """Run Spark SQL, referencing input tables or given DataFrames as ``{zones}`` and parameters as ``:as_of``."""
    tables = {
        name: read_table(spark, data_dir, name)
        for name in SCHEMAS
        if f"{{{name}}}" in sql
    }
    return spark.sql(sql, args=dict(parameters or {}), **tables | dfs)


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small typed DataFrame, such as fitted parameters or an empty placeholder for a missing feed."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise a ValueError listing any required columns that are missing from the DataFrame."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(f"Missing required columns: {', '.join(missing)}")


def _nullify_non_finite(df: DataFrame) -> DataFrame:
    double_cols = [name for name, dtype in df.dtypes if dtype == "double"]
    return (
        df.withColumns({name: finite(name) for name in double_cols})
        if double_cols
        else df
    )
