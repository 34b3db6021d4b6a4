"""Versioned job outputs: CSV deliverables, reports, and stage checkpoints for resuming a run."""

import logging
import uuid
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from aislewise.session import run_concurrently, get_checkpoint_dir, get_parallelism
from aislewise.sources.folders import Folder

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_log = logging.getLogger(__name__)


class Outputs:
    """Named outputs under one root, versioned as ``<root>/<name>/v00000001``, ``v00000002`` and so on.

    Reads use the latest committed version. The root defaults to a new directory under the session's
    checkpoint directory.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            root or f"{get_checkpoint_dir(spark)}/aislewise-runs/{uuid.uuid4().hex}"
        )

    def path(self, name: str) -> str:
        """Return the directory that contains all versions of an output."""
        return f"{self.root}/{name}"

    def has(self, name: str) -> bool:
        """Return whether an output has a committed version."""
        return Folder(self.spark, self.path(name)).latest_version() is not None

    def current(self, name: str) -> str:
        """Return the path of the latest committed version of an output."""
        return self._current(name)[0]

    def write_csv(
        self, name: str, df: DataFrame, by: str | None = None, inputs: str | None = None
    ) -> str:
        """Write CSV with a header. Partitioning on ``by`` gives one file per key, so rows per key must be bounded."""
        # In a single-column file, an unquoted null would be a blank line, which readers skip.
        is_single_column = len(df.columns) - bool(by) == 1
        return self._write(
            name, df, by, inputs, "csv", **_CSV_OPTIONS, quoteAll=is_single_column
        )

    def write_reports(self, **reports: DataFrame) -> None:
        """Write several CSV outputs concurrently, using each keyword as the output name."""
        run_concurrently(
            self.spark, lambda name: self.write_csv(name, reports[name]), reports
        )

    def write_table(
        self, name: str, df: DataFrame, by: str | None = None, inputs: str | None = None
    ) -> DataFrame:
        """Write Parquet, partitioned as in ``write_csv``, and read the result back."""
        self._write(name, df, by, inputs, "parquet")
        return self.read_table(name)

    def read_table(self, name: str) -> DataFrame:
        """Read the current version of a CSV or Parquet output with the schema it was written with."""
        path, metadata = self._current(name)
        schema = StructType.fromJson(metadata["schema"])
        df = self.spark.read.load(
            path, metadata["format"], schema, **metadata["options"]
        )
        return df.select(*schema.names)

    def stage(
        self,
        name: str,
        build: Callable[[], DataFrame],
        inputs: str | None,
        resume: bool = True,
    ) -> DataFrame:
        """Return a checkpointed stage, building it unless ``resume`` is set and its inputs are unchanged.

        ``inputs`` is the result of ``fingerprint_inputs`` for its tables or the ``stamp`` of the upstream stage.
        If it is None because the tables are missing, an existing checkpoint is reused without validation.
        """
        if not (
            resume
            and self.has(name)
            and inputs in (None, self._current(name)[1].get("inputs"))
        ):
            return self.write_table(name, build(), inputs=inputs)
        if inputs is None:
            _log.warning(
                "The inputs of %s are gone, so it cannot be checked against them", name
            )
        _log.info("Reusing %s", self.current(name))
        return self.read_table(name)

    def stamp(self, name: str) -> str:
        """Return an identifier of the output's current version, for downstream stages to record as ``inputs``."""
        return self.current(name).removeprefix(self.root)

    def write_model(self, name: str, model: PipelineModel) -> None:
        """Save a fitted MLlib pipeline as a new version."""
        folder = Folder(self.spark, self.path(name))
        version = folder.next_version()
        model.save(f"{folder.path}/{version}")
        folder.finish(version, {})

    def read_model(self, name: str) -> PipelineModel:
        """Load the current version of a fitted MLlib pipeline."""
        return PipelineModel.load(self.current(name))

    def _current(self, name: str) -> tuple[str, dict]:
        folder = Folder(self.spark, self.path(name))
        version = folder.latest_version()
        if version is None:
            raise FileNotFoundError(f"Nothing has been published under {folder.path}")
        return f"{folder.path}/{version}", folder.notes(version)

    def _write(
        self,
        name: str,
        df: DataFrame,
        by: str | None,
        inputs: str | None,
        file_format: str,
        **options,
    ) -> str:
        folder = Folder(self.spark, self.path(name))
        version = folder.next_version()
        output_df = df.repartition(get_parallelism(self.spark), by) if by else df
        output_df.write.save(
            f"{folder.path}/{version}", file_format, partitionBy=by, **options
        )
        metadata = {
            "format": file_format,
            "options": options,
            "schema": df.schema.jsonValue(),
            "inputs": inputs,
        }
        folder.finish(version, metadata)
        return f"{folder.path}/{version}"
