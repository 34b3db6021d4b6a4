"""Helpers for comparing Spark results with DuckDB, brute-force reference implementations or each other."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from aislewise.sources.schemas import SCHEMAS


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in df.toArrow().columns]))


def to_pandas(df: DataFrame, *sort_cols: str) -> pd.DataFrame:
    pdf = df.toArrow().to_pandas()
    return pdf.sort_values(list(sort_cols), ignore_index=True) if sort_cols else pdf


def query_to_pandas(data_dir: str, sql: str) -> pd.DataFrame:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).to_arrow_table().to_pandas()


def pairwise_auc(labels: pd.Series, scores: pd.Series) -> float:
    """Compute AUC by comparing every positive example with every negative example."""
    is_positive = labels.astype(bool)
    return (
        np.sign(
            np.subtract.outer(
                scores[is_positive].to_numpy(), scores[~is_positive].to_numpy()
            )
        ).mean()
        + 1
    ) / 2


def brute_force_clusters(
    ids: np.ndarray, points: np.ndarray, radius: float, min_points: int
) -> list[tuple]:
    """Run DBSCAN on the full distance matrix and return each point's id, role and cluster."""
    is_neighbor = np.linalg.norm(points[:, None] - points, axis=2) <= radius
    core_mask = is_neighbor.sum(axis=1) >= min_points
    labels = np.where(core_mask, ids, np.inf)
    prev_labels = None
    while not np.array_equal(labels, prev_labels):
        labels, prev_labels = (
            np.where(is_neighbor & core_mask, labels, np.inf).min(axis=1),
            labels,
        )
    return [
        (
            (int(point_id), "noise", None)
            if label == np.inf
            else (int(point_id), "core" if is_core else "border", int(label))
        )
        for point_id, is_core, label in zip(ids, core_mask, labels)
    ]


def assert_same_rows(
    actual: list[tuple], expected: list[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that the rows are equal as multisets, comparing floats within a tolerance."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert all(
            _values_match(a, b, tolerance)
            for a, b in zip(row, expected_row, strict=True)
        ), f"{row} instead of {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        assert df.columns == expected.columns
        expected_rows = expected.fetchall()
    assert expected_rows, "two empty results prove nothing"
    assert_same_rows(collect_rows(df), expected_rows)


def _values_match(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        round(value, 6) for value in row if isinstance(value, float)
    ]
