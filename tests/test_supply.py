"""Test gap forecasts and wait-time models."""

import json
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from aislewise.plans import supply
from aislewise.plans.supply import records, sql, wait_times
from aislewise.sources.tables import read_table
from tests import made_up
from tests.comparison import to_pandas, assert_matches_sql

KEY_COLUMNS = ["zone_id", "local_date", "local_hour"]


def fit_ridge(x: np.ndarray, y: np.ndarray, penalty: float) -> np.ndarray:
    design = np.c_[np.ones(len(x)), x]
    return np.linalg.solve(
        design.T @ design + penalty * np.diag([0] + [1] * x.shape[1]), design.T @ y
    )


def test_record_upsert_is_independent_of_batch_order(spark, data_dir, tmp_path):
    table = records.get_record_table(spark, str(tmp_path))
    feeds = read_table(spark, data_dir, "zone_feeds")
    for remainder in (1, 0, 1):
        records.upsert_records(table, feeds.where(F.col("record_id") % 2 == remainder))
    assert_matches_sql(table.read(), sql.HOURLY_RECORD_UPSERT, data_dir)


@pytest.fixture(scope="module")
def waits(spark, data_dir):
    examples = wait_times.build_wait_examples(
        wait_times.read_wait_records(spark, data_dir)
    )
    by_zone = to_pandas(examples, "observed_at", "record_id").groupby("zone_id")
    return {
        zone: (np.stack(rows.features), rows.label.to_numpy()) for zone, rows in by_zone
    }


def test_mixed_model_error_is_between_unpooled_and_pooled_fits(spark, data_dir, waits):
    zone_effects = to_pandas(supply.wait_time_mixed_effects(spark, data_dir)).set_index(
        "zone_id"
    )

    def compute_squared_error(fits):
        return sum(
            ((fits[zone][0] + x @ fits[zone][1:] - y) ** 2).sum()
            for zone, (x, y) in waits.items()
        )

    unpooled_fits = {zone: fit_ridge(x, y, 1e-9) for zone, (x, y) in waits.items()}
    pooled_fits = dict.fromkeys(
        waits, fit_ridge(*map(np.concatenate, zip(*waits.values())), 0)
    )
    mixed_fits = {
        zone: zone_effects.loc[zone, list(wait_times.TERMS)].to_numpy()
        for zone in waits
    }
    assert (
        compute_squared_error(unpooled_fits)
        < compute_squared_error(mixed_fits)
        < compute_squared_error(pooled_fits)
    )
    assert zone_effects.slope.to_dict() == pytest.approx(made_up.WAIT_SLOPES, abs=0.08)
    assert zone_effects.fixed_intercept.tolist() == pytest.approx(
        [zone_effects.intercept.mean()] * len(zone_effects), abs=0.01
    )
