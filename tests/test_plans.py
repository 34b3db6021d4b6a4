"""Test the physical plan properties that determine whether a job scales."""

import re

import pytest

from aislewise.plans import (
    demand,
    experiments,
    lifetime,
    pickup,
    shoppers,
    stores,
    traffic,
    trips,
)
from aislewise.plans.pickup.sql import SESSION_VOLUME_FEATURES
from aislewise.sources.tables import read_table


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain(job) -> str:
        job(spark, data_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job",
    [
        demand.worst_forecast_days,
        experiments.zone_snow_covariates,
        lifetime.customer_purchase_summary,
        pickup.session_neighbor_windows,
        shoppers.signup_funnel,
        stores.store_wage_pressure,
        traffic.traffic_year_alignment,
        trips.ride_nearest_neighbors,
    ],
)
def test_feature_jobs_avoid_python_udfs_and_cross_joins(plan_of, job):
    assert not re.search(
        "Python|InArrow|InPandas|CartesianProduct|NestedLoop", plan_of(job)
    )


def test_local_date_filters_are_pushed_down_as_utc_bounds(plan_of):
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(window_ends_at",
        plan_of(experiments.snow_day_deltas),
    )


def test_revisions_apply_window_group_limit_before_shuffle(plan_of):
    assert re.search(
        r"row_number\(\), 3, Partial", plan_of(experiments.rain_forecast_revisions)
    )
