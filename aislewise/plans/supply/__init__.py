"""Delivery supply jobs: the hourly gap between demand and deliveries, gap forecasts and wait times."""

from aislewise.plans.supply.publishing import (
    publish_zone_forecasts,
    shared_forecast_publish,
)
from aislewise.plans.supply.quality import resent_row_report
from aislewise.plans.supply.records import hourly_record_upsert
from aislewise.plans.supply.wait_times import (
    wait_time_mixed_effects,
    wait_time_mixed_inference,
    wait_time_targets,
    wait_time_zone_ridge,
)

__all__ = [
    "hourly_record_upsert",
    "publish_zone_forecasts",
    "resent_row_report",
    "shared_forecast_publish",
    "wait_time_mixed_effects",
    "wait_time_mixed_inference",
    "wait_time_targets",
    "wait_time_zone_ridge",
]
