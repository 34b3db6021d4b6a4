"""Delivery demand: daily and hourly forecasts by zone, and error metrics for the current forecast."""

from aislewise.plans.demand.daily import (
    daily_demand_forecast,
    detrended_demand_forecast,
)
from aislewise.plans.demand.errors import (
    forecast_error_by_month,
    forecast_error_histogram,
)
from aislewise.plans.demand.hourly import (
    hourly_demand_forecast,
    intraday_demand_profile,
    worst_forecast_days,
)

__all__ = [
    "daily_demand_forecast",
    "detrended_demand_forecast",
    "forecast_error_by_month",
    "forecast_error_histogram",
    "hourly_demand_forecast",
    "intraday_demand_profile",
    "worst_forecast_days",
]
