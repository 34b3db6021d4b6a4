"""Weather experiment design: covariates, matched random assignment and balance checks."""

from aislewise.plans.experiments.rain import (
    experiment_balance_report,
    experiment_tier_balance,
    rain_forecast_revisions,
    region_covariates,
    region_rain_randomization,
)
from aislewise.plans.experiments.service import (
    delivery_lateness_approx,
    zone_daily_service_rates,
    zone_recent_order_mix,
)
from aislewise.plans.experiments.snow import (
    snow_day_deltas,
    zone_snow_balance_report,
    zone_snow_covariates,
    zone_snow_randomization,
)
from aislewise.plans.experiments.snow_effects import (
    snow_effect_summary,
    zone_snow_arm_distributions,
    zone_snow_lateness_response,
)

__all__ = [
    "delivery_lateness_approx",
    "experiment_balance_report",
    "experiment_tier_balance",
    "rain_forecast_revisions",
    "region_covariates",
    "region_rain_randomization",
    "snow_day_deltas",
    "snow_effect_summary",
    "zone_daily_service_rates",
    "zone_recent_order_mix",
    "zone_snow_arm_distributions",
    "zone_snow_balance_report",
    "zone_snow_covariates",
    "zone_snow_lateness_response",
    "zone_snow_randomization",
]
