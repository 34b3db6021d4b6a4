"""Shopper workforce analytics: recruiting funnel, segments, scores and incidents."""

from aislewise.plans.shoppers.incidents import incident_count_model
from aislewise.plans.shoppers.scores import (
    shopper_composite_scores,
    shopper_contribution_scores,
    shopper_segments,
    shopper_tenure_report,
    shopper_volume_by_tenure,
)
from aislewise.plans.shoppers.signups import (
    signup_cohort_conversion,
    signup_conversion_model,
    signup_daily_conversion,
    signup_funnel,
)

__all__ = [
    "incident_count_model",
    "shopper_composite_scores",
    "shopper_contribution_scores",
    "shopper_segments",
    "shopper_tenure_report",
    "shopper_volume_by_tenure",
    "signup_cohort_conversion",
    "signup_conversion_model",
    "signup_daily_conversion",
    "signup_funnel",
]
