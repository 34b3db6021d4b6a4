"""Retention jobs: measure whether demand lost to poor delivery slot availability increases customer churn."""

from aislewise.plans.retention.cohorts import retention_cohort_labels
from aislewise.plans.retention.features import (
    retention_account_features,
    retention_activity_features,
    retention_exposure_features,
    retention_exposure_flag,
    retention_split_and_scale,
)
from aislewise.plans.retention.impact import (
    lost_demand_churn_impact,
    lost_demand_visit_impact,
    visit_change_regression,
    visit_model_exposure_ablation,
)
from aislewise.plans.retention.reports import (
    churn_by_exposure,
    churn_rate_by_segment,
    conversion_by_exposure,
    exposure_by_activity,
    zone_retention_comparison,
)

__all__ = [
    "churn_by_exposure",
    "churn_rate_by_segment",
    "conversion_by_exposure",
    "exposure_by_activity",
    "lost_demand_churn_impact",
    "lost_demand_visit_impact",
    "retention_account_features",
    "retention_activity_features",
    "retention_cohort_labels",
    "retention_exposure_features",
    "retention_exposure_flag",
    "retention_split_and_scale",
    "visit_change_regression",
    "visit_model_exposure_ablation",
    "zone_retention_comparison",
]
