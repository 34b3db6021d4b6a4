"""Store traffic jobs that turn raw door counter data into hourly forecasts for labor planning."""

from aislewise.plans.traffic.files import traffic_store_files_gather
from aislewise.plans.traffic.importance import traffic_feature_importance
from aislewise.plans.traffic.inspection import (
    store_informative_flags,
    store_source_coverage,
    traffic_store_sample,
    traffic_year_alignment,
)
from aislewise.plans.traffic.providers import (
    traffic_hourly_backtest,
    traffic_provider_comparison,
)

__all__ = [
    "store_informative_flags",
    "store_source_coverage",
    "traffic_feature_importance",
    "traffic_hourly_backtest",
    "traffic_provider_comparison",
    "traffic_store_files_gather",
    "traffic_store_sample",
    "traffic_year_alignment",
]
