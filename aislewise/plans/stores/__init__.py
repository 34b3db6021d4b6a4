"""Store staffing jobs: wage pressure, store segmentation and turnover."""

from aislewise.plans.stores.pressure import store_wage_pressure
from aislewise.plans.stores.segments import (
    store_density_clusters,
    store_kmeans_sweep,
    store_pressure_segments,
    store_segment_profile,
    store_trend_density_clusters,
)
from aislewise.plans.stores.turnover import (
    store_turnover_rates,
    turnover_reconciliation,
)

__all__ = [
    "store_density_clusters",
    "store_kmeans_sweep",
    "store_pressure_segments",
    "store_segment_profile",
    "store_trend_density_clusters",
    "store_turnover_rates",
    "store_wage_pressure",
    "turnover_reconciliation",
]
