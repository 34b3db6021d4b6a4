"""Pickup jobs: session features and estimates of conversions lost to long waits or limited pickup slots."""

from aislewise.plans.pickup.features import (
    checkout_offer_features,
    session_behavior_features,
    session_tier_shares,
    session_volume_features,
)
from aislewise.plans.pickup.lost_demand import (
    pickup_checkout_lost_demand,
    pickup_model_comparison,
    pickup_precheckout_lost_demand,
)
from aislewise.plans.pickup.sessions import (
    session_neighbor_totals,
    session_neighbor_windows,
)

__all__ = [
    "checkout_offer_features",
    "pickup_checkout_lost_demand",
    "pickup_model_comparison",
    "pickup_precheckout_lost_demand",
    "session_behavior_features",
    "session_neighbor_totals",
    "session_neighbor_windows",
    "session_tier_shares",
    "session_volume_features",
]
