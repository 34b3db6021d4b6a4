"""Lodging jobs: listing features and models that predict booking requests for listing nights."""

from aislewise.plans.lodging.bookings import (
    booking_feature_importance,
    booking_rate_by_segment,
    booking_request_models,
    booking_score_metrics,
    booking_threshold_sweep,
)
from aislewise.plans.lodging.listings import (
    listing_column_profile,
    listing_correlations,
    listing_features,
)

__all__ = [
    "booking_feature_importance",
    "booking_rate_by_segment",
    "booking_request_models",
    "booking_score_metrics",
    "booking_threshold_sweep",
    "listing_column_profile",
    "listing_correlations",
    "listing_features",
]
