"""Duration models for the two legs of a delivery: in-store shopping and the ride to the customer."""

from aislewise.plans.trips.rides import (
    ride_cell_coverage,
    ride_duration_model,
    ride_features,
    ride_nearest_neighbors,
)

__all__ = [
    "ride_cell_coverage",
    "ride_duration_model",
    "ride_features",
    "ride_nearest_neighbors",
]
