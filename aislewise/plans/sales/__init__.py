"""Store sales: daily forecasts and the relationship between sales and labor hours."""

from aislewise.plans.sales.funding import store_funding_ranking

__all__ = [
    "store_funding_ranking",
]
