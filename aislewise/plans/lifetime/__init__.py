"""Customer lifetime value estimated from repeat-purchase and spend models."""

from aislewise.plans.lifetime.summary import customer_purchase_summary
from aislewise.plans.lifetime.value import (
    customer_lifetime_value,
    purchase_model_bgnbd,
    purchase_model_pareto_nbd,
    spend_model_gamma_gamma,
)

__all__ = [
    "customer_lifetime_value",
    "customer_purchase_summary",
    "purchase_model_bgnbd",
    "purchase_model_pareto_nbd",
    "spend_model_gamma_gamma",
]
