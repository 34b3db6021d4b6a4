"""Holiday, promotion and seasonal features, and the month-by-month forecasts built on them."""

__all__ = []
