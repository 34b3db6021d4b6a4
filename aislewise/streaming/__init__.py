"""Structured Streaming jobs that keep the hourly supply tables and gap forecasts up to date."""

__all__ = []
