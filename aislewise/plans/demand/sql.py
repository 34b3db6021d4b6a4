"""DuckDB reference queries used by the tests to validate the demand jobs."""

from aislewise.plans.shared_sql import DAILY_TOTALS, finite_or_null

_LAGS = (7, 14, 21, 28, 35, 42)

_LAG_JOINS = "\n".join(
    f"LEFT JOIN days back{lag} ON back{lag}.zone_id = d.zone_id AND back{lag}.local_date = d.local_date - {lag}"
    for lag in _LAGS
)

DAILY_DEMAND_FEATURES = f"""
WITH days AS (SELECT * FROM {DAILY_TOTALS} WHERE demand IS NOT NULL)
SELECT d.zone_id, d.local_date, d.demand, {", ".join(f"back{lag}.demand AS lag_{lag}" for lag in _LAGS)},
       {", ".join(f"avg(back{lag}.demand) OVER same_week AS week_mean_{lag}" for lag in _LAGS)},
       (isodow(d.local_date) - 1)::INT AS weekday, month(d.local_date)::INT AS month,
       (holiday IS NOT NULL)::INT AS is_holiday
FROM days d LEFT JOIN calendar_days ON cal_date = d.local_date
{_LAG_JOINS}
WINDOW same_week AS (PARTITION BY d.zone_id, date_trunc('week', d.local_date))
"""

_HOURS_WITH_DAILY_TOTALS = f"""(
    SELECT *, sum(demand) OVER (PARTITION BY zone_id, local_date) AS total,
           [3, 3, 4, 4, 4, 1, 1, 1, 2, 2, 3, 3][month(local_date)] AS season, (isodow(local_date) - 1)::INT AS weekday
    FROM (
        SELECT zone_id, local_date, entry.local_hour AS local_hour,
               sum(entry.fulfilled + {finite_or_null("entry.lost")}) AS demand
        FROM (SELECT zone_id, local_date, unnest(hourly) AS entry FROM zone_days WHERE deleted_ind = 'N')
        GROUP BY ALL
    )
    WHERE local_hour IS NOT NULL AND demand IS NOT NULL QUALIFY total > 0
)"""

INTRADAY_DEMAND_PROFILE = f"""
SELECT zone_id, season, weekday, local_hour, count(*) AS days, avg(demand / total) AS mean_share
FROM {_HOURS_WITH_DAILY_TOTALS} GROUP BY ALL
"""

HOURLY_DEMAND_FORECAST = f"""
SELECT zone_id, local_date, local_hour, demand, daily_forecast, daily_forecast * mean_share AS forecast,
       if(demand = 0, 0, abs(forecast - demand) / total) AS weighted_error
FROM {_HOURS_WITH_DAILY_TOTALS}
JOIN ({INTRADAY_DEMAND_PROFILE}) USING (zone_id, season, weekday, local_hour)
JOIN (SELECT zone_id, local_date, forecast AS daily_forecast FROM {DAILY_TOTALS}) USING (zone_id, local_date)
WHERE daily_forecast IS NOT NULL
"""

WORST_FORECAST_DAYS = f"""
WITH errors AS (
    SELECT zone_id, local_date, sum(weighted_error) AS hourly_error,
           abs(min(daily_forecast) - sum(demand)) / sum(demand) AS daily_error
    FROM ({HOURLY_DEMAND_FORECAST}) GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY zone_id ORDER BY round(hourly_error, 9) DESC, local_date) AS by_hour,
           row_number() OVER (PARTITION BY zone_id ORDER BY round(daily_error, 9) DESC, local_date) AS by_day
    FROM errors
)
SELECT zone_id, local_date, hourly_error, daily_error, if(by_hour <= 20, by_hour, NULL)::INT AS hourly_rank,
       if(by_day <= 20, by_day, NULL)::INT AS daily_rank,
       if(daily_error < 0.01, NULL, hourly_error / daily_error) AS error_ratio
FROM ranked WHERE least(by_hour, by_day) <= 20
"""

_DAILY_ERRORS = f"""(
    SELECT *, forecast - demand AS error, abs(forecast - demand) / demand AS ape
    FROM {DAILY_TOTALS} WHERE demand > 0 AND forecast IS NOT NULL
)"""

FORECAST_ERROR_BY_MONTH = f"""
SELECT *, avg(mape) OVER (PARTITION BY zone_id) AS zone_mape
FROM (
    SELECT zone_id, strftime(local_date, '%Y%m')::INT AS month_id, count(*) AS days, avg(ape) AS mape,
           median(ape) AS median_ape, stddev_samp(ape) AS sd_ape, avg(error * error) AS mse, avg(abs(error)) AS mae,
           CASE WHEN min(demand) < max(demand) THEN 1 - sum(error * error) / regr_sxx(demand, demand) END AS r2,
           avg(demand) AS mean_demand, avg(forecast) AS mean_forecast
    FROM {_DAILY_ERRORS} GROUP BY 1, 2
)
"""

FORECAST_ERROR_HISTOGRAM = f"""
SELECT zone_id, bin::INT AS bin,
       count(*) FILTER (ape >= (bin - 1) / 20 AND (ape < bin / 20 OR bin = 20 AND ape = 1)) AS days,
       days / count(*) AS share
FROM (SELECT zone_id, round(ape, 9) AS ape, unnest(range(1, 21)) AS bin FROM {_DAILY_ERRORS})
GROUP BY 1, 2
"""
