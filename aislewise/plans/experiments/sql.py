"""DuckDB reference queries used by the tests to validate the experiment jobs."""

from aislewise.plans.shared_sql import (
    DAILY_TOTALS,
    READABLE_RECORDS,
    VALID_ZONES,
    json_number,
    json_text,
    local,
)

RAIN_FORECAST_REVISIONS = f"""
SELECT zone_id, observed_at, record_id, clock::DATE AS local_date, {json_number("precip_rate")} AS precip_rate,
       {json_number("probability")} AS probability, {json_text("summary")} AS summary
FROM {READABLE_RECORDS}
WHERE feed = 'weather_forecast' AND {json_text("period")} = 'hourly' AND {json_text("precip_type")} = 'rain'
  AND zone_name NOT ILIKE '%pickup only%' AND zone_name NOT ILIKE '%pickuponly%'
  AND zone_name NOT ILIKE '%cnc%' AND zone_name NOT ILIKE '%test%'
QUALIFY row_number() OVER (PARTITION BY zone_id, observed_at ORDER BY logged_at DESC, record_id DESC) = 3
"""

_ZONE_BASELINES = """(
    SELECT zone_id,
           coalesce(sum(fulfilled) FILTER (local_date BETWEEN DATE '2022-01-19' AND DATE '2022-01-25'), 0)::BIGINT
               AS size,
           avg(CASE supply_state WHEN 'oversupplied' THEN 1 WHEN 'balanced' THEN 0 ELSE -1 END)
               FILTER (supply_state IS NOT NULL AND local_date BETWEEN DATE '2022-01-10' AND DATE '2022-01-27')
               AS supply_score
    FROM zone_days WHERE deleted_ind = 'N' GROUP BY zone_id
)"""

REGION_COVARIATES = f"""
WITH supply AS (
    SELECT region_id, sum(size)::BIGINT AS size,
           sum(supply_score * size) / (sum(size) FILTER (supply_score IS NOT NULL)::DOUBLE + 0.001) AS supply_score
    FROM zones JOIN {_ZONE_BASELINES} USING (zone_id) GROUP BY region_id
), demand AS (
    SELECT region_id, coalesce(sum(demand), 0) AS demand, coalesce(sum(lost_demand), 0) AS lost
    FROM zones JOIN {DAILY_TOTALS} USING (zone_id)
    WHERE local_date BETWEEN DATE '2022-01-12' AND DATE '2022-01-25' GROUP BY region_id
), rain AS (
    SELECT region_id, sum(precip_rate) AS rain FROM zones JOIN ({RAIN_FORECAST_REVISIONS}) USING (zone_id)
    WHERE local_date BETWEEN DATE '2021-01-25' AND DATE '2021-02-25'
      AND precip_rate >= 0 AND probability > 0 AND summary ILIKE '%rain%'
    GROUP BY region_id
)
SELECT region_id, size, if(demand > 0, lost / demand, 1) AS lost_ratio, demand / 2 AS weekly_demand,
       supply_score, coalesce(rain, 0) AS rain
FROM supply JOIN demand USING (region_id) LEFT JOIN rain USING (region_id) WHERE supply_score IS NOT NULL
"""

ZONE_DAILY_SERVICE_RATES = f"""
SELECT zone_id, local_date, orders, late_orders, 100 * late_orders / orders AS late_pct,
       coalesce(d.demand, 0) AS demand, coalesce(d.lost_demand, 0) AS lost_demand,
       if(d.demand > 0, coalesce(d.lost_demand, 0) / d.demand, 1) AS lost_ratio
FROM (
    SELECT zone_id, {local("window_ends_at")}::DATE AS local_date, count(DISTINCT order_id) AS orders,
           count(DISTINCT order_id) FILTER (delivered_at > window_ends_at) AS late_orders
    FROM deliveries JOIN {VALID_ZONES} USING (zone_id)
    WHERE workflow_state = 'delivered' AND delivery_type IS DISTINCT FROM 'pickup' GROUP BY ALL
) JOIN {DAILY_TOTALS} d USING (zone_id, local_date)
"""

_WINTER_DAYS = f"""
WITH snow AS (
    SELECT zone_id, clock::DATE AS local_date, count(*) AS hours, sum({json_number("precip_rate")}) AS snow_amount
    FROM {READABLE_RECORDS}
    WHERE feed = 'weather' AND {json_text("precip_type")} = 'snow' AND {json_number("precip_rate")} >= 0.01 GROUP BY ALL
), days AS (
    SELECT *, isodow(local_date) AS weekday FROM ({ZONE_DAILY_SERVICE_RATES}) LEFT JOIN snow USING (zone_id, local_date)
    WHERE local_date BETWEEN DATE '2021-01-25' AND DATE '2021-03-21'
), usual AS (
    SELECT zone_id, weekday, avg(lost_ratio) AS usual_lost, avg(late_pct) AS usual_late
    FROM days WHERE hours IS NULL GROUP BY ALL
)
SELECT zone_id, local_date, demand, coalesce(hours, 0) AS snow_hours, snow_amount,
       if(hours > 0 AND usual_lost IS NOT NULL, least(greatest(lost_ratio - usual_lost, -0.1), 0.3), NULL)
           AS lost_delta,
       if(hours > 0 AND usual_late IS NOT NULL, least(greatest(late_pct - usual_late, -25), 45), NULL) AS late_delta,
       late_pct, usual_late
FROM days LEFT JOIN usual USING (zone_id, weekday)
"""

SNOW_DAY_DELTAS = f"SELECT * EXCLUDE (late_pct, usual_late) FROM ({_WINTER_DAYS})"

ZONE_SNOW_COVARIATES = f"""
WITH days AS MATERIALIZED (SELECT *, round(demand, 9) >= 20 AS busy FROM ({SNOW_DAY_DELTAS})), responses AS (
    SELECT zone_id, avg(snow_amount) AS mean_snow, avg(lost_delta) AS mean_lost_delta,
           count(*) FILTER (round(lost_delta, 9) > 0) AS positive_days,
           count(*) FILTER (round(lost_delta, 9) < 0) AS negative_days
    FROM days WHERE busy AND snow_hours > 0 GROUP BY zone_id
)
SELECT *, CASE WHEN positive_days > 0 THEN if(negative_days = 0, 1, 2) ELSE 3 END AS response_class
FROM {_ZONE_BASELINES}
JOIN (SELECT zone_id, count(*) FILTER (snow_hours > 0) AS snow_days FROM days GROUP BY zone_id HAVING bool_or(busy))
USING (zone_id) LEFT JOIN responses USING (zone_id) WHERE supply_score IS NOT NULL
"""

_BUSY_DAYS = f"""(
    FROM ({_WINTER_DAYS}) WHERE round(demand, 9) >= 20 AND zone_id IN (SELECT zone_id FROM ({ZONE_SNOW_COVARIATES}))
)"""

ZONE_SNOW_LATENESS_RESPONSE = f"""
SELECT zone_id, count(*) AS busy_days, round(avg(late_pct), 9) AS mean_late_pct,
       count(*) FILTER (snow_hours > 0) AS busy_snow_days, round(avg(late_delta), 9) AS mean_late_delta,
       round(avg(late_pct - usual_late) FILTER (snow_hours > 0), 9) AS mean_unclipped_delta,
       if(busy_snow_days > 0, count(*) FILTER (round(late_delta, 9) > 0), NULL) AS positive_days,
       if(busy_snow_days > 0, count(*) FILTER (round(late_delta, 9) < 0), NULL) AS negative_days
FROM {_BUSY_DAYS} GROUP BY zone_id
"""

SNOW_EFFECT_SUMMARY = f"""
WITH deltas AS (
    SELECT *, sign(round(delta, 9)) AS way, list(sign(round(delta, 9))) OVER (PARTITION BY zone_id, name) AS ways
    FROM (
        SELECT zone_id, unnest(['lost_delta', 'late_delta']) AS name, unnest([lost_delta, late_delta]) AS delta
        FROM {_BUSY_DAYS}
    ) WHERE delta IS NOT NULL
)
SELECT measure, scope, count(DISTINCT zone_id) AS zones, count(delta) AS days, round(avg(delta), 9) AS mean_delta,
       round(stddev_samp(delta), 9) AS sd_delta
FROM (
    SELECT measure, unnest(['all', 'positive_days', 'positive_zones']) AS scope
    FROM (SELECT unnest(['lost_delta', 'late_delta']) AS measure)
) LEFT JOIN deltas ON name = measure AND CASE scope
    WHEN 'positive_days' THEN way = 1 WHEN 'positive_zones' THEN 1 IN ways AND -1 NOT IN ways ELSE true END
GROUP BY measure, scope
"""

ZONE_RECENT_ORDER_MIX = f"""
SELECT zone_id, delivery_type, count(*) AS orders, count(*) FILTER (delivered_at > window_ends_at) AS late_orders,
       avg(date_sub('second', created_at, window_ends_at)) / 60 AS mean_lead_minutes
FROM (SELECT DISTINCT * EXCLUDE (trip, ride) FROM deliveries) JOIN {VALID_ZONES} USING (zone_id)
WHERE workflow_state <> 'canceled' AND {local("created_at")}::DATE BETWEEN DATE '2021-01-25' AND DATE '2021-03-21'
GROUP BY zone_id, delivery_type
"""
