"""DuckDB reference queries that the tests use to verify the supply jobs."""

from aislewise.plans.demand.sql import HOURLY_DEMAND_FORECAST
from aislewise.plans.shared_sql import (
    DAILY_TOTALS,
    READABLE_RECORDS,
    VALID_ZONES,
    flag,
    json_number,
    json_text,
    local,
)

_COUNTED_ORDERS = f"""(
    SELECT DISTINCT order_id, zone_id, delivery_type, {local("created_at")} AS created,
           {local("window_ends_at")} AS due, {local("delivered_at")} AS delivered
    FROM deliveries JOIN {VALID_ZONES} USING (zone_id) WHERE workflow_state <> 'canceled'
)"""

HOURLY_ORDER_COUNTS = f"""
WITH orders AS {_COUNTED_ORDERS}, events AS (
    SELECT zone_id, 'created' AS event, created AS clock, NULL AS delivery_type FROM orders
    UNION ALL SELECT zone_id, 'delivered', delivered, NULL FROM orders
    UNION ALL SELECT zone_id, 'due', if(due = date_trunc('hour', due), due - INTERVAL 1 HOUR, due), delivery_type
    FROM orders
)
SELECT zone_id, clock::DATE AS local_date, hour(clock)::INT AS local_hour,
       count(*) FILTER (event = 'created') AS created, count(*) FILTER (event = 'due') AS due,
       count(*) FILTER (delivery_type IN ('scheduled', 'limited_availability')) AS scheduled,
       count(*) FILTER (event = 'delivered') AS delivered
FROM events WHERE clock IS NOT NULL GROUP BY ALL
"""

HOURLY_SUPPLY_GAUGES = f"""
WITH records AS (SELECT *, clock::DATE AS local_date, hour(clock)::INT AS local_hour FROM {READABLE_RECORDS}),
capacity AS (
    SELECT zone_id, local_date, local_hour, avg({flag(json_text("capacity_on") + " = 'true'")}) AS availability
    FROM records WHERE feed = 'capacity' GROUP BY ALL
), batching AS (
    SELECT zone_id, local_date, local_hour, avg({json_number("eligible")}) AS eligible,
           avg(coalesce({json_number("work_summary.working")}, 0)) AS working,
           avg(coalesce({json_number("with_batches")}, 0)) AS with_batches
    FROM records
    WHERE feed = 'batching' AND {json_text("run_type")} = 'matching' AND {json_text("simulation_id")} IS NULL
      AND {json_number("eligible")} IS NOT NULL
    GROUP BY ALL
)
SELECT zone_id, local_date, local_hour, availability, eligible,
       working / nullif(eligible, 0) AS working_ratio, with_batches / nullif(eligible, 0) AS coverage_ratio
FROM capacity FULL JOIN batching USING (zone_id, local_date, local_hour)
"""

GAP_HOURLY_TABLE = f"""
WITH lost AS (
    SELECT zone_id, clock::DATE AS local_date, hour(clock)::INT AS local_hour, sum({json_number("lost")}) AS lost
    FROM {READABLE_RECORDS} WHERE feed = 'lost' GROUP BY ALL
)
SELECT zone_id, local_date, local_hour, created, due, scheduled, delivered,
       coalesce(availability, 0) AS availability, coalesce(eligible, 0) AS eligible,
       coalesce(working_ratio, 0) AS working_ratio, coalesce(coverage_ratio, 0) AS coverage_ratio,
       coalesce(lost / nullif(demand, 0), 0) AS lost_share, due * (1 + lost_share) - delivered AS gap
FROM ({HOURLY_ORDER_COUNTS})
LEFT JOIN ({HOURLY_SUPPLY_GAUGES}) USING (zone_id, local_date, local_hour)
LEFT JOIN lost USING (zone_id, local_date, local_hour)
LEFT JOIN {DAILY_TOTALS} USING (zone_id, local_date)
WHERE due > 0
"""

_LAGGED_COLUMNS = (
    "due",
    "created",
    "delivered",
    "availability",
    "eligible",
    "working_ratio",
    "coverage_ratio",
)

GAP_LAG_FEATURES = f"""
WITH hours AS MATERIALIZED (SELECT *, local_date + to_hours(local_hour) AS clock FROM ({GAP_HOURLY_TABLE}))
SELECT h.zone_id, h.local_date, h.local_hour,
       {", ".join(f"back{lag}.{name} AS {name}_lag{lag}" for lag in (1, 2) for name in _LAGGED_COLUMNS)},
       ahead.scheduled AS scheduled_ahead,
       {", ".join(f"(h.local_hour = {hour})::INT AS hour_{hour}" for hour in range(6, 24))},
       {", ".join(f"(isodow(h.local_date) = {day + 1})::INT AS weekday_{day}" for day in range(7))},
       ahead.gap AS label, yesterday.gap AS naive
FROM hours h
LEFT JOIN hours back1 ON back1.zone_id = h.zone_id AND back1.clock = h.clock - INTERVAL 1 HOUR
LEFT JOIN hours back2 ON back2.zone_id = h.zone_id AND back2.clock = h.clock - INTERVAL 2 HOUR
LEFT JOIN hours ahead ON ahead.zone_id = h.zone_id AND ahead.clock = h.clock + INTERVAL 3 HOUR
LEFT JOIN hours yesterday ON yesterday.zone_id = h.zone_id AND yesterday.clock = h.clock - INTERVAL 21 HOUR
"""

AVAILABILITY_WEEKLY_AUTOCORRELATION = f"""
WITH hours AS MATERIALIZED (SELECT * FROM ({HOURLY_SUPPLY_GAUGES}) WHERE availability IS NOT NULL)
SELECT h.zone_id, count(*) AS hours, count(w.availability) AS pairs,
       CASE WHEN count(DISTINCT w.availability) > 1
             AND count(DISTINCT h.availability) FILTER (w.availability IS NOT NULL) > 1
            THEN corr(h.availability, w.availability) END AS correlation
FROM hours h
LEFT JOIN hours w ON w.zone_id = h.zone_id AND w.local_hour = h.local_hour AND w.local_date = h.local_date - 7
GROUP BY h.zone_id
"""

HOURLY_RECORD_UPSERT = """
SELECT zone_id, observed_at::DATE AS utc_date, hour(observed_at)::INT AS utc_hour, feed, record_id,
       logged_at, payload
FROM zone_feeds WHERE zone_id IS NOT NULL AND observed_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY zone_id, utc_date, utc_hour, feed ORDER BY logged_at DESC, record_id DESC) = 1
"""

WAIT_TIME_TARGETS = f"""
WITH waits AS (
    SELECT zone_id, clock::DATE AS local_date, {json_number("median_wait")} AS wait
    FROM {READABLE_RECORDS} WHERE feed = 'wait' AND wait IS NOT NULL
), by_day AS (
    SELECT zone_id, median(wait) AS daily_median,
           median(CASE WHEN demand > 0 THEN coalesce(lost_demand, 0) / demand END) AS lost_median
    FROM (SELECT zone_id, local_date, median(wait) AS wait FROM waits GROUP BY ALL)
    LEFT JOIN {DAILY_TOTALS} USING (zone_id, local_date) GROUP BY zone_id
)
SELECT * FROM (SELECT zone_id, median(wait) AS hourly_median FROM waits GROUP BY zone_id)
JOIN by_day USING (zone_id) WHERE lost_median IS NOT NULL
"""

RESENT_ROW_REPORT = """
SELECT source, count(*) AS "rows", count(*) - count(DISTINCT id) AS surplus, max(copies) AS most_copies
FROM (
    SELECT *, count(*) OVER (PARTITION BY source, id) AS copies
    FROM (
        SELECT 'orders' AS source, order_id AS id FROM deliveries
        UNION ALL SELECT 'feed ' || feed, record_id FROM zone_feeds
    )
)
GROUP BY source
"""

SHARED_FORECAST_PUBLISH = f"""
SELECT zone_id, local_date + (local_hour + 3) // 24 AS local_date, (local_hour + 3) % 24 AS local_hour,
       'gap' AS forecast_type, naive AS forecast
FROM ({GAP_LAG_FEATURES}) WHERE naive IS NOT NULL
UNION ALL
SELECT zone_id, local_date, local_hour, 'demand', forecast FROM ({HOURLY_DEMAND_FORECAST})
"""
