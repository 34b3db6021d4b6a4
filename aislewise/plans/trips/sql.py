"""DuckDB reference queries that the tests use to verify the ride and shopping trip feature jobs."""

from aislewise.plans.shared_sql import finite_or_null, flag

_COORDINATE_COLUMNS = ("start_lng", "start_lat", "end_lng", "end_lat")

_RIDES = f"""(
    SELECT DISTINCT * REPLACE ({finite_or_null("duration")} AS duration),
           {", ".join(f"round_even({axis} * 100, 0)::INT AS {axis}_cell" for axis in _COORDINATE_COLUMNS)},
           timezone('America/New_York', to_timestamp(start_epoch)) AS clock
    FROM (SELECT order_id, unnest(ride) FROM deliveries)
    WHERE start_epoch IS NOT NULL AND abs(start_lng) <= 180 AND abs(end_lng) <= 180
      AND abs(start_lat) <= 90 AND abs(end_lat) <= 90
)"""

RIDE_FEATURES = f"""
SELECT order_id, duration, abs(end_lng - start_lng) AS lng_delta, abs(end_lat - start_lat) AS lat_delta,
       start_lng_cell, start_lat_cell, end_lng_cell, end_lat_cell, {flag("isodow(clock) >= 6")} AS is_weekend,
       {flag("hour(clock) BETWEEN 5 AND 8 OR hour(clock) BETWEEN 15 AND 18")} AS is_rush_hour,
       {flag("holiday IS NOT NULL OR observed_holiday IS NOT NULL")} AS is_holiday
FROM {_RIDES} LEFT JOIN calendar_days ON cal_date = clock::DATE
"""

RIDE_CELL_COVERAGE = f"""
SELECT axis, cell, count(duration) AS labelled_rides, count(*) - count(duration) AS scoring_rides,
       if(labelled_rides > 0, if(scoring_rides > 0, 'both', 'labelled_only'), 'scoring_only') AS coverage
FROM (
    SELECT duration, unnest({list(_COORDINATE_COLUMNS)}) AS axis,
           unnest([start_lng_cell, start_lat_cell, end_lng_cell, end_lat_cell]) AS cell
    FROM {_RIDES}
)
GROUP BY axis, cell
"""

SHOPPING_TRIP_FEATURES = """
WITH lines AS (
    SELECT *, unnest(list_append(basket, NULL)) AS line
    FROM (SELECT order_id, unnest(trip) FROM (SELECT DISTINCT ON (order_id) order_id, trip FROM deliveries))
    WHERE started_at IS NOT NULL
)
SELECT order_id, retailer_id, fulfillment, count(DISTINCT line.item_id) AS item_types,
       count(DISTINCT line.department) AS department_types,
       coalesce(sum(if(line.quantity < 0, 1, line.quantity)) FILTER (isfinite(line.quantity)), 0) AS quantity,
       (isodow(started_at) - 1)::INT AS weekday, hour(started_at)::INT AS start_hour,
       if(ended_at < started_at, NULL, date_sub('second', started_at, ended_at)) AS duration
FROM lines GROUP BY order_id, retailer_id, fulfillment, started_at, ended_at
"""

SHOPPING_TRIP_CATEGORY_CODES = f"""
WITH levels AS (
    SELECT order_id, duration IS NOT NULL AS is_training, unnest([1, 2, 3, 4]) AS position,
           unnest(['weekday', 'start_hour', 'fulfillment', 'retailer_id']) AS feature,
           unnest([weekday, start_hour, NULL, retailer_id]) AS number,
           unnest([weekday::TEXT, start_hour::TEXT, fulfillment, retailer_id::TEXT]) AS level
    FROM ({SHOPPING_TRIP_FEATURES})
), dictionary AS (
    SELECT feature, level, row_number() OVER (ORDER BY position, number, level) - 1 AS code
    FROM (SELECT DISTINCT position, feature, number, level FROM levels WHERE is_training AND level IS NOT NULL)
)
SELECT order_id, feature, is_training, level, code, (SELECT count(*) FROM dictionary) AS width
FROM levels LEFT JOIN dictionary USING (feature, level)
"""
