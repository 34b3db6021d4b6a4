"""DuckDB reference queries that the tests use to validate the sales jobs."""

from aislewise.plans.calendars.sql import ACTIVE_HOLIDAY_FLAGS, ACTIVE_PROMOTION_FLAGS
from aislewise.plans.shared_sql import finite_or_null, pearson

_STORE_DAYS = f"""(
    SELECT store_id, entry.trade_date AS cal_date, {finite_or_null("entry.net_sales")} AS net_sales,
           {finite_or_null("entry.labor_hours")} AS labor_hours
    FROM (SELECT store_id, unnest(trading_days) AS entry, generate_subscripts(trading_days, 1) AS position FROM stores)
    WHERE cal_date IS NOT NULL QUALIFY position = max(position) OVER (PARTITION BY store_id, cal_date)
)"""

SALES_LOG_DIFF_FRAME = f"""
WITH flags AS (
    SELECT cal_date, list(feature) AS flags FROM (({ACTIVE_HOLIDAY_FLAGS}) UNION ({ACTIVE_PROMOTION_FLAGS})) GROUP BY cal_date
), days AS (
    SELECT store_id, cal_date, comparable_date, net_sales, coalesce(list_sort(flags), []) AS flags
    FROM {_STORE_DAYS} JOIN calendar_days USING (cal_date) LEFT JOIN flags USING (cal_date)
    WHERE net_sales > 0 AND coalesce(holiday, '') NOT IN ('Easter', 'Christmas Day')
)
SELECT d.store_id, d.cal_date, d.comparable_date, d.net_sales, c.net_sales AS comparable_sales,
       ln(d.net_sales) - ln(c.net_sales) AS log_diff,
       array_to_string(list_filter(d.flags, lambda f: NOT list_contains(c.flags, f)), ',') AS flags_gained,
       array_to_string(list_filter(c.flags, lambda f: NOT list_contains(d.flags, f)), ',') AS flags_dropped
FROM days d JOIN days c ON c.store_id = d.store_id AND c.cal_date = d.comparable_date
"""

STORE_FUNDING_RANKING = f"""
WITH slopes AS (
    SELECT store_id, count(*) AS days, regr_slope(net_sales, labor_hours) AS slope,
           pow({pearson("net_sales", "labor_hours")}, 2) AS r2
    FROM {_STORE_DAYS} WHERE net_sales > 0 AND labor_hours > 0
    GROUP BY store_id HAVING count(DISTINCT labor_hours) > 1
)
SELECT 'under_funded' AS list_name, row_number() OVER (ORDER BY slope DESC, store_id)::INT AS place, *
FROM slopes QUALIFY place <= 100
UNION ALL
SELECT 'over_funded', row_number() OVER (ORDER BY slope, store_id)::INT AS place, * FROM slopes QUALIFY place <= 50
"""
