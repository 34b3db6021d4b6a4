"""DuckDB reference queries that the tests use to verify the traffic jobs."""

from aislewise.plans.calendars.sql import ACTIVE_PROMOTION_FLAGS, THANKSGIVING
from aislewise.plans.shared_sql import finite_or_null

_READINGS = rf"""(
    SELECT store_id, sale_hour, greatest(in_count, 0) AS in_count, greatest(out_count, 0) AS out_count,
           provider_a, provider_b,
           CASE WHEN regexp_full_match(traffic_date, '\d\d?/\d\d?/\d\d\d\d|\d\d\d\d-\d\d-\d\d')
                THEN try_strptime(traffic_date, ['%m/%d/%Y', '%Y-%m-%d'])::DATE END AS cal_date
    FROM (
        SELECT DISTINCT * REPLACE ({finite_or_null("provider_a")} AS provider_a, {finite_or_null("provider_b")} AS provider_b)
        FROM store_traffic
    )
    WHERE sale_hour BETWEEN 0 AND 23 AND year(cal_date) > 0
)"""

TRAFFIC_INGEST_DAILY = f"""
SELECT store_id, cal_date, sum(in_count)::BIGINT AS in_count, sum(out_count)::BIGINT AS out_count,
       count(DISTINCT sale_hour)::INT AS hours_reported
FROM {_READINGS} GROUP BY ALL
"""

STORE_OPENING_HOURS = r"""
WITH entries AS (
    SELECT store_id, unnest(trading_days) AS entry, generate_subscripts(trading_days, 1) AS position FROM stores
), latest AS (
    SELECT store_id, entry.trade_date AS cal_date,
           try_cast(regexp_extract(entry.hours_text, '(\d+)a -', 1) AS INT) AS opens,
           try_cast(regexp_extract(entry.hours_text, '- (\d+)p', 1) AS INT) AS closes
    FROM entries WHERE cal_date IS NOT NULL
    QUALIFY position = max(position) OVER (PARTITION BY store_id, cal_date)
)
SELECT store_id, cal_date, CASE WHEN opens < 100 THEN opens END AS open_hour,
       CASE WHEN closes < 100 THEN closes + 12 END AS close_hour
FROM latest
"""

TRAFFIC_CLEAN_HOURLY = f"""
WITH opening AS ({STORE_OPENING_HOURS}), hours AS (
    SELECT store_id, cal_date, sale_hour, sum(in_count)::BIGINT AS in_count, sum(out_count)::BIGINT AS out_count
    FROM {_READINGS} WHERE cal_date >= DATE '2017-01-29' GROUP BY ALL
)
SELECT hours.*, if(sale_hour >= open_hour AND sale_hour < close_hour, in_count, 0) AS in_clean,
       if(sale_hour >= open_hour AND sale_hour < close_hour, out_count, 0) AS out_clean, comparable_date
FROM hours LEFT JOIN opening USING (store_id, cal_date) LEFT JOIN calendar_days USING (cal_date)
WHERE store_id IN (SELECT store_id FROM hours GROUP BY store_id HAVING count(*) > 7200)
  AND store_id IN (SELECT store_id FROM opening)
"""

TRAFFIC_PREDICTION_INPUT = f"""
WITH clean AS MATERIALIZED ({TRAFFIC_CLEAN_HOURLY}), future AS (
    SELECT store_id, clock::DATE AS cal_date, hour(clock)::INT AS sale_hour
    FROM (
        SELECT store_id, unnest(range(TIMESTAMP '2018-08-12', TIMESTAMP '2018-11-01', INTERVAL 1 HOUR)) AS clock
        FROM (SELECT DISTINCT store_id FROM clean)
    )
)
SELECT store_id, cal_date, sale_hour, coalesce(in_clean, 0) AS in_clean, coalesce(out_clean, 0) AS out_clean,
       in_count IS NULL AS is_future
FROM clean FULL JOIN future USING (store_id, cal_date, sale_hour)
"""

_HOURLY_SHARE_CURVE = """
    if(h.sale_hour BETWEEN 8 AND 22, [0.0038, 0.0253, 0.0544, 0.0813, 0.0984, 0.1078, 0.1095, 0.1017, 0.0958,
       0.0881, 0.0789, 0.0723, 0.0558, 0.0213, 0.0052][h.sale_hour - 7], 0)::DOUBLE
"""

TRAFFIC_COMPARABLE_SHARES = f"""
WITH extended AS MATERIALIZED ({TRAFFIC_PREDICTION_INPUT}), totals AS (
    SELECT store_id, cal_date, sum(in_clean) AS in_total, sum(out_clean) AS out_total FROM extended GROUP BY ALL
)
SELECT h.store_id, h.cal_date, h.sale_hour,
       if(in_total > 0, p.in_clean / in_total, {_HOURLY_SHARE_CURVE}) AS in_share, coalesce(in_total, 0) = 0 AS in_fallback,
       if(out_total > 0, p.out_clean / out_total, {_HOURLY_SHARE_CURVE}) AS out_share, coalesce(out_total, 0) = 0 AS out_fallback
FROM extended h LEFT JOIN calendar_days c USING (cal_date)
LEFT JOIN (SELECT * FROM extended JOIN totals USING (store_id, cal_date)) p
  ON p.store_id = h.store_id AND p.cal_date = c.comparable_date AND p.sale_hour = h.sale_hour
"""

TRAFFIC_PROVIDER_COMPARISON = f"""
WITH clean AS MATERIALIZED ({TRAFFIC_CLEAN_HOURLY}), forecasts AS (
    SELECT store_id, cal_date, sale_hour, unnest(['provider_a', 'provider_b']) AS provider,
           unnest([sum(provider_a), sum(provider_b)]) AS forecast
    FROM {_READINGS} GROUP BY store_id, cal_date, sale_hour
    UNION ALL
    SELECT store_id, c.cal_date, sale_hour, 'comparable', in_clean
    FROM clean JOIN calendar_days c ON c.comparable_date = clean.cal_date
), scored AS (
    SELECT store_id, provider, cal_date, in_clean AS actual, forecast
    FROM clean JOIN forecasts USING (store_id, cal_date, sale_hour)
    WHERE forecast IS NOT NULL AND cal_date BETWEEN DATE '2018-07-01' AND DATE '2018-07-28'
), days AS (
    SELECT store_id, provider, sum(abs(forecast - actual)) / sum(actual) AS error
    FROM scored WHERE actual <> 0 GROUP BY store_id, provider, cal_date
)
SELECT store_id, provider, count(*) AS hours, any_value(wmape) AS wmape,
       avg(2 * abs(actual - forecast) / nullif(actual + forecast, 0)) FILTER (actual <> 0) AS smape
FROM scored
LEFT JOIN (SELECT store_id, provider, avg(error) AS wmape FROM days GROUP BY ALL) USING (store_id, provider)
GROUP BY store_id, provider
"""

TRAFFIC_STORE_FILES_GATHER = f"""
SELECT * EXCLUDE (hours_reported) FROM ({TRAFFIC_INGEST_DAILY})
WHERE cal_date BETWEEN DATE '2018-06-03' AND DATE '2018-10-13'
"""

STORE_INFORMATIVE_FLAGS = f"""
WITH store_days AS (
    SELECT store_id, cal_date, count(*) OVER (PARTITION BY store_id) AS days
    FROM ({TRAFFIC_INGEST_DAILY}) JOIN calendar_days USING (cal_date) WHERE in_count > 0
)
SELECT store_id, feature, days, count(*) AS flagged_days
FROM store_days JOIN ({ACTIVE_PROMOTION_FLAGS}) USING (cal_date) GROUP BY ALL HAVING count(*) < days
"""

TRAFFIC_YEAR_ALIGNMENT = f"""
WITH days AS (
    SELECT store_id, cal_date, in_count, (cal_date - {THANKSGIVING} - 1)::INT AS to_black_friday,
           DATE '2017-11-24' + to_black_friday AS aligned_date
    FROM ({TRAFFIC_INGEST_DAILY})
)
SELECT d.*, base.in_count AS base_in_count
FROM days d LEFT JOIN days base ON base.store_id = d.store_id AND base.cal_date = d.aligned_date
"""
