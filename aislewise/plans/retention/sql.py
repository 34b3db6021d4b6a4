"""DuckDB reference queries that the tests use to validate the retention jobs."""

from aislewise.plans.shared_sql import bucket_index, finite_or_null, flag, pearson

RETENTION_COHORT_LABELS = """
WITH firsts AS (
    SELECT user_id, min(visit_date) AS first_date FROM visits
    WHERE user_id IS NOT NULL AND visit_date BETWEEN DATE '2018-09-03' AND DATE '2018-09-30' GROUP BY user_id
), cancellations AS (SELECT user_id, unnest(cancellations)::DATE AS canceled_on FROM accounts)
SELECT f.user_id, first_date,
       EXISTS (FROM cancellations c WHERE c.user_id = f.user_id AND canceled_on - first_date BETWEEN 0 AND 56)
           AS canceled,
       count(DISTINCT visit_date) AS label_visits, count(DISTINCT visit_date) FILTER (converted) AS label_orders,
       count(visit_date) = 0 AS churn_28, count(*) FILTER (visit_date - first_date <= 34) = 0 AS churn_7
FROM firsts f LEFT JOIN visits v ON v.user_id = f.user_id AND visit_date - first_date BETWEEN 28 AND 55
GROUP BY f.user_id, first_date
"""

_FEATURE_ROWS = f"""(
    SELECT visits.* REPLACE ({finite_or_null("lost_estimate")} AS lost_estimate), visit_date - first_date AS day_number
    FROM visits JOIN ({RETENTION_COHORT_LABELS}) USING (user_id)
    WHERE NOT canceled AND day_number BETWEEN 0 AND 27 AND stage = 'checkout' AND user_type IS DISTINCT FROM 'new'
)"""

_MEMBERSHIP_TYPES = (
    "['non_express', 'free_express', 'discount_express', 'paid_express']"
)

RETENTION_ACTIVITY_FEATURES = f"""
WITH feature_rows AS MATERIALIZED {_FEATURE_ROWS}, days AS (
    SELECT user_id, day_number, count(DISTINCT retailer_id) AS retailers,
           {_MEMBERSHIP_TYPES}[max(list_position({_MEMBERSHIP_TYPES}, user_type))] AS user_type,
           coalesce(lead(day_number) OVER (PARTITION BY user_id ORDER BY day_number), 28) - day_number AS gap
    FROM feature_rows GROUP BY user_id, day_number
)
SELECT *, coalesce(type_first = type_last, false) AS stable
FROM (
    SELECT user_id, count(DISTINCT visit_date) AS visit_days,
           count(DISTINCT visit_date) FILTER (converted) AS order_days,
           count(DISTINCT retailer_id) AS retailers
    FROM feature_rows GROUP BY user_id
) JOIN (
    SELECT user_id, avg(retailers) AS daily_retailers, median(gap) AS visit_interval,
           list(user_type ORDER BY day_number)[1] AS type_first, list(user_type ORDER BY day_number)[-1] AS type_last
    FROM days GROUP BY user_id
) USING (user_id)
"""

RETENTION_EXPOSURE_FEATURES = f"""
SELECT user_id, sum(lost) AS lost_sum, max(lost) AS lost_max, avg(lost) AS lost_mean, median(lost) AS lost_median,
       sum(lost) / count(DISTINCT visit_date) AS lost_per_visit, sum(missed) AS unconverted_sum,
       max(missed) AS unconverted_max, avg(missed) AS unconverted_mean, median(missed) AS unconverted_median,
       sum(missed) / count(DISTINCT visit_date) AS unconverted_per_visit,
       sum(lost) * count(DISTINCT visit_date) AS lost_times_visits,
       ln(CASE WHEN sum(lost) > -1 THEN 1 + sum(lost) END) AS lost_log, sum(lost * (day_number + 1) / 28) AS lost_recent
FROM (SELECT *, lost_estimate AS lost, if(converted = false, lost_estimate, NULL) AS missed FROM {_FEATURE_ROWS})
GROUP BY user_id
"""

RETENTION_ACCOUNT_FEATURES = rf"""
SELECT user_id, {flag("phone IS NOT NULL")} AS has_phone, {flag("receive_emails")} AS gets_emails,
       {flag("gender IN ('male', 'male (hidden)')")} AS is_male,
       {flag("gender IN ('female', 'female (hidden)')")} AS is_female,
       (first_date + 28 - created_at::DATE)::INT AS life_days,
       nullif(regexp_extract(email, '@([^@\s\v]*)[^@]*$', 1), '') AS email_domain
FROM ({RETENTION_COHORT_LABELS}) JOIN accounts USING (user_id)
"""

CHURN_RATE_BY_SEGMENT = f"""
SELECT segment, count(*) AS users, avg(churn_7::INT) AS churn_rate_7, avg(churn_28::INT) AS churn_rate_28,
       avg(stable::INT) AS stable_share
FROM (SELECT *, unnest([coalesce(type_first, 'unknown'), 'all']) AS segment FROM ({RETENTION_ACTIVITY_FEATURES}))
JOIN ({RETENTION_COHORT_LABELS}) USING (user_id) GROUP BY segment
"""

_EXPOSURE_EDGES = "0.01, 0.02, 0.03, 0.04, 0.05, 0.06, 0.07, 0.08, 0.09, 0.1, 0.11, 0.2, 0.4, 0.6, 0.8"

CONVERSION_BY_EXPOSURE = f"""
SELECT type_last AS user_type, {bucket_index("exposure", _EXPOSURE_EDGES, ">=")} AS bin, count(*) AS visits,
       count(*) FILTER (converted) AS conversions, avg(converted::INT) AS conversion_rate
FROM (
    SELECT user_id, converted, round(sum(lost_estimate), 9) AS exposure FROM {_FEATURE_ROWS}
    WHERE converted IS NOT NULL AND lost_estimate IS NOT NULL
    GROUP BY user_id, visit_date, visit_hour, retailer_id, converted
) JOIN ({RETENTION_ACTIVITY_FEATURES}) USING (user_id)
WHERE stable GROUP BY 1, 2
"""

CHURN_BY_EXPOSURE = f"""
SELECT type_last AS user_type, len(list_filter(range(10), lambda k: exposure >= k / 50))::INT AS bin,
       count(*) AS users, count(*) FILTER (churn_28) AS churned, avg(churn_28::INT) AS churn_rate
FROM ({RETENTION_ACTIVITY_FEATURES})
JOIN (SELECT user_id, round(unconverted_per_visit, 9) AS exposure FROM ({RETENTION_EXPOSURE_FEATURES})) USING (user_id)
JOIN ({RETENTION_COHORT_LABELS}) USING (user_id)
WHERE type_last IS NOT NULL AND exposure BETWEEN 0 AND 0.2 GROUP BY 1, 2
"""

EXPOSURE_BY_ACTIVITY = f"""
SELECT user_type, feature, count(*) AS users, if(min(x) < max(x), regr_slope(y, x), NULL) AS slope,
       pow({pearson("x", "y")}, 2) AS r2
FROM (
    SELECT type_last AS user_type, unconverted_sum AS y,
           unnest(['visit_days', 'order_days', 'retailers', 'daily_retailers', 'visit_interval']) AS feature,
           unnest([visit_days, order_days, retailers, daily_retailers, visit_interval]) AS x
    FROM ({RETENTION_ACTIVITY_FEATURES}) JOIN ({RETENTION_EXPOSURE_FEATURES}) USING (user_id)
)
WHERE user_type IS NOT NULL AND y IS NOT NULL GROUP BY user_type, feature
"""

RETENTION_EXPOSURE_FLAG = f"""
SELECT user_id, 28 * lost_per_visit AS scaled_exposure, {flag("round(scaled_exposure, 9) >= 0.1")} AS exposed
FROM ({RETENTION_EXPOSURE_FEATURES})
"""

ZONE_RETENTION_COMPARISON = f"""
SELECT zone_id, user_type, count(*) AS users, avg(change) AS mean_change,
       count(exposure) FILTER (change IN (1, 2)) AS rising_users,
       count(exposure) FILTER (change IN (-3, -2)) AS falling_users,
       avg(exposure) FILTER (change IN (1, 2)) AS rising_exposure,
       avg(exposure) FILTER (change IN (-3, -2)) AS falling_exposure
FROM (
    SELECT user_id, type_last AS user_type, label_visits - visit_days AS change, unconverted_per_visit AS exposure
    FROM ({RETENTION_ACTIVITY_FEATURES}) JOIN ({RETENTION_EXPOSURE_FEATURES}) USING (user_id)
    JOIN ({RETENTION_COHORT_LABELS}) USING (user_id)
) JOIN (SELECT DISTINCT user_id, zone_id FROM {_FEATURE_ROWS}) USING (user_id)
WHERE user_type IS NOT NULL AND zone_id IS NOT NULL GROUP BY zone_id, user_type
"""
