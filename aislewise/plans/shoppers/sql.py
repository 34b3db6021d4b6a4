"""DuckDB reference queries that the tests use to validate the shopper jobs."""

from aislewise.plans.shared_sql import bucket_index, finite_or_null, flag

_ENTRIES = """(
    SELECT shopper_id, (DATE '2019-08-18' - first_trip_date + 1)::INT AS tenure,
           greatest(first_trip_date - signup_date, 0)::INT AS activation_days,
           unnest(work_days, recursive := true), generate_subscripts(work_days, 1) AS position
    FROM shoppers
)"""

_DAY_EDGES = "7, 35, 63, 180, 365, 730, 1095, 1460"

SHOPPER_SEGMENTS = f"""
SELECT *, 1 + {bucket_index("tenure", _DAY_EDGES)} AS tenure_tier,
       1 + {bucket_index("activation_days", _DAY_EDGES)} AS activation_tier,
       1 + {bucket_index("total_batches", "50, 100, 200, 500, 1000, 2000, 5000, 10000, 20000")} AS total_tier,
       1 + {bucket_index("recent_batches", "1, 2, 5, 10, 20, 50, 100, 200, 500")} AS recent_tier,
       1 + {bucket_index("batches_per_day", "0.2, 2, 5")} AS per_day_tier
FROM (
    SELECT shopper_id, (sum(batches) OVER (PARTITION BY shopper_id))::BIGINT AS recent_batches,
           running_batches::BIGINT AS total_batches, tenure, running_batches / tenure AS batches_per_day,
           activation_days
    FROM {_ENTRIES}
    WHERE work_date BETWEEN DATE '2019-07-22' AND DATE '2019-08-18' AND batches IS NOT NULL AND tenure >= 1
    QUALIFY row_number() OVER (PARTITION BY shopper_id ORDER BY work_date DESC, position DESC) = 1
)
"""

SHOPPER_CONTRIBUTION_SCORES = f"""
SELECT *, 1 + {bucket_index("round(contribution, 9)", "0.02, 0.05, 0.1, 0.2, 0.5, 1, 2, 5, 10")} AS contribution_tier
FROM (
    SELECT shopper_id, tenure, 100 * sum(batches / zone_batches) / tenure AS contribution FROM {_ENTRIES}
    WHERE work_date <= DATE '2019-08-18' AND batches IS NOT NULL AND zone_batches > 0 AND tenure > 7
    GROUP BY shopper_id, tenure
)
"""

SHOPPER_COMPOSITE_SCORES = f"""
WITH measured AS (
    SELECT shopper_id, contribution, contribution_tier, recent_batches, if(incidents >= 0, incidents, 1) AS incidents,
           if({finite_or_null("minutes_per_item")} > 0, minutes_per_item, 1.75) AS speed
    FROM shoppers JOIN ({SHOPPER_SEGMENTS}) USING (shopper_id) JOIN ({SHOPPER_CONTRIBUTION_SCORES}) USING (shopper_id)
), tiered AS (
    SELECT *, 1 + {bucket_index("speed", "1.2, 1.4, 1.6, 1.8, 2, 2.4, 2.8")} AS speed_tier,
           1 + {bucket_index("recent_batches", "2, 5, 10, 20, 50, 100")} AS batch_tier,
           least(incidents + 1, 10) AS incident_tier
    FROM measured
), scored AS (
    SELECT *, contribution_tier * (9 - speed_tier) * batch_tier * (11 - incident_tier) AS product_score FROM tiered
)
SELECT shopper_id, speed_tier, batch_tier, incident_tier, product_score,
       20 + contribution_tier - speed_tier + batch_tier - incident_tier AS sum_score,
       1 + {bucket_index("product_score", "40, 100, 192, 336, 540, 810, 1200, 1680, 2520")} AS score_tier,
       contribution * recent_batches / speed / (incidents + 1) AS ratio_score,
       contribution * recent_batches / (speed + 1) / (incidents + 1) AS damped_score
FROM scored
"""

SHOPPER_TENURE_REPORT = f"""
SELECT tenure_tier, count(shopper_id) AS shoppers, coalesce(sum(recent_batches), 0)::BIGINT AS recent_batches,
       avg({flag("channel = 'organic'")}) AS organic_share, avg({flag("channel = 'paid'")}) AS paid_share,
       avg({flag("channel = 'referral'")}) AS referral_share, avg({finite_or_null("minutes_per_item")}) AS mean_speed,
       avg({finite_or_null("late_share")}) AS mean_late_share, avg({finite_or_null("recent_hours")}) AS mean_hours,
       avg(incidents) AS mean_incidents, avg({finite_or_null("top_rated_share")}) AS mean_top_rated
FROM (SELECT unnest(range(1, 10))::INT AS tenure_tier)
LEFT JOIN (SELECT * FROM ({SHOPPER_SEGMENTS}) JOIN shoppers USING (shopper_id)) USING (tenure_tier)
GROUP BY tenure_tier
"""

_FUNNEL_TEMPLATE = """
SELECT '{}' AS dimension, {} AS segment, count(*) AS signups, count(check_date) AS checked,
       count(vehicle_date) AS with_vehicle, count(first_trip_date) AS converted,
       count(first_trip_date) / count(*) AS conversion_rate, median(check_date - signup_date) AS median_check_days,
       median(vehicle_date - signup_date) AS median_vehicle_days,
       median(first_trip_date - signup_date) AS median_trip_days
FROM shoppers GROUP BY 2
"""

SIGNUP_FUNNEL = " UNION ALL ".join(
    [
        _FUNNEL_TEMPLATE.format("all", "'all'"),
        *[
            _FUNNEL_TEMPLATE.format(name, name)
            for name in ("city", "signup_os", "channel")
        ],
    ]
)

SIGNUP_COHORT_CONVERSION = """
WITH members AS (SELECT date_trunc('week', signup_date)::DATE AS cohort_week, first_trip_date FROM shoppers),
cohorts AS (
    SELECT cohort_week, count(*) AS cohort_size, count(first_trip_date) / count(*) AS cohort_conversion
    FROM members GROUP BY cohort_week
)
SELECT cohort_week, first_trip_date, count(*) AS shoppers, cohort_size, count(*) / cohort_size AS share,
       cohort_conversion
FROM members JOIN cohorts USING (cohort_week) GROUP BY cohort_week, first_trip_date, cohort_size, cohort_conversion
"""

SIGNUP_DAILY_CONVERSION = """
SELECT signup_date, (isodow(signup_date) - 1)::INT AS weekday, count(*) AS signups,
       count(first_trip_date) AS converted, avg((first_trip_date IS NOT NULL)::INT) AS conversion_rate
FROM shoppers GROUP BY signup_date
"""

SHOPPER_VOLUME_BY_TENURE = f"""
SELECT tenure_tier, recent_tier, count(shopper_id) AS shoppers,
       count(shopper_id) / greatest(sum(count(shopper_id)) OVER (PARTITION BY tenure_tier), 1) AS share
FROM (SELECT *, unnest(range(1, 11))::INT AS recent_tier FROM (SELECT unnest(range(1, 10))::INT AS tenure_tier))
LEFT JOIN ({SHOPPER_SEGMENTS}) USING (tenure_tier, recent_tier) GROUP BY tenure_tier, recent_tier
"""
