"""The customer summary stated in DuckDB SQL; the tests compare the job with it."""

from aislewise.plans.shared_sql import finite_or_null

CUSTOMER_PURCHASE_SUMMARY = f"""
WITH purchases AS (
    SELECT user_id, bought_on, sum(amount) AS spent, min(bought_on) OVER (PARTITION BY user_id) AS first_day,
           max(bought_on) OVER () AS observed_until
    FROM (
        SELECT DISTINCT order_id, user_id, created_at::DATE AS bought_on, amount FROM deliveries
        WHERE workflow_state = 'delivered' AND user_id IS NOT NULL AND {finite_or_null("amount")} > 0
    )
    GROUP BY user_id, bought_on
)
SELECT user_id, count(*) - 1 AS frequency, max(bought_on - first_day) / 7 AS recency,
       max(observed_until - first_day) / 7 AS age, coalesce(avg(spent) FILTER (bought_on > first_day), 0) AS money
FROM purchases GROUP BY user_id
"""
