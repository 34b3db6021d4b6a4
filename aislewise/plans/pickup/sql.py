"""The pickup session results stated in DuckDB SQL; the tests compare the jobs with them."""

from aislewise.plans.shared_sql import bucket_index, finite_or_null, flag

_SESSIONS = """(
    SELECT DISTINCT ON (visit_token) *, try_strptime(start_time[:19], '%Y-%m-%dT%H:%M:%S') AS started,
           try_strptime(end_time[:19], '%Y-%m-%dT%H:%M:%S') AS ended
    FROM pickup_sessions
)"""

_NEIGHBORS = f"""(
    SELECT s.visit_token, n.event_count AS events, n.reached_checkout AS checkouts, n.placed_order AS orders,
           date_diff('second', n.ended, s.started) AS seconds_before,
           date_diff('second', s.ended, n.started) AS seconds_after
    FROM {_SESSIONS} s LEFT JOIN {_SESSIONS} n
      ON n.session_date = s.session_date AND n.zone_id = s.zone_id AND n.site_no = s.site_no
     AND n.user_id = s.user_id AND n.visit_token <> s.visit_token
)"""

_TOTAL_AGGREGATES = ", ".join(
    f"coalesce(sum({amount}) FILTER (seconds_{side} > 0), 0)::BIGINT AS {amount}_{side}"
    for side in ("before", "after")
    for amount in ("events", "checkouts", "orders")
)

SESSION_NEIGHBOR_TOTALS = (
    f"SELECT visit_token, {_TOTAL_AGGREGATES} FROM {_NEIGHBORS} GROUP BY visit_token"
)

_WINDOW_AGGREGATES = ", ".join(
    f"coalesce(sum({amount}) FILTER (seconds_{side} > 0 AND seconds_{side} < {minutes} * 60), 0)::BIGINT"
    f" AS {amount}_{side}_{minutes}"
    for minutes in (30, 60)
    for side in ("before", "after")
    for amount in ("events", "checkouts")
)

SESSION_NEIGHBOR_WINDOWS = (
    f"SELECT visit_token, {_WINDOW_AGGREGATES} FROM {_NEIGHBORS} GROUP BY visit_token"
)

SESSION_BEHAVIOR_FEATURES = f"""
SELECT visit_token,
       {bucket_index("date_diff('second', started, ended) / 60", "1, 2, 5, 10, 20, 50, 100, 200", ">=")} AS length_tier,
       {bucket_index("event_count", "1, 2, 5, 10, 20")} AS events_tier,
       {bucket_index("coalesce(cart_items, 0)", "1, 2, 5, 10, 20")} AS cart_tier,
       {bucket_index("events_before", "1, 2, 5, 10, 20, 50")} AS before_tier,
       {bucket_index("events_after", "1, 2, 5, 10, 20, 50")} AS after_tier,
       {flag("checkouts_before > 0")} AS checkout_before, {flag("checkouts_after > 0")} AS checkout_after,
       {flag("express_ind = 1")} AS is_express, {flag("express_ind = -1")} AS is_unknown,
       {flag(finite_or_null("wait_minutes") + " <= 120")} AS available_2h, {flag("hour(started) BETWEEN 7 AND 18")} AS eligible,
       {flag("hour(started) BETWEEN 7 AND 11")} AS morning, {flag("hour(started) BETWEEN 12 AND 15")} AS peak,
       {flag("hour(started) BETWEEN 16 AND 18")} AS evening, {flag("isodow(started) = 7")} AS is_sunday,
       {flag("isodow(started) <= 5")} AS is_weekday, is_weekday * peak AS weekday_peak
FROM {_SESSIONS} JOIN ({SESSION_NEIGHBOR_TOTALS}) USING (visit_token)
"""

SESSION_VOLUME_FEATURES = f"""
SELECT *, {bucket_index("zone_orders", "100, 200, 500, 1000, 2000")} AS zone_tier,
       {bucket_index("site_orders", "20, 50, 100, 200")} AS site_tier,
       {bucket_index("daily_orders", "0.005, 0.01, 0.02, 0.05, 0.1, 0.2, 0.5")} AS daily_orders_tier
FROM (
    SELECT visit_token, coalesce(zones.pickup_orders, 0) AS zone_orders,
           coalesce(list_filter(pickup_sites, lambda site: site.site_no = s.site_no)[1].pickup_orders,
                    list_median(list_transform(pickup_sites, lambda site: site.pickup_orders)), 0) AS site_orders,
           coalesce(orders_count, 0) / if(active_days >= 1, active_days, 1) AS daily_orders
    FROM {_SESSIONS} s LEFT JOIN zones USING (zone_id) LEFT JOIN accounts USING (user_id)
)
"""

CHECKOUT_OFFER_FEATURES = f"""
SELECT visit_token, min({finite_or_null("offer.wait_minutes")}) AS min_wait, {flag("min_wait <= 120")} AS available_2h,
       {flag("min_wait <= 300")} AS available_5h, coalesce(sum(offer.offered), 0)::BIGINT AS options
FROM (SELECT visit_token, unnest(list_append(offers, NULL)) AS offer FROM {_SESSIONS} WHERE reached_checkout = 1)
GROUP BY visit_token
"""

_TIER_COLUMNS = (
    "['length_tier', 'events_tier', 'cart_tier', 'before_tier', 'after_tier']"
)

SESSION_TIER_SHARES = f"""
WITH cells AS (
    SELECT *, unnest([0, 1]) AS reached_checkout
    FROM (SELECT feature, unnest(range(tiers))::INT AS tier
          FROM (SELECT unnest({_TIER_COLUMNS}) AS feature, unnest([9, 6, 6, 7, 7]) AS tiers))
), tiered AS (
    SELECT visit_token, reached_checkout, unnest({_TIER_COLUMNS}) AS feature,
           unnest([length_tier, events_tier, cart_tier, before_tier, after_tier]) AS tier
    FROM ({SESSION_BEHAVIOR_FEATURES}) JOIN {_SESSIONS} USING (visit_token)
)
SELECT feature, tier, reached_checkout, count(visit_token) AS sessions,
       count(visit_token) / greatest(sum(count(visit_token)) OVER (PARTITION BY feature, reached_checkout), 1) AS share
FROM cells LEFT JOIN tiered USING (feature, tier, reached_checkout) GROUP BY feature, tier, reached_checkout
"""
