"""The lodging results stated in DuckDB SQL; the tests compare the jobs with them."""

from aislewise.plans.shared_sql import finite_or_null, flag, pearson

_DOUBLE_COLUMNS = (
    "price",
    "cleaning_fee",
    "page_views",
    "image_score",
    "occupancy",
    "click_score",
    "nearby_price",
)
_NUMERIC_COLUMNS = (*_DOUBLE_COLUMNS, "guests", "minimum_nights", "reviews")
_NIGHTS = f"(SELECT * REPLACE ({', '.join(f'{finite_or_null(name)} AS {name}' for name in _DOUBLE_COLUMNS)}) FROM listing_nights)"


def _safe_ln(value: str) -> str:
    return f"ln(CASE WHEN {value} > 0 THEN {value} END)"


def _cells(columns: tuple[str, ...]) -> str:
    selects = [
        f"SELECT row_id, '{name}' AS column_name, {name}::DOUBLE AS x FROM nights"
        for name in columns
    ]
    return " UNION ALL ".join(selects)


LISTING_FEATURES = f"""
WITH filled AS (
    SELECT *, coalesce(cleaning_fee, 0) AS fee, if(nearby_price IS NULL, price / 2, price - nearby_price) AS difference
    FROM {_NIGHTS} LEFT JOIN calendar_days ON cal_date = night
)
SELECT row_id, coalesce(occupancy, 0) AS occupancy, coalesce(click_score, 0) AS click_score,
       coalesce(image_score, (SELECT median(image_score) FROM filled)) AS image_score,
       CASE WHEN fee = 0 THEN 0 WHEN price <= 0 OR fee > price THEN 1 ELSE fee / price END AS fee_ratio,
       {_safe_ln("1 + (fee + price) / nullif(guests, 0)")} AS log_true_price,
       ln(1 + (difference - (SELECT min(difference) FROM filled))) AS log_price_diff,
       {_safe_ln("coalesce(minimum_nights, 1)")} AS log_minimum_nights, {_safe_ln("1 + coalesce(reviews, 0)")} AS log_reviews,
       {_safe_ln("1 + coalesce(page_views, 0)")} AS log_views, {flag("isodow(night) >= 6")} AS is_weekend,
       {flag("list_contains(holiday_markets, market)")} AS is_holiday,
       {flag("list_contains(peak_markets, market)")} AS is_peak, {flag("instant_book")} AS is_instant,
       {flag("room_type = 'entire home'")} AS is_home, {flag("room_type = 'private room'")} AS is_private,
       {flag("room_type = 'shared room'")} AS is_shared
FROM filled
"""

LISTING_COLUMN_PROFILE = f"""
WITH nights AS {_NIGHTS}
SELECT column_name, count(x) AS filled, count(row_id) - count(x) AS missing, count(DISTINCT x) AS distinct_values,
       avg(x) AS mean, stddev_samp(x) AS sd, min(x) AS minimum, quantile_cont(x, 0.25) AS q1, median(x) AS median,
       quantile_cont(x, 0.75) AS q3, max(x) AS maximum
FROM (SELECT unnest({list(_NUMERIC_COLUMNS)}) AS column_name) LEFT JOIN ({_cells(_NUMERIC_COLUMNS)}) USING (column_name)
GROUP BY column_name
"""

LISTING_CORRELATIONS = f"""
WITH nights AS {_NIGHTS}, cells AS (
    SELECT * FROM ({_cells((*_NUMERIC_COLUMNS, "requested", "instant_book"))}) WHERE x IS NOT NULL
)
SELECT a.column_name AS column_a, b.column_name AS column_b, count(*) AS pairs, {pearson("a.x", "b.x")} AS correlation
FROM cells a JOIN cells b ON a.row_id = b.row_id AND a.column_name < b.column_name
GROUP BY 1, 2 HAVING abs(correlation) > 0.3
"""

_SCORED_NIGHTS = """(
    SELECT market, requested, click_score FROM listing_nights
    WHERE market IS NOT NULL AND requested IS NOT NULL AND click_score BETWEEN 0 AND 1
)"""

BOOKING_SCORE_METRICS = f"""
WITH ranked AS (
    SELECT *, click_score > 0.5 AS called,
           rank() OVER (PARTITION BY market ORDER BY click_score)
               + (count(*) OVER (PARTITION BY market, click_score) - 1) / 2 AS mid_rank
    FROM {_SCORED_NIGHTS}
), counts AS (
    SELECT market, count(*) AS nights, count(*) FILTER (requested) AS positives,
           count(*) FILTER (called AND requested) AS hits, count(*) FILTER (NOT called AND NOT requested) AS rejections,
           count(*) FILTER (called <> requested) AS errors, sum(mid_rank) FILTER (requested) AS rank_sum,
           avg(-ln(greatest(if(requested, click_score, 1 - click_score), 1e-15))) AS log_loss
    FROM ranked GROUP BY market
)
SELECT market, nights, 1 - errors / nights AS accuracy, 2 * hits / greatest(2 * hits + errors, 1) AS f1,
       (f1 + 2 * rejections / greatest(2 * rejections + errors, 1)) / 2 AS macro_f1, log_loss,
       (rank_sum - positives * (positives + 1) / 2) / nullif(positives * (nights - positives), 0) AS auc
FROM counts
"""

BOOKING_THRESHOLD_SWEEP = f"""
SELECT market, step, hits / greatest(called, 1) AS "precision", hits / greatest(positives, 1) AS recall,
       2 * hits / greatest(called + positives, 1) AS f1,
       row_number() OVER (PARTITION BY market ORDER BY f1 DESC, step) = 1 AS is_best
FROM (
    SELECT market, step, count(*) FILTER (click_score > step / 30) AS called, count(*) FILTER (requested) AS positives,
           count(*) FILTER (requested AND click_score > step / 30) AS hits
    FROM (SELECT *, unnest(range(1, 30))::INT AS step FROM {_SCORED_NIGHTS}) GROUP BY market, step
)
"""

BOOKING_RATE_BY_SEGMENT = """
SELECT dimension, segment, count(*) AS nights, avg(requested::INT) AS request_rate
FROM (
    SELECT requested, unnest(['market', 'room_type', 'instant_book', 'month', 'all']) AS dimension,
           unnest([market, room_type, instant_book::VARCHAR, month(night)::VARCHAR, 'all']) AS segment
    FROM listing_nights WHERE requested IS NOT NULL
)
GROUP BY dimension, segment
"""
