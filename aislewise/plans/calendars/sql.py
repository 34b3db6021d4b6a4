"""DuckDB SQL reference queries for the calendar features; the tests compare job output against them."""

ACTIVE_HOLIDAY_FLAGS = """
SELECT cal_date, regexp_replace(coalesce(observed_holiday, holiday), '[ ''.]', '', 'g') AS feature
FROM calendar_days WHERE feature <> ''
"""

ACTIVE_PROMOTION_FLAGS = """
WITH slots AS (
    SELECT cal_date, unnest([1, 2, 3]) AS slot,
           coalesce(regexp_replace(unnest([promo1_name, promo2_name, promo3_name]), '[ &]', '', 'g'), 'n/a') AS name,
           coalesce(replace(unnest([promo1_channel, promo2_channel, promo3_channel]), ' ', ''), 'n/a') AS channel
    FROM calendar_days
)
SELECT cal_date, name || '_' || channel AS feature FROM slots WHERE slot = 1 AND (name <> 'n/a' OR channel <> 'n/a')
UNION SELECT cal_date, 'E23_' || name FROM slots WHERE slot > 1 AND name <> 'n/a'
UNION SELECT cal_date, 'D23_' || channel FROM slots WHERE slot > 1 AND channel <> 'n/a'
"""

_DESIGN_MATRIX_TEMPLATE = """
WITH flagged AS (SELECT *, 1 AS flag FROM ({}))
SELECT cal_date, feature, coalesce(flag, 0) AS flag
FROM (SELECT cal_date, unnest((SELECT list(DISTINCT feature) FROM flagged)) AS feature FROM calendar_days)
LEFT JOIN flagged USING (cal_date, feature)
"""

HOLIDAY_DESIGN_MATRIX = _DESIGN_MATRIX_TEMPLATE.format(ACTIVE_HOLIDAY_FLAGS)

PROMOTION_DESIGN_MATRIX = _DESIGN_MATRIX_TEMPLATE.format(ACTIVE_PROMOTION_FLAGS)

THANKSGIVING = "(make_date(year(cal_date), 11, 22) + ((11 - isodow(make_date(year(cal_date), 11, 1))) % 7)::INT)"

SEASONAL_ANCHOR_FEATURES = f"""
WITH days AS (
    SELECT cal_date, cal_date - {THANKSGIVING} AS thanks, month(cal_date) * 100 + day(cal_date) AS month_day,
           make_date(year(cal_date), 9, 1) AS september, make_date(year(cal_date), 5, 31) AS may,
           cal_date - september - (8 - isodow(september)) % 7 AS labor, cal_date - may + isodow(may) - 1 AS memorial
    FROM calendar_days
)
SELECT cal_date, (isodow(cal_date) - 1)::INT AS weekday, week(cal_date)::INT AS iso_week,
       strftime(cal_date, '%Y%m')::INT AS month_id,
       strftime(cal_date - INTERVAL 2 MONTH, '%Y%m')::INT AS train_month_id,
       thanks::INT AS to_thanksgiving, (thanks - 1)::INT AS to_black_friday,
       (cal_date - make_date(year(cal_date) + 1, 1, 1))::INT AS to_new_year,
       (labor BETWEEN -7 AND -1)::INT AS before_labor_day, (labor BETWEEN -2 AND 0)::INT AS labor_weekend,
       (labor BETWEEN 1 AND 6)::INT AS after_labor_day, (memorial BETWEEN -2 AND 0)::INT AS memorial_weekend,
       (thanks = -1)::INT AS thanksgiving_eve, (thanks BETWEEN 2 AND 10)::INT AS after_black_friday,
       (month_day BETWEEN 1211 AND 1217)::INT AS before_christmas_2,
       (month_day BETWEEN 1218 AND 1224)::INT AS before_christmas_1,
       (month_day = 1223)::INT AS christmas_shop_day, (month_day = 1224)::INT AS christmas_eve,
       (month_day >= 1226)::INT AS after_christmas, (month_day BETWEEN 102 AND 108)::INT AS after_new_year
FROM days
"""
