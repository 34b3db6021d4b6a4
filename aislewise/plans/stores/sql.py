"""DuckDB reference queries that the tests use to validate the store staffing jobs."""

_MEASURES = (
    "staffing",
    "turnover",
    "recruiting",
    "unemployment",
    "pay_gap",
    "county",
    "acceptance",
    "applicants",
)

STORE_WAGE_PRESSURE = f"""
WITH entries AS (
    SELECT *
    FROM (SELECT store_id, unnest(scores, recursive := true), generate_subscripts(scores, 1) AS position FROM stores)
    WHERE {" AND ".join(f"isfinite({name})" for name in _MEASURES)}
      AND effective IN (DATE '2017-04-01', DATE '2017-07-29', DATE '2017-10-28', DATE '2018-01-27')
    QUALIFY position = max(position) OVER (PARTITION BY store_id, effective)
), series AS (
    SELECT store_id, measure, list(score ORDER BY effective) AS s
    FROM (UNPIVOT entries ON {", ".join(_MEASURES)} INTO NAME measure VALUE score)
    GROUP BY store_id, measure HAVING count(*) = 4
), trends AS (
    SELECT store_id, measure, s[1] AS score_1, s[2] AS score_2, s[3] AS score_3, s[4] AS score_4,
           (sign(s[2] - s[1]) + 3 * sign(s[3] - s[2]) + 5 * sign(s[4] - s[3]))::INT AS trend,
           trunc(round(10 * avg(s[4]) OVER (PARTITION BY measure), 9)) / 10 AS baseline
    FROM series
)
SELECT *, trend * (abs(score_4 - baseline) + if((trend >= 0) = (score_4 >= baseline), 1, 0)) AS pressure FROM trends
"""

STORE_TURNOVER_RATES = """
SELECT *, CASE WHEN headcount = 0 THEN abs(sign(leavers)) ELSE leavers / headcount END AS rate
FROM (
    SELECT store_id, fiscal_week, fiscal_month, voluntary_leavers[fiscal_week] AS leavers,
           headcount[fiscal_month] AS headcount
    FROM (
        SELECT *, 1 + len(list_filter([4, 8, 12, 17, 21, 25, 30, 34, 39, 43, 47], lambda w: w < fiscal_week))::INT
                   AS fiscal_month
        FROM (SELECT store_id, voluntary_leavers, headcount, unnest(range(1, 54))::INT AS fiscal_week FROM stores)
    )
)
"""

TURNOVER_RECONCILIATION = """
SELECT store_id,
       count(*) FILTER (n <= 12 AND headcount[n] IS DISTINCT FROM voluntary_headcount[n])::INT AS headcount_mismatches,
       count(*) FILTER (voluntary_leavers[n] > leavers[n])::INT AS excess_weeks
FROM (SELECT * EXCLUDE (scores, trading_days), unnest(range(1, 54)) AS n FROM stores)
GROUP BY store_id HAVING headcount_mismatches + excess_weeks > 0
"""

STORE_TREND_DENSITY_CLUSTERS = f"""
WITH RECURSIVE points AS (
    SELECT store_id, list(trend ORDER BY measure) AS point FROM ({STORE_WAGE_PRESSURE}) GROUP BY store_id
), near AS (
    SELECT radius_tenths, a.store_id, b.store_id AS other
    FROM points a, points b, unnest([2, 3, 4, 5, 6, 7, 8, 9, 10, 20, 40, 80]) radii(radius_tenths)
    WHERE 100 * ({" + ".join(f"(a.point[{i}] - b.point[{i}]) ** 2" for i in range(1, 9))}) <= radius_tenths ** 2
), counted AS (
    SELECT radius_tenths, store_id, count(*) AS neighbors FROM near GROUP BY ALL
), reached AS (
    SELECT radius_tenths, store_id, store_id AS origin FROM counted WHERE neighbors >= 10
    UNION
    SELECT radius_tenths, other, origin
    FROM reached JOIN counted USING (radius_tenths, store_id) JOIN near USING (radius_tenths, store_id)
    WHERE neighbors >= 10 AND origin <= store_id
)
SELECT radius_tenths, store_id, neighbors,
       if(neighbors >= 10, 'core', if(min(origin) IS NULL, 'noise', 'border')) AS role, min(origin) AS cluster_id
FROM counted LEFT JOIN reached USING (radius_tenths, store_id)
GROUP BY radius_tenths, store_id, neighbors
"""
