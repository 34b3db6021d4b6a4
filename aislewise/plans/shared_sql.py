"""DuckDB SQL fragments shared by the ``sql`` modules of several domains."""


def finite_or_null(value: str) -> str:
    """Return SQL that replaces a NaN or infinite value with null."""
    return f"(CASE WHEN isfinite({value}) THEN {value} END)"


def flag(condition: str) -> str:
    """Return SQL that evaluates to 1 if the condition is true and 0 otherwise."""
    return f"(CASE WHEN {condition} THEN 1 ELSE 0 END)"


def bucket_index(value: str, edges: str, comparison: str = ">") -> str:
    """Return SQL that counts the edges for which ``comparison`` holds; a null value falls in the last bucket."""
    return f"len(list_filter([{edges}]::DOUBLE[], lambda edge: coalesce({value} {comparison} edge, true)))::INT"


def local(utc_timestamp: str) -> str:
    """Return SQL that converts a UTC timestamp to local time in the row's ``time_zone``."""
    return f"timezone(time_zone, timezone('UTC', {utc_timestamp}))"


def json_text(path: str) -> str:
    """Return SQL that extracts a field from the row's JSON ``document`` as a string."""
    return f"json_extract_string(document, '$.{path}')"


def json_number(path: str) -> str:
    """Return SQL that extracts a field from the row's JSON ``document``, or null if it is not a finite JSON number."""
    is_number = f"json_type(document, '$.{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return finite_or_null(
        f"(CASE WHEN {is_number} THEN try_cast({json_text(path)} AS DOUBLE) END)"
    )


def pearson(x: str, y: str) -> str:
    """Return SQL for the Pearson correlation, which is null if either input is constant."""
    return (
        f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END"
    )


VALID_ZONES = (
    "(SELECT * FROM zones WHERE time_zone IN (SELECT name FROM pg_timezone_names()))"
)

READABLE_RECORDS = f"""(
    SELECT record_id, zone_id, zone_name, feed, observed_at, logged_at, {local("observed_at")} AS clock,
           CASE WHEN json_valid(payload) THEN payload END AS document
    FROM (SELECT DISTINCT * FROM zone_feeds) JOIN {VALID_ZONES} USING (zone_id)
    WHERE observed_at IS NOT NULL AND json_valid(payload)
)"""

DAILY_TOTALS = f"""(
    SELECT zone_id, local_date, sum({finite_or_null("demand")}) AS demand, sum({finite_or_null("forecast")}) AS forecast,
           sum({finite_or_null("lost_demand")}) AS lost_demand
    FROM zone_days WHERE deleted_ind = 'N' GROUP BY ALL
)"""
