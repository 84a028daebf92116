"""Reference SQL (DuckDB dialect) for request resolution and point-in-time lookups, used by the tests.

Request times are parsed field by field (date, time, offset) rather than with a
lenient cast; an offset must lie within +-18:00 and a time within 23:59:59.
"""

from dockcast.operators.features_sql import HOURLY_CTE

# Requests with their resolved UTC hour.
RESOLVED_CTE = """
parts AS (
    SELECT *,
        regexp_full_match(hour_timestamp, '\\d{1,11}') AS is_unix,
        regexp_full_match(hour_timestamp,
            '\\d{4}-\\d{2}-\\d{2}[T ]\\d{2}:\\d{2}(:\\d{2}(\\.\\d{1,6})?)?(Z|[+-]\\d{2}:\\d{2})?') AS is_iso,
        regexp_extract(hour_timestamp, '^(\\d{4}-\\d{2}-\\d{2})[T ]', 1) AS d,
        regexp_extract(hour_timestamp, '^\\d{4}-\\d{2}-\\d{2}[T ](\\d{2}:\\d{2}(:\\d{2}(\\.\\d{1,6})?)?)', 1) AS t,
        regexp_extract(hour_timestamp, '([+-])(\\d{2}):(\\d{2})$', ['sign', 'hh', 'mm']) AS z
    FROM state_requests
),
resolved AS (
    SELECT *,
        date_trunc('hour', CASE
            WHEN is_unix THEN make_timestamp(TRY_CAST(hour_timestamp AS BIGINT) * 1000000)
            WHEN is_iso AND TRY_CAST(substr(t, 1, 2) AS INTEGER) <= 23
                 AND (z.hh = '' OR (TRY_CAST(z.hh AS INTEGER) * 60 + TRY_CAST(z.mm AS INTEGER) <= 18 * 60
                                    AND TRY_CAST(z.mm AS INTEGER) <= 59))
            THEN TRY_CAST(d || ' ' || t AS TIMESTAMP)
                 - to_minutes(CASE WHEN z.hh = '' THEN 0
                                   ELSE (CASE WHEN z.sign = '-' THEN -1 ELSE 1 END)
                                        * (TRY_CAST(z.hh AS INTEGER) * 60 + TRY_CAST(z.mm AS INTEGER)) END)
        END) AS resolved_hour
    FROM parts
),
valid_state AS (
    SELECT * FROM resolved
    WHERE station_id IS NOT NULL AND resolved_hour IS NOT NULL
      AND free_bikes_current IS NOT NULL AND NOT isnan(free_bikes_current) AND free_bikes_current >= 0
      AND empty_slots_current IS NOT NULL AND NOT isnan(empty_slots_current) AND empty_slots_current >= 0
),
looked_up AS (
    SELECT v.request_id, v.station_id, s.station_id IS NOT NULL AS found, s.latitude, s.longitude,
        v.resolved_hour, v.free_bikes_current, v.empty_slots_current
    FROM valid_state v LEFT JOIN stations s ON v.station_id = s.station_id
)"""

LAGS_CTE = (
    RESOLVED_CTE
    + ","
    + HOURLY_CTE
    + """,
required AS (
    SELECT l.request_id, l.station_id, k.lag, l.resolved_hour - to_hours(k.lag) AS hour
    FROM looked_up l, (VALUES (1), (2), (3)) AS k(lag)
    WHERE l.found
),
lag_states AS (
    SELECT r.request_id, r.lag, r.hour, CAST(h.free_bikes AS DOUBLE) AS free_bikes
    FROM required r LEFT JOIN hourly h ON h.station_id = r.station_id AND h.hour_timestamp = r.hour
),
lag_pivot AS (
    SELECT request_id,
        max(free_bikes) FILTER (WHERE lag = 1) AS t1,
        max(free_bikes) FILTER (WHERE lag = 2) AS t2,
        max(free_bikes) FILTER (WHERE lag = 3) AS t3,
        count(*) FILTER (WHERE free_bikes IS NULL) AS n_missing,
        list_reverse_sort(list(hour) FILTER (WHERE free_bikes IS NULL)) AS missing_hours
    FROM lag_states GROUP BY request_id
)"""
)

NORMALIZE_HOUR_SQL = "WITH" + RESOLVED_CTE + "\nSELECT request_id, hour_timestamp, resolved_hour FROM resolved"

VALIDATE_REQUESTS_SQL = (
    "WITH"
    + RESOLVED_CTE
    + """
SELECT 'vector' AS kind, request_id,
    coalesce(
        free_bikes_current IS NOT NULL AND empty_slots_current IS NOT NULL AND hour_of_day IS NOT NULL
        AND is_weekend IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
        AND free_bikes_t_minus_1 IS NOT NULL AND free_bikes_t_minus_2 IS NOT NULL AND free_bikes_t_minus_3 IS NOT NULL
        AND delta_1h IS NOT NULL AND delta_3h IS NOT NULL
        AND NOT isnan(free_bikes_current) AND free_bikes_current >= 0
        AND NOT isnan(empty_slots_current) AND empty_slots_current >= 0
        AND NOT isnan(free_bikes_t_minus_1) AND free_bikes_t_minus_1 >= 0
        AND NOT isnan(free_bikes_t_minus_2) AND free_bikes_t_minus_2 >= 0
        AND NOT isnan(free_bikes_t_minus_3) AND free_bikes_t_minus_3 >= 0
        AND hour_of_day BETWEEN 0 AND 23, false) AS valid
FROM vector_requests
UNION ALL
SELECT 'state', r.request_id, r.request_id IN (SELECT request_id FROM valid_state)
FROM resolved r"""
)

STATION_LOOKUP_SQL = "WITH" + RESOLVED_CTE + "\nSELECT request_id, station_id, found, latitude, longitude FROM looked_up"

HISTORY_LOOKUP_SQL = (
    "WITH"
    + LAGS_CTE
    + "\nSELECT request_id, CAST(lag AS INTEGER) AS lag, hour, free_bikes FROM lag_states WHERE free_bikes IS NOT NULL"
)

MISSING_LAG_HOURS_SQL = "WITH" + LAGS_CTE + "\nSELECT request_id, missing_hours FROM lag_pivot WHERE n_missing > 0"

POINT_IN_TIME_FEATURES_SQL = (
    "WITH"
    + LAGS_CTE
    + """
SELECT l.request_id, l.station_id, l.resolved_hour AS hour_timestamp, l.free_bikes_current, l.empty_slots_current,
    CAST(hour(l.resolved_hour) AS INTEGER) AS hour_of_day, dayofweek(l.resolved_hour) IN (0, 6) AS is_weekend,
    l.latitude, l.longitude, p.t1 AS free_bikes_t_minus_1, p.t2 AS free_bikes_t_minus_2, p.t3 AS free_bikes_t_minus_3,
    l.free_bikes_current - p.t1 AS delta_1h, l.free_bikes_current - p.t3 AS delta_3h
FROM looked_up l JOIN lag_pivot p ON l.request_id = p.request_id
WHERE p.n_missing = 0"""
)
