"""Reference SQL (DuckDB dialect) for the profile, split and persistence jobs, used by the tests."""

from dockcast.operators.features_sql import HOURLY_CTE, LABELLED_CTE

# Per-station measures in long form (measure, station_id, value).
MEASURES_CTE = (
    LABELLED_CTE
    + """,
summary AS (
    SELECT station_id, avg(free_bikes_current) AS mean_free_bikes,
        CAST(max(free_bikes_current + empty_slots_current) AS INTEGER) AS capacity, count(*) AS n
    FROM labelled GROUP BY station_id
),
measures AS (
    SELECT 'station_rows' AS measure, station_id, CAST(n AS DOUBLE) AS value FROM summary
    UNION ALL SELECT 'station_mean_free_bikes', station_id, mean_free_bikes FROM summary
    UNION ALL SELECT 'station_capacity', station_id, CAST(capacity AS DOUBLE) FROM summary
    UNION ALL SELECT 'station_active_days', station_id, CAST(count(DISTINCT CAST(hour_timestamp AS DATE)) AS DOUBLE)
        FROM windowed GROUP BY station_id
)"""
)

DATASET_OVERVIEW_SQL = (
    "WITH"
    + LABELLED_CTE
    + """
SELECT 'all' AS scope, count(*) AS rows, min(hour_timestamp) AS first_hour, max(hour_timestamp) AS last_hour,
    count(DISTINCT station_id) AS stations, count(DISTINCT hour_timestamp) AS hours FROM labelled
UNION ALL
SELECT 'window', count(*), min(hour_timestamp), max(hour_timestamp),
    count(DISTINCT station_id), count(DISTINCT hour_timestamp) FROM windowed"""
)

NULL_PROFILE_SQL = (
    "WITH"
    + LABELLED_CTE
    + """,
cols AS (
    UNPIVOT (
        SELECT
            CAST(station_id IS NULL AS INTEGER) AS station_id, CAST(hour_timestamp IS NULL AS INTEGER) AS hour_timestamp,
            CAST(free_bikes_current IS NULL AS INTEGER) AS free_bikes_current,
            CAST(empty_slots_current IS NULL AS INTEGER) AS empty_slots_current,
            CAST(latitude IS NULL AS INTEGER) AS latitude, CAST(longitude IS NULL AS INTEGER) AS longitude,
            CAST(hour_of_day IS NULL AS INTEGER) AS hour_of_day, CAST(day_of_week IS NULL AS INTEGER) AS day_of_week,
            CAST(is_weekend IS NULL AS INTEGER) AS is_weekend,
            CAST(free_bikes_next_hour IS NULL AS INTEGER) AS free_bikes_next_hour,
            CAST(free_bikes_t_minus_1 IS NULL AS INTEGER) AS free_bikes_t_minus_1,
            CAST(free_bikes_t_minus_2 IS NULL AS INTEGER) AS free_bikes_t_minus_2,
            CAST(free_bikes_t_minus_3 IS NULL AS INTEGER) AS free_bikes_t_minus_3,
            CAST(delta_1h IS NULL AS INTEGER) AS delta_1h, CAST(delta_3h IS NULL AS INTEGER) AS delta_3h,
            CAST((free_bikes_t_minus_1 IS NULL OR free_bikes_t_minus_2 IS NULL OR free_bikes_t_minus_3 IS NULL
                  OR delta_1h IS NULL OR delta_3h IS NULL) AS INTEGER) AS any_lag_or_delta
        FROM lagged
    ) ON COLUMNS(*) INTO NAME column_name VALUE is_null
)
SELECT column_name, CAST(sum(is_null) AS BIGINT) AS null_count, CAST(count(*) - sum(is_null) AS BIGINT) AS non_null_count
FROM cols GROUP BY column_name"""
)

OBSERVED_DAYS_SQL = "WITH" + LABELLED_CTE + "\nSELECT DISTINCT CAST(hour_timestamp AS DATE) AS day FROM labelled"

MISSING_DAYS_SQL = (
    "WITH"
    + LABELLED_CTE
    + """,
days AS (SELECT DISTINCT CAST(hour_timestamp AS DATE) AS day FROM labelled),
span AS (SELECT min(day) AS lo, max(day) AS hi FROM days)
SELECT CAST(d.day AS DATE) AS day
FROM span, generate_series(span.lo, span.hi, INTERVAL 1 DAY) AS d(day)
WHERE span.lo IS NOT NULL AND CAST(d.day AS DATE) NOT IN (SELECT day FROM days)"""
)

DAILY_COUNTS_SQL = (
    "WITH" + LABELLED_CTE + "\nSELECT CAST(hour_timestamp AS DATE) AS day, count(*) AS rows FROM labelled GROUP BY 1"
)

HOURLY_COUNTS_SQL = "WITH" + LABELLED_CTE + "\nSELECT hour_of_day, count(*) AS rows FROM labelled GROUP BY 1"

HOURLY_PROFILE_SQL = (
    "WITH"
    + LABELLED_CTE
    + """
SELECT hour_of_day, avg(free_bikes_current) AS mean_free_bikes_current,
    avg(free_bikes_next_hour) AS mean_free_bikes_next_hour
FROM labelled GROUP BY 1"""
)

WEEKEND_PROFILE_SQL = (
    "WITH"
    + LABELLED_CTE
    + """
SELECT is_weekend, hour_of_day, avg(free_bikes_current) AS mean_free_bikes_current,
    avg(free_bikes_next_hour) AS mean_free_bikes_next_hour
FROM labelled GROUP BY 1, 2"""
)

WEEKDAY_PROFILE_SQL = (
    "WITH"
    + LABELLED_CTE
    + """
SELECT day_of_week, hour_of_day,
    ['Sunday', 'Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday'][day_of_week + 1] AS day_name,
    CASE WHEN day_of_week IN (0, 6) THEN 'weekend' ELSE 'weekday' END AS day_type,
    avg(free_bikes_current) AS mean_free_bikes_current
FROM labelled GROUP BY 1, 2"""
)

CORRELATION_MATRIX_SQL = (
    "WITH"
    + MEASURES_CTE
    + """
SELECT 'current_vs_next' AS pair, count(*) AS n,
    CASE WHEN count(*) >= 2 AND stddev_samp(free_bikes_current) > 0 AND stddev_samp(free_bikes_next_hour) > 0
         THEN covar_samp(free_bikes_current, free_bikes_next_hour)
              / (stddev_samp(free_bikes_current) * stddev_samp(free_bikes_next_hour)) END AS pearson
FROM labelled
UNION ALL
SELECT 'capacity_vs_mean_bikes', count(*),
    CASE WHEN count(*) >= 2 AND stddev_samp(capacity) > 0 AND stddev_samp(mean_free_bikes) > 0
         THEN covar_samp(capacity, mean_free_bikes) / (stddev_samp(capacity) * stddev_samp(mean_free_bikes)) END
FROM summary"""
)

STATION_COVERAGE_SQL = "WITH" + LABELLED_CTE + "\nSELECT station_id, count(*) AS rows FROM labelled GROUP BY 1"

STATION_SUMMARY_SQL = "WITH" + MEASURES_CTE + "\nSELECT station_id, mean_free_bikes, capacity FROM summary"

STATION_ACTIVE_DAYS_SQL = (
    "WITH"
    + LABELLED_CTE
    + "\nSELECT station_id, count(DISTINCT CAST(hour_timestamp AS DATE)) AS active_days FROM windowed GROUP BY 1"
)

DESCRIBE_STATION_MEASURES_SQL = (
    "WITH"
    + MEASURES_CTE
    + """
SELECT measure, count(value) AS count, avg(value) AS mean,
    CASE WHEN count(value) >= 2 THEN stddev_samp(value) END AS std, min(value) AS min,
    quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
    max(value) AS max
FROM measures GROUP BY measure"""
)

HISTOGRAMS_SQL = (
    "WITH"
    + MEASURES_CTE
    + """,
vals AS (
    SELECT measure, value FROM measures WHERE measure <> 'station_active_days'
    UNION ALL SELECT 'free_bikes_next_hour', CAST(free_bikes_next_hour AS DOUBLE) FROM labelled
),
bounds AS (
    SELECT measure,
        CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
        CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi
    FROM vals GROUP BY measure
),
edges AS (
    SELECT measure, CAST(b AS INTEGER) AS bin, lo + (b - 1) * ((hi - lo) / 30) AS lower, lo + b * ((hi - lo) / 30) AS upper
    FROM bounds, range(1, 31) AS t(b)
),
placed AS (
    SELECT v.measure, e.bin
    FROM vals v JOIN edges e ON v.measure = e.measure
    WHERE v.value >= e.lower AND (v.value < e.upper OR e.bin = 30)
)
SELECT e.measure, e.bin, e.lower, e.upper, CAST(count(p.bin) AS BIGINT) AS count
FROM edges e LEFT JOIN placed p ON e.measure = p.measure AND e.bin = p.bin
GROUP BY e.measure, e.bin, e.lower, e.upper"""
)

TRANSITION_DENSITY_SQL = (
    "WITH"
    + LABELLED_CTE
    + "\nSELECT free_bikes_current, free_bikes_next_hour, count(*) AS rows FROM labelled GROUP BY 1, 2"
)

SPLIT_CTE = (
    LABELLED_CTE
    + """,
split_rows AS (
    SELECT *, CASE WHEN hour_timestamp < TIMESTAMP '2026-03-11 00:00:00' THEN 'train'
                   WHEN hour_timestamp < TIMESTAMP '2026-03-13 00:00:00' THEN 'val' ELSE 'test' END AS split
    FROM training
),
names AS (SELECT * FROM (VALUES ('train'), ('val'), ('test')) AS t(split))"""
)

CHRONOLOGICAL_SPLIT_SQL = (
    "WITH"
    + SPLIT_CTE
    + """
SELECT n.split, count(s.split) AS rows, min(s.hour_timestamp) AS first_hour, max(s.hour_timestamp) AS last_hour
FROM names n LEFT JOIN split_rows s ON n.split = s.split GROUP BY n.split"""
)

DEVELOPMENT_SET_SQL = (
    "WITH"
    + LABELLED_CTE
    + """
SELECT * FROM training WHERE hour_timestamp < TIMESTAMP '2026-03-13 00:00:00'"""
)

TIME_SERIES_FOLDS_SQL = (
    "WITH"
    + LABELLED_CTE
    + """,
dev AS (
    SELECT station_id, hour_timestamp,
        CAST(row_number() OVER (ORDER BY hour_timestamp, station_id) - 1 AS BIGINT) AS position
    FROM training WHERE hour_timestamp < TIMESTAMP '2026-03-13 00:00:00'
),
sized AS (SELECT count(*) AS n, count(*) // 4 AS t FROM dev)
SELECT station_id, hour_timestamp, position,
    CAST(CASE WHEN position >= n - 3 * t AND position < n - 2 * t THEN 1
              WHEN position >= n - 2 * t AND position < n - t THEN 2
              WHEN position >= n - t THEN 3 END AS INTEGER) AS validate_fold
FROM dev, sized"""
)

REGRESSION_METRICS_SQL = (
    "WITH"
    + SPLIT_CTE
    + """
SELECT n.split, count(s.split) AS rows,
    sqrt(avg(power(s.free_bikes_next_hour - s.free_bikes_current, 2))) AS rmse,
    avg(abs(s.free_bikes_next_hour - s.free_bikes_current)) AS mae,
    CASE WHEN count(s.split) = 0 THEN NULL
         WHEN var_pop(s.free_bikes_next_hour) > 0
            THEN 1 - sum(power(s.free_bikes_next_hour - s.free_bikes_current, 2))
                     / (var_pop(s.free_bikes_next_hour) * count(s.split))
         WHEN sum(power(s.free_bikes_next_hour - s.free_bikes_current, 2)) = 0 THEN 1.0 ELSE 0.0 END AS r2
FROM names n LEFT JOIN split_rows s ON n.split = s.split GROUP BY n.split"""
)

PERSISTENCE_BASELINE_SQL = (
    "WITH"
    + LABELLED_CTE
    + """,
val AS (
    SELECT * FROM windowed
    WHERE hour_timestamp >= TIMESTAMP '2026-03-11 00:00:00' AND hour_timestamp < TIMESTAMP '2026-03-13 00:00:00'
)
SELECT 'persistence' AS model_name, count(*) AS rows,
    sqrt(avg(power(free_bikes_next_hour - free_bikes_current, 2))) AS rmse,
    avg(abs(free_bikes_next_hour - free_bikes_current)) AS mae,
    CASE WHEN count(*) = 0 THEN NULL
         WHEN var_pop(free_bikes_next_hour) > 0
            THEN 1 - sum(power(free_bikes_next_hour - free_bikes_current, 2)) / (var_pop(free_bikes_next_hour) * count(*))
         WHEN sum(power(free_bikes_next_hour - free_bikes_current, 2)) = 0 THEN 1.0 ELSE 0.0 END AS r2
FROM val"""
)

# Consecutive hours of a station with a known dock total, where the total changes.
STATION_CAPACITY_CHANGES_SQL = (
    "WITH"
    + HOURLY_CTE
    + """,
known AS (
    SELECT station_id, hour_timestamp, free_bikes + empty_slots AS capacity
    FROM hourly WHERE free_bikes IS NOT NULL AND empty_slots IS NOT NULL
),
paired AS (
    SELECT station_id, hour_timestamp, capacity,
        LAG(hour_timestamp) OVER (PARTITION BY station_id ORDER BY hour_timestamp) AS previous_hour_timestamp,
        LAG(capacity) OVER (PARTITION BY station_id ORDER BY hour_timestamp) AS previous_capacity
    FROM known
)
SELECT station_id, hour_timestamp, previous_hour_timestamp,
    CAST(previous_capacity AS INTEGER) AS previous_capacity, CAST(capacity AS INTEGER) AS capacity,
    CAST(capacity - previous_capacity AS INTEGER) AS capacity_change,
    CAST(date_diff('hour', previous_hour_timestamp, hour_timestamp) AS INTEGER) AS hours_since_previous
FROM paired
WHERE previous_capacity IS NOT NULL AND capacity <> previous_capacity"""
)
