"""Reference SQL (DuckDB dialect) for the feature chain, used by the tests as an oracle.

Each statement runs over views named after the stored tables. Joins state what the
DataFrame code does with windows: a label is the reading found exactly one hour later, and
a lag is the row numbered one, two or three lower. Times are naive UTC throughout.
"""

# What each station last reported in each hour.
HOURLY_CTE = """
hourly AS (
    SELECT station_id, hour_timestamp, unnest(latest)
    FROM (
        SELECT station_id, date_trunc('hour', timezone('UTC', "timestamp")) AS hour_timestamp,
            arg_max({free_bikes: free_bikes, empty_slots: empty_slots}, "timestamp") AS latest
        FROM availability_history GROUP BY ALL
    )
)"""

# Day numbers run from Sunday, 0, to Saturday, 6.
CALENDAR = """
    CAST(extract('hour' FROM hour_timestamp) AS INTEGER) AS hour_of_day,
    CAST(extract('dow' FROM hour_timestamp) AS INTEGER) AS day_of_week,
    extract('isodow' FROM hour_timestamp) >= 6 AS is_weekend"""

LABELLED_ONLY = (
    HOURLY_CTE
    + f""",
pairs AS (
    SELECT now.station_id, now.hour_timestamp, now.free_bikes AS free_bikes_current, now.empty_slots AS empty_slots_current,
        soon.free_bikes AS free_bikes_next_hour
    FROM hourly now JOIN hourly soon ON soon.station_id = now.station_id AND soon.hour_timestamp = now.hour_timestamp + INTERVAL 1 HOUR
    WHERE soon.free_bikes IS NOT NULL
),
labelled AS (
    SELECT station_id, hour_timestamp, free_bikes_current, empty_slots_current, latitude, longitude, {CALENDAR}, free_bikes_next_hour
    FROM pairs JOIN stations USING (station_id)
)"""
)

LABELLED_CTE = (
    LABELLED_ONLY
    + """,
windowed AS (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY hour_timestamp) AS place
    FROM labelled WHERE hour_timestamp >= '2026-01-01' AND hour_timestamp < '2026-03-16'
),
past AS (
    SELECT later.station_id, later.place,
        CAST(max(earlier.free_bikes_current) FILTER (later.place - earlier.place = 1) AS DOUBLE) AS free_bikes_t_minus_1,
        CAST(max(earlier.free_bikes_current) FILTER (later.place - earlier.place = 2) AS DOUBLE) AS free_bikes_t_minus_2,
        CAST(max(earlier.free_bikes_current) FILTER (later.place - earlier.place = 3) AS DOUBLE) AS free_bikes_t_minus_3
    FROM windowed later JOIN (SELECT station_id, place, free_bikes_current FROM windowed) earlier
        ON earlier.station_id = later.station_id AND earlier.place BETWEEN later.place - 3 AND later.place
    GROUP BY ALL
),
lagged AS (
    SELECT windowed.*, past.* EXCLUDE (station_id, place),
        free_bikes_current - free_bikes_t_minus_1 AS delta_1h, free_bikes_current - free_bikes_t_minus_3 AS delta_3h
    FROM windowed JOIN past USING (station_id, place)
),
training AS (
    SELECT * EXCLUDE place FROM lagged
    WHERE delta_1h IS NOT NULL AND free_bikes_t_minus_2 IS NOT NULL AND delta_3h IS NOT NULL
)"""
)

TABLE_SCAN_SQL = """
SELECT station_id, timezone('UTC', "timestamp") AS "timestamp", free_bikes, empty_slots
FROM availability_history
"""

INTEGRITY_CHECK_SQL = """
WITH keyed AS (
    SELECT station_id, "timestamp", count(*) AS n FROM availability_history
    WHERE station_id IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY ALL
),
ids AS (
    SELECT station_id, count(*) AS n FROM stations WHERE station_id IS NOT NULL GROUP BY ALL
)
SELECT 'stations_pk' AS constraint_name, CAST(coalesce((SELECT sum(n) FROM ids WHERE n > 1), 0) AS BIGINT) AS violations
UNION ALL SELECT 'stations_not_null', (SELECT count(*) FROM stations
    WHERE station_id IS NULL OR name IS NULL OR latitude IS NULL OR longitude IS NULL)
UNION ALL SELECT 'history_pk', CAST(coalesce((SELECT sum(n) FROM keyed WHERE n > 1), 0) AS BIGINT)
UNION ALL SELECT 'history_not_null', (SELECT count(*) FROM availability_history
    WHERE station_id IS NULL OR "timestamp" IS NULL OR free_bikes IS NULL OR empty_slots IS NULL)
UNION ALL SELECT 'free_bikes_nonnegative', (SELECT count(*) FROM availability_history WHERE free_bikes < 0)
UNION ALL SELECT 'empty_slots_nonnegative', (SELECT count(*) FROM availability_history WHERE empty_slots < 0)
UNION ALL SELECT 'smallint_range', (SELECT count(*) FROM availability_history
    WHERE free_bikes > 32767 OR empty_slots > 32767)
UNION ALL SELECT 'history_fk', (SELECT count(*) FROM availability_history h
    WHERE h.station_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stations s WHERE s.station_id = h.station_id))
"""

HOURLY_STATE_SQL = f"WITH {HOURLY_CTE} SELECT * FROM hourly"

ENRICH_LOCATION_SQL = f"WITH {HOURLY_CTE} SELECT hourly.*, latitude, longitude FROM hourly JOIN stations USING (station_id)"

CALENDAR_FEATURES_SQL = f"WITH {HOURLY_CTE} SELECT station_id, hour_timestamp, {CALENDAR} FROM hourly SEMI JOIN stations USING (station_id)"

LEAD_TARGET_SQL = f"""WITH {HOURLY_CTE}
SELECT now.station_id, now.hour_timestamp, now.free_bikes, soon.hour_timestamp AS next_hour_timestamp, soon.free_bikes AS free_bikes_next
FROM (FROM hourly SEMI JOIN stations USING (station_id)) now
ASOF LEFT JOIN hourly soon ON now.station_id = soon.station_id AND now.hour_timestamp < soon.hour_timestamp
"""

LABELLED_DATASET_SQL = f"WITH {LABELLED_ONLY} SELECT * FROM labelled"

CONTINUOUS_WINDOW_SQL = f"WITH {LABELLED_CTE} SELECT * EXCLUDE place FROM windowed"

LAG_FEATURES_SQL = f"""WITH {LABELLED_CTE}
SELECT station_id, hour_timestamp, free_bikes_current, free_bikes_t_minus_1, free_bikes_t_minus_2, free_bikes_t_minus_3 FROM lagged
"""

DELTA_FEATURES_SQL = f"WITH {LABELLED_CTE} SELECT station_id, hour_timestamp, delta_1h, delta_3h FROM lagged"

CAPACITY_FEATURE_SQL = f"WITH {LABELLED_ONLY} SELECT station_id, hour_timestamp, free_bikes_current + empty_slots_current AS capacity FROM labelled"

TRAINING_DATASET_SQL = f"WITH {LABELLED_CTE} SELECT * FROM training"

# The served feature set as an ordered array, and the target.
FEATURE_MATRIX_SQL = f"""
SELECT station_id, hour_timestamp,
    list_transform([free_bikes_current, empty_slots_current, hour_of_day, CAST(is_weekend AS INTEGER), latitude, longitude,
        free_bikes_t_minus_1, free_bikes_t_minus_2, free_bikes_t_minus_3, delta_1h, delta_3h], lambda x: CAST(x AS DOUBLE)) AS features,
    CAST(free_bikes_next_hour AS DOUBLE) AS label
FROM ({TRAINING_DATASET_SQL})
"""

TRAINING_SERVING_SKEW_SQL = f"""
SELECT t.station_id, k.lag::INT AS lag, count(*) AS rows, count(*) - count(s.free_bikes) AS missing,
    count(*) FILTER (s.free_bikes <> trained) AS differing, avg(abs(trained - s.free_bikes)) AS mean_abs_difference
FROM ({TRAINING_DATASET_SQL.strip().rstrip(";")}) t
CROSS JOIN (VALUES (1), (2), (3)) k(lag)
CROSS JOIN LATERAL (SELECT CASE k.lag WHEN 1 THEN t.free_bikes_t_minus_1 WHEN 2 THEN t.free_bikes_t_minus_2 ELSE t.free_bikes_t_minus_3 END AS trained)
LEFT JOIN ({HOURLY_STATE_SQL.strip().rstrip(";")}) s ON s.station_id = t.station_id AND s.hour_timestamp = t.hour_timestamp - to_hours(k.lag)
GROUP BY t.station_id, k.lag
"""
