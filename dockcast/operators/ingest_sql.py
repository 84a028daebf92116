"""Reference SQL (DuckDB dialect) for feed ingestion, used by the tests.

Written with DuckDB's JSON functions (``json_type``, ``json_exists``) instead of a
VARIANT type: documents are checked by path type, records are addressed by array
index, and conflicts are resolved with ``DISTINCT ON`` over the arrival order
``(fetched_at, snapshot_id, position)``.
"""

from dockcast.operators.features_sql import LABELLED_CTE

# Distinct deliveries, their usability and records, each record mapped and classified.
RECORDS_CTE = """
distinct_docs AS (
    SELECT DISTINCT ON (snapshot_id) snapshot_id, network_id, timezone('UTC', fetched_at) AS fetched_at,
        source_file, CASE WHEN json_valid(payload) THEN payload END AS parsed, payload
    FROM snapshots
),
docs AS (
    SELECT snapshot_id, network_id, fetched_at, source_file, parsed AS payload,
        coalesce(json_type(parsed) = 'OBJECT' AND json_type(parsed, '$.network') = 'OBJECT'
                 AND json_type(parsed, '$.network.stations') = 'ARRAY', false) AS usable
    FROM distinct_docs
),
raw_records AS (
    SELECT d.snapshot_id, d.fetched_at, CAST(p.position AS INTEGER) AS position,
        json_extract(d.payload, '$.network.stations[' || p.position || ']') AS rec
    FROM docs d,
        LATERAL (SELECT unnest(range(CAST(json_array_length(d.payload, '$.network.stations') AS BIGINT))) AS position) p
    WHERE d.usable
),
typed AS (
    SELECT *,
        json_exists(rec, '$.id') AS has_id, json_exists(rec, '$.name') AS has_name,
        json_exists(rec, '$.latitude') AS has_lat, json_exists(rec, '$.longitude') AS has_lon,
        json_exists(rec, '$.timestamp') AS has_ts, json_exists(rec, '$.free_bikes') AS has_free,
        json_exists(rec, '$.empty_slots') AS has_empty,
        CASE WHEN json_type(rec, '$.id') = 'VARCHAR' THEN json_extract_string(rec, '$.id') END AS station_id,
        CASE WHEN json_type(rec, '$.name') = 'VARCHAR' THEN json_extract_string(rec, '$.name') END AS name,
        CASE WHEN json_type(rec, '$.latitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             THEN TRY_CAST(json_extract(rec, '$.latitude') AS DOUBLE) END AS latitude,
        CASE WHEN json_type(rec, '$.longitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             THEN TRY_CAST(json_extract(rec, '$.longitude') AS DOUBLE) END AS longitude,
        CASE WHEN json_type(rec, '$.free_bikes') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             THEN TRY_CAST(json_extract(rec, '$.free_bikes') AS DOUBLE) END AS free_d,
        CASE WHEN json_type(rec, '$.empty_slots') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             THEN TRY_CAST(json_extract(rec, '$.empty_slots') AS DOUBLE) END AS empty_d,
        CASE WHEN json_type(rec, '$.timestamp') = 'VARCHAR' THEN json_extract_string(rec, '$.timestamp') END AS ts_text
    FROM raw_records
),
ts_parts AS (
    SELECT *,
        coalesce(regexp_full_match(ts_text,
            '\\d{4}-\\d{2}-\\d{2}[T ]\\d{2}:\\d{2}(:\\d{2}(\\.\\d{1,6})?)?(Z|[+-]\\d{2}:\\d{2})?'), false) AS ts_shape,
        regexp_extract(ts_text, '^(\\d{4}-\\d{2}-\\d{2})[T ]', 1) AS d,
        regexp_extract(ts_text, '^\\d{4}-\\d{2}-\\d{2}[T ](\\d{2}:\\d{2}(:\\d{2}(\\.\\d{1,6})?)?)', 1) AS t,
        regexp_extract(ts_text, '([+-])(\\d{2}):(\\d{2})$', ['sign', 'hh', 'mm']) AS z
    FROM typed
),
mapped AS (
    SELECT snapshot_id, fetched_at, position, rec, station_id, name, latitude, longitude,
        CASE WHEN ts_shape AND TRY_CAST(substr(t, 1, 2) AS INTEGER) <= 23
                  AND (z.hh = '' OR (TRY_CAST(z.hh AS INTEGER) * 60 + TRY_CAST(z.mm AS INTEGER) <= 18 * 60
                                     AND TRY_CAST(z.mm AS INTEGER) <= 59))
             THEN TRY_CAST(d || ' ' || t AS TIMESTAMP)
                  - to_minutes(CASE WHEN z.hh = '' THEN 0
                                    ELSE (CASE WHEN z.sign = '-' THEN -1 ELSE 1 END)
                                         * (TRY_CAST(z.hh AS INTEGER) * 60 + TRY_CAST(z.mm AS INTEGER)) END)
        END AS "timestamp",
        CASE WHEN free_d = floor(free_d) AND free_d BETWEEN -2147483648 AND 2147483647
             THEN CAST(free_d AS INTEGER) END AS free_bikes,
        CASE WHEN empty_d = floor(empty_d) AND empty_d BETWEEN -2147483648 AND 2147483647
             THEN CAST(empty_d AS INTEGER) END AS empty_slots,
        has_id, has_name, has_lat, has_lon, has_ts, has_free, has_empty
    FROM ts_parts
),
classified AS (
    SELECT *,
        CASE WHEN NOT has_id THEN 'missing_key:id' WHEN NOT has_name THEN 'missing_key:name'
             WHEN NOT has_lat THEN 'missing_key:latitude' WHEN NOT has_lon THEN 'missing_key:longitude'
             WHEN NOT has_ts THEN 'missing_key:timestamp' WHEN NOT has_free THEN 'missing_key:free_bikes'
             WHEN NOT has_empty THEN 'missing_key:empty_slots' WHEN "timestamp" IS NULL THEN 'bad_timestamp'
        END AS error,
        coalesce(station_id <> '' AND name <> '' AND latitude IS NOT NULL AND longitude IS NOT NULL, false)
            AS valid_station,
        coalesce(station_id <> '' AND "timestamp" IS NOT NULL AND free_bikes BETWEEN 0 AND 32767
                 AND empty_slots BETWEEN 0 AND 32767, false) AS valid_observation
    FROM mapped
),
accepted AS (
    SELECT * FROM classified WHERE error IS NULL AND valid_station AND valid_observation
),
latest_station AS (
    SELECT DISTINCT ON (station_id) station_id, name, latitude, longitude
    FROM accepted ORDER BY station_id, fetched_at DESC, snapshot_id DESC, position DESC
),
new_stations AS (
    SELECT * FROM stations WHERE station_id NOT IN (SELECT station_id FROM latest_station)
    UNION ALL SELECT * FROM latest_station
),
stored AS (
    SELECT station_id, timezone('UTC', "timestamp") AS "timestamp", free_bikes, empty_slots FROM availability_history
),
first_reading AS (
    SELECT DISTINCT ON (station_id, "timestamp") station_id, "timestamp", free_bikes, empty_slots
    FROM accepted ORDER BY station_id, "timestamp", fetched_at, snapshot_id, position
),
added AS (
    SELECT f.* FROM first_reading f
    WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.station_id = f.station_id AND s."timestamp" = f."timestamp")
),
new_history AS (
    SELECT * FROM stored UNION ALL SELECT * FROM added
)"""

SNAPSHOT_SCAN_SQL = (
    "WITH"
    + RECORDS_CTE
    + """
SELECT snapshot_id, network_id, fetched_at, source_file,
    CASE WHEN usable THEN 'ok' ELSE 'bad_document' END AS status,
    CASE WHEN usable THEN CAST(json_array_length(payload, '$.network.stations') AS INTEGER) END AS n_records
FROM docs"""
)

MAP_STATION_RECORDS_SQL = (
    "WITH"
    + RECORDS_CTE
    + """
SELECT snapshot_id, position, station_id, name, latitude, longitude, "timestamp", free_bikes, empty_slots, error
FROM classified"""
)

PARSE_ISO_TIMESTAMP_SQL = (
    "WITH"
    + RECORDS_CTE
    + """
SELECT snapshot_id, position,
    CASE WHEN json_type(rec, '$.timestamp') = 'VARCHAR' THEN json_extract_string(rec, '$.timestamp')
         ELSE CAST(json_extract(rec, '$.timestamp') AS VARCHAR) END AS raw,
    "timestamp" AS parsed
FROM classified WHERE has_ts"""
)

VALIDATE_STATIONS_SQL = (
    "WITH" + RECORDS_CTE + "\nSELECT snapshot_id, position, station_id, valid_station FROM classified WHERE error IS NULL"
)

VALIDATE_OBSERVATIONS_SQL = (
    "WITH"
    + RECORDS_CTE
    + "\nSELECT snapshot_id, position, station_id, valid_observation FROM classified WHERE error IS NULL"
)

UPSERT_STATIONS_SQL = "WITH" + RECORDS_CTE + "\nSELECT station_id, name, latitude, longitude FROM new_stations"

APPEND_OBSERVATIONS_SQL = "WITH" + RECORDS_CTE + '\nSELECT station_id, "timestamp", free_bikes, empty_slots FROM new_history'

INGEST_SNAPSHOTS_SQL = (
    "WITH"
    + RECORDS_CTE
    + """
SELECT (SELECT count(*) FROM docs) AS documents,
    (SELECT count(*) FROM docs WHERE NOT usable) AS bad_documents,
    (SELECT count(*) FROM classified) AS raw_records,
    (SELECT count(*) FROM accepted) AS valid_records,
    (SELECT count(*) FROM classified) - (SELECT count(*) FROM accepted) AS invalid_records,
    (SELECT count(*) FROM new_stations) AS stations_total,
    (SELECT count(*) FROM added) AS observations_inserted"""
)

# The stream's final tables equal the batch ingest over every document.
STREAM_INGEST_SQL = APPEND_OBSERVATIONS_SQL

STREAM_HOURLY_STATE_SQL = (
    "WITH"
    + RECORDS_CTE
    + """
SELECT DISTINCT ON (station_id, date_trunc('hour', "timestamp"))
    station_id, date_trunc('hour', "timestamp") AS hour_timestamp, free_bikes, empty_slots
FROM new_history
ORDER BY station_id, date_trunc('hour', "timestamp"), "timestamp" DESC"""
)

# Training rows rebuilt over the ingested tables: the feature CTEs read the new tables
# through views named like the stored ones.
NIGHTLY_REFRESH_SQL = (
    "WITH"
    + RECORDS_CTE
    + ",\n"
    + LABELLED_CTE.replace("FROM availability_history", "FROM new_history")
    .replace("JOIN stations USING", "JOIN new_stations USING")
    .replace("timezone('UTC', \"timestamp\")", '"timestamp"')
    + "\nSELECT * "
    + "FROM training"
)
