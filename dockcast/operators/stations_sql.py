"""Reference SQL (DuckDB dialect) for outages and station versions, used by the tests."""

from dockcast.operators.ingest_sql import RECORDS_CTE

# Time is cut at every reading and at the end of its hour; each kind's unbroken pieces are then joined.
SERVICE_LEVELS_SQL = """
WITH readings AS (
    SELECT DISTINCT station_id, timezone('UTC', "timestamp") AS t, free_bikes, empty_slots FROM availability_history
),
held AS (
    SELECT *, least(t + INTERVAL 1 HOUR, coalesce(lead(t) OVER (PARTITION BY station_id ORDER BY t), t + INTERVAL 1 HOUR)) AS u
    FROM readings
),
known AS (SELECT station_id, sum(epoch_us(u) - epoch_us(t)) / 1e6 AS known_seconds FROM held GROUP BY station_id),
kinds AS (
    SELECT station_id, 'no_bikes' AS kind, t, u FROM held WHERE free_bikes = 0
    UNION ALL SELECT station_id, 'no_docks', t, u FROM held WHERE empty_slots = 0
),
starts AS (
    SELECT a.*, count(*) FILTER (b.t IS NULL) OVER (PARTITION BY a.station_id, a.kind ORDER BY a.t) AS outage
    FROM kinds a LEFT JOIN kinds b ON a.station_id = b.station_id AND a.kind = b.kind AND a.t = b.u
),
outages AS (
    SELECT station_id, kind, min(t) AS s, (epoch_us(max(u)) - epoch_us(min(t))) / 1e6 AS seconds
    FROM starts GROUP BY station_id, kind, outage
),
totals AS (
    SELECT station_id, kind, count(*) AS outages, sum(seconds) AS outage_seconds, max(seconds) AS longest_seconds,
        first(s ORDER BY seconds DESC, s) AS longest_start
    FROM outages GROUP BY station_id, kind
)
SELECT k.station_id, n.kind, k.known_seconds, coalesce(t.outages, 0) AS outages, coalesce(t.outage_seconds, 0) AS outage_seconds,
    t.longest_seconds, t.longest_start
FROM known k CROSS JOIN (VALUES ('no_bikes'), ('no_docks')) n(kind)
LEFT JOIN totals t ON t.station_id = k.station_id AND t.kind = n.kind
"""

STATION_VERSIONS_SQL = (
    "WITH"
    + RECORDS_CTE
    + """,
fetches AS (
    SELECT DISTINCT ON (station_id, fetched_at) station_id, name, latitude, longitude, fetched_at AS valid_from
    FROM accepted ORDER BY station_id, fetched_at, snapshot_id DESC, position DESC
),
timeline AS (
    SELECT station_id, name, latitude, longitude, NULL AS valid_from FROM stations
    UNION ALL SELECT * FROM fetches
),
changes AS (
    SELECT *, row(name, latitude, longitude) AS place,
        lag(row(name, latitude, longitude)) OVER (PARTITION BY station_id ORDER BY valid_from NULLS FIRST) AS before
    FROM timeline
)
SELECT station_id, CAST(row_number() OVER w AS INTEGER) AS version, name, latitude, longitude, valid_from,
    lead(valid_from) OVER w AS valid_to
FROM changes WHERE before IS DISTINCT FROM place
WINDOW w AS (PARTITION BY station_id ORDER BY valid_from NULLS FIRST)
"""
)
