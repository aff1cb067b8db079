"""DuckDB statements that state the expected rows of the batch jobs.

Each constant reads the raw tables registered as views under their table names
(``bus_gps_raw``, ``air_quality_raw``, ..., ``zone_profile``, ``route_schedule``).
Every timestamp conversion names UTC, so the result does not depend on DuckDB's
time-zone setting.  They restate the decoding rules with
DuckDB's JSON functions: valid UTF-8, exactly one strict JSON object, each field
taken only when its JSON type is the declared one.  Tests compare every job that
has a statement with the statement's rows.

Jobs whose output carries an emission clock, approximate sketches, models and
live revisions have no statement here.
"""

from __future__ import annotations

from citystream.schemas import AIR_QUALITY, BUS_GPS, SMART_METERS, TRAFFIC_SIGNALS, Feed

_ISO_OFFSET = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})"
_ISO_PLAIN = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?"


def _field(name: str, kind: str) -> str:
    if kind == "string":
        return f"CASE WHEN json_type(j, '$.{name}') = 'VARCHAR' THEN j ->> '$.{name}' END AS {name}"
    if kind == "number":
        return f"CASE WHEN json_type(j, '$.{name}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (j ->> '$.{name}')::DOUBLE END AS {name}"
    return f"CASE WHEN json_type(j, '$.{name}') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j ->> '$.{name}' AS INTEGER) END AS {name}"


def parsed_cte(feed: Feed, name: str = "parsed", extra: tuple[tuple[str, str, str], ...] = ()) -> str:
    """``name``: one row per distinct record of the feed, with well_formed and typed fields."""
    fields = ",\n           ".join(
        [_field(n, k) for n, k in feed.fields]
        + [_field(p, k).replace(f" AS {p}", f" AS {n}") for n, p, k in extra]
    )
    return f"""{name}_records AS (
    SELECT DISTINCT topic, "key", "value", "partition", "offset", timezone('UTC', "timestamp") AS arrival_time,
           try(decode("value")) AS txt
    FROM {feed.table}
), {name}_objects AS (
    SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND NOT regexp_matches(txt, ':\\s*-?(NaN|Infinity)')
                        AND json_type(txt::JSON) = 'OBJECT' THEN txt::JSON END AS j
    FROM {name}_records
), {name}_fields AS (
    SELECT topic, "key", "partition", "offset", arrival_time, j IS NOT NULL AS well_formed,
           {fields},
           CASE WHEN json_type(j, '$.timestamp') = 'VARCHAR' THEN j ->> '$.timestamp' END AS event_text
    FROM {name}_objects
), {name} AS (
    SELECT *, CAST(timezone('UTC', try_cast(CASE
               WHEN regexp_full_match(event_text, '{_ISO_OFFSET}') THEN event_text
               WHEN regexp_full_match(event_text, '{_ISO_PLAIN}') THEN event_text || 'Z'
           END AS TIMESTAMPTZ)) AS TIMESTAMP) AS event_time
    FROM {name}_fields
)"""


def _decoded(feed: Feed, extra=()) -> str:
    cols = ", ".join(['"partition"', '"offset"', "arrival_time", *feed.columns, *[e[0] for e in extra], "event_text", "event_time"])
    return f"""{parsed_cte(feed, 'p', extra)}, decoded AS (
    SELECT {cols} FROM p WHERE well_formed
)"""


BUS = _decoded(BUS_GPS)
SIGNALS = _decoded(TRAFFIC_SIGNALS)
AIR = _decoded(AIR_QUALITY)
METERS = _decoded(SMART_METERS)
AIR_INTEGER_AQI = _decoded(AIR_QUALITY, (("aqi_integer", "aqi", "int"),))

_FIRST_DELIVERY = """, ranked AS (
    SELECT *, CASE WHEN {entity} IS NULL OR event_time IS NULL THEN 1 ELSE row_number() OVER (
        PARTITION BY {entity}, event_time ORDER BY arrival_time, "partition", "offset") END AS rn
    FROM decoded
)"""

BUS_GPS_DECODED = f"WITH {BUS} SELECT * FROM decoded"
TRAFFIC_SIGNALS_DECODED = f"WITH {SIGNALS} SELECT * FROM decoded"
AIR_QUALITY_DECODED = f"WITH {AIR} SELECT * FROM decoded"
SMART_METERS_DECODED = f"WITH {METERS} SELECT * FROM decoded"

VALID_AIR_QUALITY = f"""WITH {AIR}
SELECT * FROM decoded WHERE aqi IS NOT NULL AND pm25 IS NOT NULL AND aqi BETWEEN 0 AND 500"""

VALID_BUS_GPS = f"""WITH {BUS}
SELECT * FROM decoded WHERE lat BETWEEN 18.0 AND 19.0 AND lon BETWEEN 73.0 AND 74.0"""

NULL_METRIC_RECORDS = f"""WITH {AIR}
SELECT "partition", "offset", sensor_id, zone, aqi, pm25, event_time, 'NULL_METRIC_VALUE' AS error_reason
FROM decoded WHERE aqi IS NULL OR pm25 IS NULL"""

AQI_OUT_OF_RANGE = f"""WITH {AIR}
SELECT "partition", "offset", sensor_id, zone, aqi, event_time, 'OUT_OF_RANGE_AQI' AS error_reason
FROM decoded WHERE aqi IS NOT NULL AND pm25 IS NOT NULL AND (aqi < 0 OR aqi > 500)"""

GEOFENCE_VIOLATIONS = f"""WITH {BUS}
SELECT "partition", "offset", bus_id, route_id, lat, lon, event_time, 'IMPOSSIBLE_GEO_COORDINATES' AS error_reason
FROM decoded WHERE NOT (coalesce(lat, 0) BETWEEN 18.0 AND 19.0 AND coalesce(lon, 0) BETWEEN 73.0 AND 74.0)"""

SENSOR_FAULTS = f"""WITH {AIR}
SELECT "partition", "offset", sensor_id, zone, event_time,
       pm25 IS NULL AND pm10 IS NULL AND no2 IS NULL AND aqi IS NULL AS all_null
FROM decoded WHERE aqi IS NULL"""

TOPIC_DISPATCH = f"""WITH {parsed_cte(BUS_GPS, 'b')}, {parsed_cte(SMART_METERS, 'm')},
     {parsed_cte(TRAFFIC_SIGNALS, 't')}, {parsed_cte(AIR_QUALITY, 'a')}
SELECT topic, "partition", "offset", arrival_time, well_formed, bus_id AS entity_id FROM b
UNION ALL SELECT topic, "partition", "offset", arrival_time, well_formed, meter_id FROM m
UNION ALL SELECT topic, "partition", "offset", arrival_time, well_formed, junction_id FROM t
UNION ALL SELECT topic, "partition", "offset", arrival_time, well_formed, sensor_id FROM a"""

LATE_RECORDS = f"""WITH {parsed_cte(BUS_GPS, 'b')}, {parsed_cte(SMART_METERS, 'm')},
     {parsed_cte(TRAFFIC_SIGNALS, 't')}, {parsed_cte(AIR_QUALITY, 'a')},
all_records AS (
    SELECT topic, "partition", "offset", bus_id AS entity_id, event_time, arrival_time FROM b WHERE well_formed
    UNION ALL SELECT topic, "partition", "offset", meter_id, event_time, arrival_time FROM m WHERE well_formed
    UNION ALL SELECT topic, "partition", "offset", junction_id, event_time, arrival_time FROM t WHERE well_formed
    UNION ALL SELECT topic, "partition", "offset", sensor_id, event_time, arrival_time FROM a WHERE well_formed
)
SELECT *, (epoch_us(arrival_time) - epoch_us(event_time)) / 1e6 AS lag_seconds
FROM all_records
WHERE event_time IS NOT NULL AND (epoch_us(arrival_time) - epoch_us(event_time)) / 1e6 > 600"""

INGEST_LAG_STATS = f"""WITH {parsed_cte(BUS_GPS, 'b')}, {parsed_cte(SMART_METERS, 'm')},
     {parsed_cte(TRAFFIC_SIGNALS, 't')}, {parsed_cte(AIR_QUALITY, 'a')},
all_records AS (
    SELECT topic, arrival_time, well_formed, event_time FROM b
    UNION ALL SELECT topic, arrival_time, well_formed, event_time FROM m
    UNION ALL SELECT topic, arrival_time, well_formed, event_time FROM t
    UNION ALL SELECT topic, arrival_time, well_formed, event_time FROM a
), lags AS (
    SELECT *, CASE WHEN well_formed AND event_time IS NOT NULL
                   THEN (epoch_us(arrival_time) - epoch_us(event_time)) / 1e6 END AS lag
    FROM all_records
)
SELECT topic, date_trunc('hour', arrival_time) AS arrival_hour, count(*) AS records,
       count(*) FILTER (WHERE NOT well_formed) AS malformed,
       count(*) FILTER (WHERE well_formed AND event_time IS NULL) AS no_event_time,
       avg(lag) AS mean_lag_seconds, max(lag) AS max_lag_seconds, count(*) FILTER (WHERE lag > 60) AS over_60s
FROM lags GROUP BY ALL"""

BUS_STATUS_FEED = f"""WITH {BUS}
SELECT bus_id, route_id, lat, lon, CASE WHEN speed_kmh > 0 THEN 'MOVING' ELSE 'IDLE' END AS status,
       CAST(coalesce(occupancy_pct, 0) AS VARCHAR) || '%' AS occupancy
FROM decoded"""

BUS_POSITION_FEED = f"""WITH {BUS}
SELECT bus_id, lat, lon, speed_kmh AS speed, event_text AS updated_at FROM decoded"""

PRIORITY_SIGNAL_MONITOR = f"""WITH {SIGNALS}
SELECT junction_id, zone, avg_wait_sec, signal_phase, event_time, 'Force Green Phase' AS action
FROM decoded WHERE avg_wait_sec > 75 AND signal_phase = 'RED'"""

AQI_EMERGENCY_INCIDENTS = f"""WITH {AIR}
SELECT event_text AS "timestamp", 'AQI_EMERGENCY' AS incident_type, sensor_id AS entity_id, zone,
       'Hazardous air quality detected: AQI ' || CASE WHEN aqi = floor(aqi) THEN CAST(CAST(aqi AS BIGINT) AS VARCHAR)
                                                      ELSE CAST(aqi AS VARCHAR) END AS details
FROM decoded WHERE aqi > 300"""

_CURRENT_SCHEDULE = """current_schedule AS (
    SELECT route_id, route_name, scheduled_arrival_time, terminal, updated_at, versions FROM (
        SELECT *, row_number() OVER (PARTITION BY route_id ORDER BY updated_at DESC) AS rn,
               count(*) OVER (PARTITION BY route_id) AS versions
        FROM (SELECT DISTINCT route_id, route_name, scheduled_arrival_time, terminal, timezone('UTC', updated_at) AS updated_at
              FROM route_schedule)
    ) WHERE rn = 1
)"""

CURRENT_ROUTE_SCHEDULE = f"WITH {_CURRENT_SCHEDULE} SELECT * FROM current_schedule"

ENRICHED_GPS = f"""WITH {BUS}, {_CURRENT_SCHEDULE}
SELECT d.bus_id, d.route_id, s.route_name, d.lat, d.lon, d.speed_kmh, s.scheduled_arrival_time, s.terminal,
       d.event_text AS enriched_timestamp
FROM decoded d JOIN current_schedule s ON d.route_id = s.route_id"""

UNMAPPED_ROUTES = f"""WITH {BUS}
SELECT "partition", "offset", bus_id, route_id, event_time FROM decoded
WHERE route_id IS NULL OR route_id NOT IN (SELECT route_id FROM route_schedule WHERE route_id IS NOT NULL)"""

AQI_WITH_ZONE = f"""WITH {AIR}
SELECT d."partition", d."offset", d.sensor_id, d.zone, d.aqi, d.pm25, d.event_time, z.zone_name, z.population, z.number_schools
FROM decoded d JOIN (SELECT DISTINCT zone_id, zone_name, population, number_schools FROM zone_profile) z ON d.zone = z.zone_id"""

_STREAKS = """, ordered AS (
    SELECT *, coalesce(avg_wait_sec > 180, false) AS high FROM decoded WHERE event_time IS NOT NULL
), grouped AS (
    SELECT *, sum(CASE WHEN high THEN 0 ELSE 1 END) OVER (
        PARTITION BY junction_id ORDER BY event_time, "partition", "offset" ROWS UNBOUNDED PRECEDING) AS grp
    FROM ordered
), streaks AS (
    SELECT "partition", "offset", junction_id, zone, event_time, avg_wait_sec, event_text,
           CAST(CASE WHEN high THEN count(*) OVER (
               PARTITION BY junction_id, grp ORDER BY event_time, "partition", "offset" ROWS UNBOUNDED PRECEDING)
               - CASE WHEN grp > 0 THEN 1 ELSE 0 END ELSE 0 END AS INTEGER) AS streak
    FROM grouped
)"""

WAIT_STREAKS = f"""WITH {SIGNALS}{_STREAKS}
SELECT "partition", "offset", junction_id, zone, event_time, avg_wait_sec, streak FROM streaks"""

GRIDLOCK_INCIDENTS = f"""WITH {SIGNALS}{_STREAKS}
SELECT event_text AS "timestamp", 'TRAFFIC_GRIDLOCK' AS incident_type, junction_id AS entity_id, zone,
       'Gridlock detected: Wait time > 180s for ' || streak || ' consecutive cycles' AS details
FROM streaks WHERE streak >= 3"""

JUNCTION_GRIDLOCK_RANKING = f"""WITH {SIGNALS}{_STREAKS}, per_day AS (
    SELECT CAST(event_time AS DATE) AS day, junction_id, count(*) AS incidents, max(streak) AS longest_streak
    FROM streaks WHERE streak >= 3 AND junction_id IS NOT NULL GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY day ORDER BY incidents DESC, longest_streak DESC, junction_id) AS rank
    FROM per_day
)
SELECT day, CAST(rank AS INTEGER) AS rank, junction_id, incidents, longest_streak FROM ranked WHERE rank <= 10"""

GRIDLOCK_EPISODES = f"""WITH {SIGNALS}{_STREAKS}, runs AS (
    SELECT junction_id, min(event_time) AS episode_start, max(event_time) AS episode_end, max(streak) AS readings,
           max(avg_wait_sec) AS peak_wait_sec, first(zone ORDER BY event_time, "partition", "offset") FILTER (WHERE zone IS NOT NULL) AS zone
    FROM (SELECT *, count(*) FILTER (WHERE streak = 0) OVER (
              PARTITION BY junction_id ORDER BY event_time, "partition", "offset" ROWS UNBOUNDED PRECEDING) AS run
          FROM streaks)
    WHERE streak > 0 GROUP BY junction_id, run
)
SELECT junction_id, zone, episode_start, episode_end, CAST(readings AS INTEGER) AS readings,
       CAST(peak_wait_sec AS INTEGER) AS peak_wait_sec
FROM runs WHERE readings >= 3"""

LATEST_BUS_POSITIONS = f"""WITH {BUS}, ranked AS (
    SELECT *, row_number() OVER (PARTITION BY route_id, bus_id ORDER BY event_time DESC, "partition" DESC, "offset" DESC) AS rn,
           min(event_time) OVER (PARTITION BY route_id, bus_id) AS first_seen
    FROM decoded WHERE event_time IS NOT NULL
)
SELECT route_id, bus_id, lat, lon, event_time, first_seen, "partition", "offset" FROM ranked WHERE rn = 1"""

DEDUP_BUS_REPORTS = f"""WITH {BUS}{_FIRST_DELIVERY.format(entity='bus_id')}
SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1"""

DEDUP_METER_READINGS = f"""WITH {METERS}{_FIRST_DELIVERY.format(entity='meter_id')}
SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1"""

DURABLE_AIR_INGEST = f"""WITH {AIR}{_FIRST_DELIVERY.format(entity='sensor_id')}
SELECT "partition", "offset", arrival_time, sensor_id, zone, pm25, pm10, no2, aqi, event_time, aqi IS NULL AS is_fault
FROM ranked WHERE rn = 1"""

_WARD_WINDOWS = """, windowed AS (
    SELECT *, timezone('UTC', to_timestamp(floor(epoch(event_time) / 900) * 900)) AS ws FROM decoded WHERE event_time IS NOT NULL
), summary AS (
    SELECT strftime(ws, '%Y-%m-%d %H:%M:%S') AS window_start,
           strftime(ws + INTERVAL 15 MINUTE, '%Y-%m-%d %H:%M:%S') AS window_end,
           ward_id, sum(kwh_reading) AS total_kwh_consumed, avg(power_factor) AS avg_power_factor,
           max(voltage) AS peak_voltage, strftime(ws, '%Y-%m-%d') AS date
    FROM windowed GROUP BY ws, ward_id
)"""

WARD_ENERGY_SUMMARY = f"WITH {METERS}{_WARD_WINDOWS} SELECT * FROM summary"
WARD_ENERGY_ARCHIVE_BACKFILL = WARD_ENERGY_SUMMARY

WARD_PEAK_WINDOWS = f"""WITH {METERS}{_WARD_WINDOWS}, ranked AS (
    SELECT ward_id, date, row_number() OVER (PARTITION BY ward_id, date ORDER BY total_kwh_consumed DESC, window_start) AS rank,
           window_start, total_kwh_consumed
    FROM summary WHERE ward_id IS NOT NULL AND total_kwh_consumed IS NOT NULL
)
SELECT ward_id, date, CAST(rank AS INTEGER) AS rank, window_start, total_kwh_consumed FROM ranked WHERE rank <= 3"""

_ROLLING = """, shifted AS (
    SELECT zone, aqi_integer, timezone('UTC', to_timestamp(floor(epoch(event_time) / 300) * 300)) AS ws FROM decoded WHERE event_time IS NOT NULL
    UNION ALL
    SELECT zone, aqi_integer, timezone('UTC', to_timestamp(floor(epoch(event_time) / 300) * 300 - 300)) FROM decoded WHERE event_time IS NOT NULL
), rolling AS (
    SELECT ws AS window_start, ws + INTERVAL 10 MINUTE AS window_end, zone, count(*) AS readings, avg(aqi_integer) AS avg_aqi
    FROM shifted GROUP BY ws, zone
)"""

ZONE_ROLLING_AQI = f"WITH {AIR_INTEGER_AQI}{_ROLLING} SELECT * FROM rolling"

HEALTH_ADVISORIES = f"""WITH {AIR_INTEGER_AQI}{_ROLLING}
SELECT strftime(r.window_end, '%Y-%m-%d %H:%M:%S') AS alert_time, r.zone, r.avg_aqi AS rolling_avg_aqi,
       z.zone_name, z.population, z.number_schools,
       CASE WHEN r.avg_aqi > 200 THEN 'CRITICAL: Enact immediate indoor schooling protocol'
            ELSE 'WARNING: Restrict outdoor physical activity for vulnerable age groups' END AS health_advisory_text
FROM rolling r JOIN (SELECT DISTINCT zone_id, zone_name, population, number_schools FROM zone_profile) z ON r.zone = z.zone_id
WHERE r.avg_aqi > 150"""

SMOG_EPISODES = f"""WITH {AIR_INTEGER_AQI}{_ROLLING}, crit AS (
    SELECT *, epoch(window_start) - 300 * row_number() OVER (PARTITION BY zone ORDER BY window_start) AS island
    FROM rolling WHERE zone IS NOT NULL AND avg_aqi > 200
)
SELECT zone, min(window_start) AS episode_start, max(window_end) AS episode_end, count(*) AS windows,
       max(avg_aqi) AS peak_avg_aqi
FROM crit GROUP BY zone, island"""

CELL_AVG_SPEED = f"""WITH {BUS}, cells AS (
    SELECT timezone('UTC', to_timestamp(floor(epoch(event_time) / 60) * 60)) AS ws,
           'ZONE-' || regexp_replace(printf('%.2f', lat), '(\\.\\d)0$', '\\1') || '-'
                   || regexp_replace(printf('%.2f', lon), '(\\.\\d)0$', '\\1') AS cell, speed_kmh
    FROM decoded
    WHERE event_time IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND speed_kmh IS NOT NULL
)
SELECT ws AS window_start, ws + INTERVAL 60 SECOND AS window_end, cell, count(*) AS reports, avg(speed_kmh) AS avg_speed
FROM cells GROUP BY ws, cell"""

INGEST_THROUGHPUT = f"""WITH {parsed_cte(BUS_GPS, 'b')}, {parsed_cte(SMART_METERS, 'm')},
     {parsed_cte(TRAFFIC_SIGNALS, 't')}, {parsed_cte(AIR_QUALITY, 'a')},
all_records AS (
    SELECT arrival_time FROM b UNION ALL SELECT arrival_time FROM m
    UNION ALL SELECT arrival_time FROM t UNION ALL SELECT arrival_time FROM a
), per AS (
    SELECT timezone('UTC', to_timestamp(floor(epoch(arrival_time) / 5) * 5)) AS interval_start, count(*) AS records
    FROM all_records GROUP BY 1
), cum AS (
    SELECT *, sum(records) OVER (ORDER BY interval_start ROWS UNBOUNDED PRECEDING) AS cumulative_records,
           min(interval_start) OVER () AS first_start
    FROM per
)
SELECT interval_start, records, records / 5.0 AS rate_per_sec, CAST(cumulative_records AS BIGINT) AS cumulative_records,
       cumulative_records / (epoch(interval_start) + 5 - epoch(first_start)) AS mean_rate_per_sec
FROM cum"""

LATE_METER_READINGS = f"""WITH {METERS}, ordered AS (
    SELECT *, max(event_time) OVER (ORDER BY arrival_time, "partition", "offset"
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 10 MINUTE AS watermark
    FROM decoded WHERE event_time IS NOT NULL
)
SELECT "partition", "offset", meter_id, ward_id, event_time, arrival_time, watermark FROM ordered
WHERE watermark IS NOT NULL AND timezone('UTC', to_timestamp(floor(epoch(event_time) / 900) * 900 + 900)) <= watermark"""

JUNCTION_HOURLY_LOAD = f"""WITH {SIGNALS}
SELECT junction_id, date_trunc('hour', event_time) AS hour, count(*) AS readings, sum(vehicle_count) AS vehicles,
       avg(avg_wait_sec) AS avg_wait_sec,
       CASE WHEN count(signal_phase) > 0 THEN count(*) FILTER (WHERE signal_phase = 'RED') / count(signal_phase) END AS red_share
FROM decoded WHERE event_time IS NOT NULL GROUP BY ALL"""

SENSOR_HOURLY_HEALTH = f"""WITH {AIR}
SELECT sensor_id, date_trunc('hour', event_time) AS hour, count(*) AS readings,
       count(*) FILTER (WHERE aqi IS NULL OR pm25 IS NULL) AS faults,
       count(*) FILTER (WHERE aqi IS NOT NULL AND pm25 IS NOT NULL AND (aqi < 0 OR aqi > 500)) AS out_of_range,
       count(*) FILTER (WHERE aqi IS NULL OR pm25 IS NULL) / count(*) AS fault_share
FROM decoded WHERE event_time IS NOT NULL GROUP BY ALL"""

ZONE_DAILY_AQI_STATS = f"""WITH {AIR}
SELECT zone, CAST(event_time AS DATE) AS day, count(*) AS readings, count(DISTINCT sensor_id) AS sensors,
       min(aqi) AS min_aqi, max(aqi) AS max_aqi, avg(aqi) AS avg_aqi, count(*) FILTER (WHERE aqi > 300) AS over_300,
       avg(pm25) AS avg_pm25
FROM decoded
WHERE event_time IS NOT NULL AND aqi IS NOT NULL AND pm25 IS NOT NULL AND aqi BETWEEN 0 AND 500
GROUP BY ALL"""

WARD_DAILY_ENERGY = f"""WITH {METERS}{_FIRST_DELIVERY.format(entity='meter_id')}
SELECT ward_id, CAST(event_time AS DATE) AS day, count(*) AS readings, count(DISTINCT meter_id) AS meters,
       sum(kwh_reading) AS total_kwh, max(voltage) AS peak_voltage, avg(power_factor) AS avg_power_factor
FROM ranked WHERE rn = 1 AND event_time IS NOT NULL GROUP BY ALL"""

METER_DAILY_CONSUMPTION = f"""WITH {METERS}{_FIRST_DELIVERY.format(entity='meter_id')}
SELECT meter_id, CAST(event_time AS DATE) AS day, count(*) AS readings, sum(kwh_reading) AS total_kwh,
       max(kwh_reading) AS max_kwh, count(DISTINCT ward_id) AS wards
FROM ranked WHERE rn = 1 AND event_time IS NOT NULL AND meter_id IS NOT NULL GROUP BY ALL"""

VOLTAGE_SURGE_REPORT = f"""WITH {METERS}{_FIRST_DELIVERY.format(entity='meter_id')}
SELECT ward_id, date_trunc('hour', event_time) AS hour, count(*) AS surge_readings, count(DISTINCT meter_id) AS meters,
       max(voltage) AS max_voltage
FROM ranked WHERE rn = 1 AND event_time IS NOT NULL AND voltage > 240 GROUP BY ALL"""

ROUTE_HOURLY_OCCUPANCY = f"""WITH {BUS}{_FIRST_DELIVERY.format(entity='bus_id')}
SELECT route_id, date_trunc('hour', event_time) AS hour, count(*) AS reports, count(DISTINCT bus_id) AS buses,
       avg(occupancy_pct) AS avg_occupancy, count(*) FILTER (WHERE occupancy_pct >= 90) AS crowded
FROM ranked
WHERE rn = 1 AND event_time IS NOT NULL AND lat BETWEEN 18.0 AND 19.0 AND lon BETWEEN 73.0 AND 74.0
GROUP BY ALL"""

SLA_PROCESSOR = f"""WITH {parsed_cte(AIR_QUALITY, 'a')}, {parsed_cte(TRAFFIC_SIGNALS, 't')}, {parsed_cte(BUS_GPS, 'b')}
SELECT 'alerts.incidents' AS output_topic, sensor_id AS entity_id, event_time FROM a WHERE well_formed AND aqi > 300
UNION ALL
SELECT 'traffic_signals.control', junction_id, event_time FROM t WHERE well_formed AND avg_wait_sec > 90 AND signal_phase = 'RED'
UNION ALL
SELECT 'dashboard.bus-locations', bus_id, event_time FROM b WHERE well_formed"""

ADAPTIVE_SIGNAL_PROCESSOR = f"""WITH {parsed_cte(AIR_QUALITY, 'a')}, {parsed_cte(BUS_GPS, 'b')}, cells AS (
    SELECT timezone('UTC', to_timestamp(floor(epoch(event_time) / 60) * 60 + 60)) AS window_end,
           'ZONE-' || regexp_replace(printf('%.2f', lat), '(\\.\\d)0$', '\\1') || '-'
                   || regexp_replace(printf('%.2f', lon), '(\\.\\d)0$', '\\1') AS cell, speed_kmh
    FROM b
    WHERE well_formed AND event_time IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND speed_kmh IS NOT NULL
)
SELECT 'alerts.incidents' AS output_topic, sensor_id AS entity_id, event_time FROM a WHERE well_formed AND pm25 > 150.0
UNION ALL
SELECT 'dashboard.bus-locations', bus_id, event_time FROM b WHERE well_formed
UNION ALL
SELECT 'traffic.signals.control', cell, window_end FROM cells GROUP BY window_end, cell HAVING avg(speed_kmh) < 10.0"""

DLQ_DAILY_SUMMARY = f"""WITH {parsed_cte(AIR_QUALITY, 'a')}, {parsed_cte(BUS_GPS, 'b')}, letters AS (
    SELECT topic, "key", arrival_time,
           CASE WHEN NOT well_formed THEN 'INVALID_JSON_FORMAT'
                WHEN aqi IS NULL OR pm25 IS NULL THEN 'NULL_METRIC_VALUE'
                WHEN aqi < 0 OR aqi > 500 THEN 'OUT_OF_RANGE_AQI' END AS error_reason
    FROM a
    UNION ALL
    SELECT topic, "key", arrival_time,
           CASE WHEN NOT well_formed THEN 'INVALID_JSON_FORMAT'
                WHEN NOT (coalesce(lat, 0) BETWEEN 18.0 AND 19.0 AND coalesce(lon, 0) BETWEEN 73.0 AND 74.0)
                THEN 'IMPOSSIBLE_GEO_COORDINATES' END
    FROM b
)
SELECT topic AS original_topic, CAST(arrival_time AS DATE) AS arrival_date, error_reason, count(*) AS records,
       count(DISTINCT "key") AS distinct_keys
FROM letters WHERE error_reason IS NOT NULL GROUP BY ALL"""

_NEARBY = """, reports AS (
    SELECT * FROM decoded WHERE event_time IS NOT NULL
), states AS (
    SELECT *,
           lead(event_time) OVER w AS next_t, lead("partition") OVER w AS next_p, lead("offset") OVER w AS next_o,
           first_value(event_time) OVER w AS first_t, first_value("partition") OVER w AS first_p,
           first_value("offset") OVER w AS first_o
    FROM reports
    WINDOW w AS (PARTITION BY route_id, bus_id ORDER BY event_time, "partition", "offset"
                 ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
), pairs AS (
    SELECT r."partition", r."offset", s.bus_id AS partner, s.first_t, s.first_p, s.first_o,
           2 * 6371000.0 * atan2(sqrt(h), sqrt(1 - h)) AS dist
    FROM reports r JOIN states s
      ON r.route_id IS NOT DISTINCT FROM s.route_id AND r.bus_id IS DISTINCT FROM s.bus_id
     AND s.event_time <= r.event_time AND epoch_us(r.event_time) - epoch_us(s.event_time) < 120000000
     AND r.lat IS NOT NULL AND r.lon IS NOT NULL AND s.lat IS NOT NULL AND s.lon IS NOT NULL,
    LATERAL (SELECT pow(sin(radians(s.lat - r.lat) / 2), 2)
                    + cos(radians(r.lat)) * cos(radians(s.lat)) * pow(sin(radians(s.lon - r.lon) / 2), 2) AS h)
    WHERE (s.event_time, s."partition", s."offset") < (r.event_time, r."partition", r."offset")
      AND (s.next_t IS NULL OR (r.event_time, r."partition", r."offset") < (s.next_t, s.next_p, s.next_o))
), chosen AS (
    SELECT "partition", "offset", arg_min(partner, (first_t, first_p, first_o)) AS partner_bus_id,
           arg_min(dist, (first_t, first_p, first_o)) AS distance_m, count(*) > 0 AS matched
    FROM pairs WHERE dist <= 200 GROUP BY "partition", "offset"
), matches AS (
    SELECT r."partition", r."offset", r.route_id, r.bus_id, r.event_time, r.event_text,
           c.partner_bus_id, c.distance_m, coalesce(c.matched, false) AS matched
    FROM reports r LEFT JOIN chosen c USING ("partition", "offset")
), runs AS (
    SELECT *, count(*) FILTER (WHERE NOT matched) OVER (
        PARTITION BY route_id ORDER BY event_time, "partition", "offset" ROWS UNBOUNDED PRECEDING) AS run
    FROM matches
), timed AS (
    SELECT *, min(event_time) FILTER (WHERE matched) OVER (PARTITION BY route_id, run) AS timer_start FROM runs
), bunching AS (
    SELECT event_text AS "timestamp", 'BUS_BUNCHING' AS incident_type, route_id AS entity_id, 'TRANSIT_NET' AS zone,
           'Buses ' || coalesce(bus_id, 'null') || ' and ' || coalesce(partner_bus_id, 'null')
               || ' bunched under 200m for > 5 min.' AS details,
           event_time, bus_id, partner_bus_id
    FROM timed WHERE matched AND epoch_us(event_time) - epoch_us(timer_start) >= 300000000
)"""

NEARBY_BUS_MATCHES = f"""WITH {BUS}{_NEARBY}
SELECT "partition", "offset", route_id, bus_id, event_time, partner_bus_id, distance_m FROM matches"""

BUS_BUNCHING_INCIDENTS = f"""WITH {BUS}{_NEARBY}
SELECT "timestamp", incident_type, entity_id, zone, details FROM bunching"""

ROUTE_BUNCHING_SUMMARY = f"""WITH {BUS}{_NEARBY}
SELECT entity_id AS route_id, CAST(event_time AS DATE) AS day, count(*) AS incidents,
       count(DISTINCT least(bus_id, partner_bus_id) || chr(0) || greatest(bus_id, partner_bus_id)) AS bus_pairs,
       min(event_time) AS first_incident, max(event_time) AS last_incident
FROM bunching GROUP BY ALL"""

_INCIDENTS = f"""{parsed_cte(AIR_QUALITY, 'a')}, {parsed_cte(TRAFFIC_SIGNALS, 't')}, {parsed_cte(BUS_GPS, 'b')},
aqi_incidents AS (
    SELECT event_text AS "timestamp", 'AQI_EMERGENCY' AS incident_type, sensor_id AS entity_id, zone,
           'Hazardous air quality detected: AQI ' || CASE WHEN aqi = floor(aqi) THEN CAST(CAST(aqi AS BIGINT) AS VARCHAR)
                                                          ELSE CAST(aqi AS VARCHAR) END AS details, event_time
    FROM a WHERE well_formed AND aqi > 300
), decoded AS (
    SELECT "partition", "offset", junction_id, zone, avg_wait_sec, event_text, event_time FROM t WHERE well_formed
){_STREAKS}, grid_incidents AS (
    SELECT event_text AS "timestamp", 'TRAFFIC_GRIDLOCK' AS incident_type, junction_id AS entity_id, zone,
           'Gridlock detected: Wait time > 180s for ' || streak || ' consecutive cycles' AS details, event_time
    FROM streaks WHERE streak >= 3
), bus_decoded AS (
    SELECT "partition", "offset", route_id, bus_id, lat, lon, event_text, event_time FROM b WHERE well_formed
){_NEARBY.replace("FROM decoded WHERE event_time IS NOT NULL", "FROM bus_decoded WHERE event_time IS NOT NULL")},
incidents AS (
    SELECT * FROM aqi_incidents
    UNION ALL SELECT * FROM grid_incidents
    UNION ALL SELECT "timestamp", incident_type, entity_id, zone, details, event_time FROM bunching
)"""

INCIDENT_ENGINE = f"""WITH {_INCIDENTS}
SELECT "timestamp", incident_type, entity_id, zone, details FROM incidents"""

ZONE_INCIDENT_COUNTS = f"""WITH {_INCIDENTS}
SELECT date_trunc('hour', event_time) AS hour, zone, incident_type, count(*) AS incidents,
       count(DISTINCT entity_id) AS entities
FROM incidents WHERE event_time IS NOT NULL GROUP BY ALL"""

ZONE_PROFILE_LOAD = """SELECT DISTINCT zone_id, zone_name, population, number_schools FROM zone_profile"""

WARD_ENERGY_REVISIONS = f"""WITH {METERS}, partial AS (
    SELECT timezone('UTC', to_timestamp(floor(epoch(event_time) / 900) * 900)) AS ws, ward_id,
           timezone('UTC', to_timestamp(floor(epoch(arrival_time) / 60) * 60 + 60)) AS revision_time,
           count(*) AS n, sum(kwh_reading) AS kwh, count(kwh_reading) AS kwh_n, sum(power_factor) AS pf,
           count(power_factor) AS pf_n, max(voltage) AS v
    FROM decoded WHERE event_time IS NOT NULL GROUP BY ALL
), running AS (
    SELECT ws, ward_id, revision_time,
           sum(n) OVER w AS readings, sum(kwh) OVER w AS kwh, sum(kwh_n) OVER w AS kwh_n,
           sum(pf) OVER w AS pf, sum(pf_n) OVER w AS pf_n, max(v) OVER w AS peak_voltage
    FROM partial
    WINDOW w AS (PARTITION BY ws, ward_id ORDER BY revision_time ROWS UNBOUNDED PRECEDING)
)
SELECT strftime(ws, '%Y-%m-%d %H:%M:%S') AS window_start, strftime(ws + INTERVAL 15 MINUTE, '%Y-%m-%d %H:%M:%S') AS window_end,
       ward_id, revision_time, CAST(readings AS BIGINT) AS readings,
       CASE WHEN kwh_n > 0 THEN kwh END AS total_kwh_consumed,
       CASE WHEN pf_n > 0 THEN pf / pf_n END AS avg_power_factor, peak_voltage
FROM running"""

ZONE_AQI_PERCENTILES_APPROX = f"""WITH {AIR}, valid AS (
    SELECT zone, date_trunc('hour', event_time) AS hour, aqi FROM decoded
    WHERE event_time IS NOT NULL AND aqi IS NOT NULL AND pm25 IS NOT NULL AND aqi BETWEEN 0 AND 500
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY zone, hour ORDER BY aqi) AS rn, count(*) OVER (PARTITION BY zone, hour) AS n
    FROM valid
)
SELECT zone, hour, max(n) AS readings,
       max(aqi) FILTER (WHERE rn = ceil(0.5 * n)) AS p50_aqi, max(aqi) FILTER (WHERE rn = ceil(0.95 * n)) AS p95_aqi
FROM ranked GROUP BY zone, hour"""

JUNCTION_WAIT_PERCENTILES_APPROX = f"""WITH {SIGNALS}, ranked AS (
    SELECT junction_id, CAST(event_time AS DATE) AS day, avg_wait_sec,
           row_number() OVER (PARTITION BY junction_id, CAST(event_time AS DATE) ORDER BY avg_wait_sec) AS rn,
           count(*) OVER (PARTITION BY junction_id, CAST(event_time AS DATE)) AS n
    FROM decoded WHERE event_time IS NOT NULL AND avg_wait_sec IS NOT NULL
)
SELECT junction_id, day, max(n) AS readings, max(avg_wait_sec) FILTER (WHERE rn = ceil(0.9 * n)) AS p90_wait_sec
FROM ranked GROUP BY junction_id, day"""

STATEMENTS: dict[str, str] = {
    "bus_gps_decoded": BUS_GPS_DECODED,
    "traffic_signals_decoded": TRAFFIC_SIGNALS_DECODED,
    "air_quality_decoded": AIR_QUALITY_DECODED,
    "smart_meters_decoded": SMART_METERS_DECODED,
    "topic_dispatch": TOPIC_DISPATCH,
    "current_route_schedule": CURRENT_ROUTE_SCHEDULE,
    "valid_air_quality": VALID_AIR_QUALITY,
    "valid_bus_gps": VALID_BUS_GPS,
    "null_metric_records": NULL_METRIC_RECORDS,
    "aqi_out_of_range": AQI_OUT_OF_RANGE,
    "geofence_violations": GEOFENCE_VIOLATIONS,
    "sensor_faults": SENSOR_FAULTS,
    "late_records": LATE_RECORDS,
    "ingest_lag_stats": INGEST_LAG_STATS,
    "ingest_throughput": INGEST_THROUGHPUT,
    "bus_status_feed": BUS_STATUS_FEED,
    "bus_position_feed": BUS_POSITION_FEED,
    "priority_signal_monitor": PRIORITY_SIGNAL_MONITOR,
    "aqi_emergency_incidents": AQI_EMERGENCY_INCIDENTS,
    "enriched_gps": ENRICHED_GPS,
    "unmapped_routes": UNMAPPED_ROUTES,
    "aqi_with_zone": AQI_WITH_ZONE,
    "wait_streaks": WAIT_STREAKS,
    "gridlock_incidents": GRIDLOCK_INCIDENTS,
    "junction_gridlock_ranking": JUNCTION_GRIDLOCK_RANKING,
    "latest_bus_positions": LATEST_BUS_POSITIONS,
    "dedup_bus_reports": DEDUP_BUS_REPORTS,
    "dedup_meter_readings": DEDUP_METER_READINGS,
    "durable_air_ingest": DURABLE_AIR_INGEST,
    "ward_energy_summary": WARD_ENERGY_SUMMARY,
    "ward_energy_archive_backfill": WARD_ENERGY_ARCHIVE_BACKFILL,
    "ward_peak_windows": WARD_PEAK_WINDOWS,
    "zone_rolling_aqi": ZONE_ROLLING_AQI,
    "health_advisories": HEALTH_ADVISORIES,
    "smog_episodes": SMOG_EPISODES,
    "cell_avg_speed": CELL_AVG_SPEED,
    "late_meter_readings": LATE_METER_READINGS,
    "junction_hourly_load": JUNCTION_HOURLY_LOAD,
    "sensor_hourly_health": SENSOR_HOURLY_HEALTH,
    "zone_daily_aqi_stats": ZONE_DAILY_AQI_STATS,
    "ward_daily_energy": WARD_DAILY_ENERGY,
    "meter_daily_consumption": METER_DAILY_CONSUMPTION,
    "route_hourly_occupancy": ROUTE_HOURLY_OCCUPANCY,
    "gridlock_episodes": GRIDLOCK_EPISODES,
    "voltage_surge_report": VOLTAGE_SURGE_REPORT,
    "sla_processor": SLA_PROCESSOR,
    "adaptive_signal_processor": ADAPTIVE_SIGNAL_PROCESSOR,
    "dlq_daily_summary": DLQ_DAILY_SUMMARY,
    "nearby_bus_matches": NEARBY_BUS_MATCHES,
    "bus_bunching_incidents": BUS_BUNCHING_INCIDENTS,
    "route_bunching_summary": ROUTE_BUNCHING_SUMMARY,
    "incident_engine": INCIDENT_ENGINE,
    "zone_incident_counts": ZONE_INCIDENT_COUNTS,
    "zone_profile_load": ZONE_PROFILE_LOAD,
    "ward_energy_revisions": WARD_ENERGY_REVISIONS,
    "zone_aqi_percentiles_approx": ZONE_AQI_PERCENTILES_APPROX,
    "junction_wait_percentiles_approx": JUNCTION_WAIT_PERCENTILES_APPROX,
}
