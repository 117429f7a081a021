"""DuckDB SQL equivalents of the movement queries, using one window partition per vessel."""

from wakeline.queries.shared_sql import (
    TIME_BUCKET,
    TRACK_LEGS_CTES,
    STORED_TRACKS_CTE,
    distance_nm_sql,
    seconds_between_sql,
)

_TRACK = "PARTITION BY mmsi ORDER BY report_time"

TRACK_LEGS = f"""
WITH {TRACK_LEGS_CTES}
SELECT mmsi, prev_time AS start_time, report_time AS end_time, duration_seconds, distance_nm, implied_knots,
    is_jump
FROM legs"""

POSITION_SPIKES = f"""
WITH {TRACK_LEGS_CTES},
around AS (
    SELECT *, lead(is_jump) OVER ({_TRACK}) AS jumps_out, {distance_nm_sql("prev_", "next_")} AS bypass_nm FROM legs)
SELECT mmsi, report_time, latitude, longitude, distance_nm AS offset_nm
FROM around
WHERE is_jump AND jumps_out
    AND NOT (bypass_nm > 1 AND bypass_nm * 3600 / {seconds_between_sql("prev_time", "next_time")} > 50)"""

SHARED_MMSI_SUSPECTS = f"""
WITH {TRACK_LEGS_CTES}
SELECT mmsi, report_time::DATE AS report_date, count(*) AS leg_count, count(*) FILTER (is_jump) AS jump_count,
    max(distance_nm) FILTER (is_jump) AS max_jump_nm
FROM legs GROUP BY ALL HAVING jump_count >= 5 AND jump_count * 10 >= leg_count"""

REPORTING_GAPS = f"""
WITH {TRACK_LEGS_CTES},
gaps AS (
    SELECT mmsi, prev_time AS gap_start, report_time AS gap_end, duration_seconds AS gap_seconds,
        prev_latitude AS latitude, prev_longitude AS longitude, distance_nm
    FROM legs WHERE duration_seconds > 3600),
heard AS (
    SELECT DISTINCT report_time, count(*) OVER (ORDER BY report_time) AS through,
        rank() OVER (ORDER BY report_time) - 1 AS earlier
    FROM stored)
SELECT gaps.*, at_end.earlier - at_start.through AS reports_meanwhile
FROM gaps
JOIN heard at_start ON at_start.report_time = gap_start JOIN heard at_end ON at_end.report_time = gap_end"""

TRACK_SEGMENTS = f"""
WITH {TRACK_LEGS_CTES},
numbered AS (
    SELECT stored.*, CASE WHEN duration_seconds <= 21600 AND NOT is_jump THEN distance_nm ELSE 0 END AS sailed,
        count(*) FILTER (coalesce(duration_seconds > 21600, true)) OVER ({_TRACK}) AS segment_no
    FROM stored LEFT JOIN legs USING (mmsi, report_time))
SELECT mmsi, segment_no, min(report_time) AS start_time, max(report_time) AS end_time,
    arg_min(latitude, report_time) AS start_latitude, arg_min(longitude, report_time) AS start_longitude,
    arg_max(latitude, report_time) AS end_latitude, arg_max(longitude, report_time) AS end_longitude,
    count(*) AS report_count, sum(sailed) AS distance_nm, avg(sog) FILTER (sog < 102.3) AS avg_speed
FROM numbered GROUP BY ALL"""

VESSEL_STOPS = f"""
WITH {STORED_TRACKS_CTE},
marked AS (
    SELECT *, lag(sog) OVER track <= 0.5
        AND {seconds_between_sql("lag(report_time) OVER track", "report_time")} <= 3600 AS continues
    FROM stored WHERE sog < 102.3 WINDOW track AS ({_TRACK})),
numbered AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER ({_TRACK}) AS run FROM marked WHERE sog <= 0.5)
SELECT mmsi, min(report_time) AS start_time, max(report_time) AS end_time, count(*) AS report_count,
    median(latitude) AS latitude, median(longitude) AS longitude
FROM numbered GROUP BY mmsi, run HAVING {seconds_between_sql("start_time", "end_time")} >= 1800"""

VESSEL_IDENTITY_HISTORY = f"""
WITH {STORED_TRACKS_CTE},
named AS (SELECT * REPLACE (rtrim(ltrim(ship_name, ' '), ' @') AS ship_name) FROM stored),
numbered AS (
    SELECT *, row_number() OVER ({_TRACK})
        - row_number() OVER (PARTITION BY mmsi, ship_name, ship_category ORDER BY report_time) AS run
    FROM named WHERE ship_name <> '')
SELECT mmsi, min(report_time) AS valid_from,
    lead(valid_from) OVER (PARTITION BY mmsi ORDER BY valid_from) AS valid_to,
    ship_name, ship_category, count(*) AS report_count
FROM numbered GROUP BY mmsi, ship_name, ship_category, run"""

RESAMPLE_TRACKS = f"""
WITH {TRACK_LEGS_CTES},
marks AS (
    SELECT *, unnest(range(time_bucket(INTERVAL 10 MINUTE, prev_time) + INTERVAL 10 MINUTE, report_time,
        INTERVAL 10 MINUTE)) AS mark_time
    FROM legs WHERE duration_seconds <= 3600)
SELECT mmsi, report_time AS mark_time, latitude, longitude, false AS is_interpolated
FROM stored WHERE report_time = {TIME_BUCKET}
UNION ALL
SELECT mmsi, mark_time, prev_latitude + (latitude - prev_latitude) * part,
    prev_longitude + (longitude - prev_longitude) * part, true
FROM (SELECT *, {seconds_between_sql("prev_time", "mark_time")} / duration_seconds AS part FROM marks)"""

FLEET_PLAYBACK = f"""
WITH {STORED_TRACKS_CTE},
framed AS (
    SELECT *, unnest(range(report_time::DATE, report_time + INTERVAL 24 HOUR, INTERVAL 6 HOUR)) AS frame_time
    FROM stored)
SELECT frame_time, mmsi, report_time, ship_category, latitude, longitude, sog,
    {seconds_between_sql("report_time", "frame_time")} AS age_seconds
FROM framed WHERE frame_time >= report_time
QUALIFY report_time = max(report_time) OVER (PARTITION BY mmsi, frame_time)"""

STRAIT_CROSSINGS = f"""
WITH {TRACK_LEGS_CTES}
SELECT mmsi, prev_time AS before_time, report_time AS after_time,
    CASE WHEN prev_longitude < 56.5 THEN 'eastbound' ELSE 'westbound' END AS direction,
    prev_latitude + (latitude - prev_latitude) * ((56.5 - prev_longitude) / (longitude - prev_longitude))
        AS gate_latitude,
    ship_category
FROM legs
WHERE (prev_longitude < 56.5) <> (longitude < 56.5) AND duration_seconds <= 3600 AND NOT is_jump
    AND gate_latitude BETWEEN 26 AND 27"""

CELL_TRANSITIONS = f"""
WITH {TRACK_LEGS_CTES}
SELECT floor(prev_latitude * 4)::INT AS from_y, floor(prev_longitude * 4)::INT AS from_x,
    floor(latitude * 4)::INT AS to_y, floor(longitude * 4)::INT AS to_x,
    count(*) AS move_count, count(DISTINCT mmsi) AS vessel_count
FROM legs WHERE duration_seconds <= 3600 AND NOT is_jump AND (from_y <> to_y OR from_x <> to_x) GROUP BY ALL"""
