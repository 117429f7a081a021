"""DuckDB SQL equivalents of the dashboard map and chart queries."""

from wakeline.queries.shared_sql import (
    TIME_BUCKET,
    GRID_CELL,
    LATEST_REPORTS_CTE,
    STORED_TRACKS_CTE,
    seconds_between_sql,
)

_LIST_POSITION = (
    "row_number() OVER (ORDER BY ship_name NULLS FIRST, mmsi) AS list_position"
)

ACTIVE_VESSELS = f"WITH {STORED_TRACKS_CTE}, {LATEST_REPORTS_CTE} SELECT {_LIST_POSITION}, * FROM latest"

ACTIVE_BY_CATEGORY = (
    f"{ACTIVE_VESSELS} WHERE translate(ship_category, 'TANKER', 'tanker') = 'tanker'"
)

SEARCH_VESSELS = f"""
WITH {STORED_TRACKS_CTE}, {LATEST_REPORTS_CTE}
SELECT * FROM (SELECT unnest(['oR', '77', 'é']) AS search_text, * FROM latest)
WHERE contains(lower(ship_name), lower(search_text)) OR contains(mmsi::VARCHAR, search_text)"""

MAP_VIEW = f"""
WITH {STORED_TRACKS_CTE}, {LATEST_REPORTS_CTE}
SELECT * FROM latest
WHERE latitude BETWEEN 22 AND 28 AND longitude BETWEEN 53 AND 60 AND ship_category NOT IN ('Fishing', 'Other')"""

VESSEL_LOOKUP = f"""
WITH {STORED_TRACKS_CTE}, {LATEST_REPORTS_CTE},
requested AS (SELECT meta_data.mmsi AS mmsi FROM ais_messages UNION SELECT 999999999),
counts AS (SELECT mmsi, count(*) AS reports FROM stored GROUP BY ALL)
SELECT mmsi, reports IS NOT NULL AS is_found, coalesce(reports, 0) AS report_count, report_time AS last_seen,
    ship_name, latitude, longitude
FROM requested LEFT JOIN counts USING (mmsi) LEFT JOIN latest USING (mmsi) WHERE mmsi IS NOT NULL"""

LAST_SEEN = f"""
WITH {STORED_TRACKS_CTE}
SELECT mmsi, min(report_time) AS first_seen, max(report_time) AS last_seen, count(*) AS report_count,
    count(DISTINCT report_time::DATE) AS active_days,
    {seconds_between_sql("last_seen", "max(last_seen) OVER ()")} AS silent_seconds
FROM stored GROUP BY mmsi"""

VESSEL_HISTORY = f"""
WITH {STORED_TRACKS_CTE}
SELECT row_number() OVER (ORDER BY report_time) AS point_no, latitude, longitude, report_time, sog, cog, heading
FROM stored WHERE mmsi = (SELECT mmsi FROM stored GROUP BY mmsi ORDER BY count(*) DESC, mmsi LIMIT 1)"""

EXPORT_TRACK_HISTORIES = f"""
WITH {STORED_TRACKS_CTE}
SELECT mmsi, row_number() OVER (PARTITION BY mmsi ORDER BY report_time) AS point_no, latitude, longitude,
    strftime(report_time, '%Y-%m-%d %H:%M:%S') AS time_text, sog, cog, heading
FROM stored"""

FLEET_SUMMARY = """
SELECT count(*) AS report_count, count(DISTINCT mmsi) AS total_active_ships,
    round(avg(sog), 2) AS average_speed_overall
FROM tracks"""

VESSELS_BY_CATEGORY = "SELECT ship_category, count(DISTINCT mmsi) AS vessel_count FROM tracks GROUP BY ALL"

SPEED_BY_CATEGORY = """
SELECT ship_category, round(avg(sog), 2) AS avg_speed FROM tracks GROUP BY ALL HAVING count(sog) > 0"""

DENSITY_GRID = f"""
WITH {STORED_TRACKS_CTE}, {LATEST_REPORTS_CTE}
SELECT lat_min, lat_min + 2 AS lat_max, lon_min, lon_min + 2 AS lon_max, count(*) AS vessel_count
FROM (SELECT {GRID_CELL} FROM latest) GROUP BY ALL"""

TRAFFIC_TREND = f"""
WITH {STORED_TRACKS_CTE}
SELECT {TIME_BUCKET} AS bucket_start, strftime(bucket_start, '%Y-%m-%d %H:%-M:00') AS time_label,
    count(*) AS report_count
FROM stored GROUP BY bucket_start"""

FLEET_STATS = f"""
SELECT 'total_active_ships' AS section, 'all' AS label, total_active_ships::DOUBLE AS stat_value
FROM ({FLEET_SUMMARY})
UNION ALL SELECT 'average_speed_overall', 'all', average_speed_overall FROM ({FLEET_SUMMARY})
UNION ALL SELECT 'vessel_count_by_type', * FROM ({VESSELS_BY_CATEGORY})
UNION ALL SELECT 'avg_speed_by_type', * FROM ({SPEED_BY_CATEGORY})
UNION ALL SELECT 'density_grid', lat_min || ',' || lon_min, vessel_count FROM ({DENSITY_GRID})
UNION ALL SELECT 'traffic_trend', time_label, report_count FROM ({TRAFFIC_TREND})"""
