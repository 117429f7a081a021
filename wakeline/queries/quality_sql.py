"""DuckDB SQL for the data quality queries."""

from wakeline.queries.shared_sql import STORED_TRACKS_CTE

_SHAPE = r"regexp_replace(time_text, '[0-9]', '0', 'g')"
_IS_MALFORMED = f"{_SHAPE} IS DISTINCT FROM '0000-00-00 00:00:00'"
_IS_ALLOWED = (
    "coalesce(ship_category IN ('Cargo', 'Tanker', 'Fishing', 'Other'), false)"
)

_CHECKS = f"""
checks(check_name, violations) AS (
    SELECT 'non_empty', (count(*) = 0)::BIGINT FROM audited
    UNION ALL SELECT 'bounds', count(*) FROM audited
        WHERE latitude NOT BETWEEN 12 AND 28 OR longitude NOT BETWEEN 50 AND 65
    UNION ALL SELECT 'unique_key', count(*)
        FROM (SELECT 1 FROM audited GROUP BY mmsi, time_text HAVING count(*) > 1)
    UNION ALL SELECT 'time_format', count(*) FROM audited WHERE {_IS_MALFORMED}
    UNION ALL SELECT 'categories', count(*)
        FROM (SELECT DISTINCT ship_category FROM audited) WHERE NOT {_IS_ALLOWED})
SELECT *, violations = 0 AS passed
FROM (FROM checks UNION ALL SELECT 'overall', count(*) FROM checks WHERE violations > 0)
WHERE check_name IN ('non_empty', 'overall') OR EXISTS (FROM audited)"""

AUDIT_TRACKS = f"WITH audited AS (FROM unchecked_tracks), {_CHECKS}"

_TRACKS_AS_TEXT = f"WITH {STORED_TRACKS_CTE} SELECT *, strftime(report_time, '%Y-%m-%d %H:%M:%S') AS time_text FROM stored"

AUDIT_STORE = f"WITH audited AS ({_TRACKS_AS_TEXT}), {_CHECKS}"

_EVIDENCE = f"""
listed(section, item, item_count) AS (
    SELECT 'check', check_name, violations FROM (WITH {_CHECKS})
    UNION ALL SELECT 'bad_time', time_text, count(*) FROM audited WHERE {_IS_MALFORMED} GROUP BY time_text
    UNION ALL SELECT 'bad_category', ship_category, count(*) FROM audited
        WHERE NOT {_IS_ALLOWED} GROUP BY ship_category)
SELECT section, row_number() OVER (PARTITION BY section ORDER BY item) AS item_no, item, item_count
FROM listed QUALIFY section <> 'bad_time' OR item_no <= 5
UNION ALL BY NAME
SELECT 'sample' AS section, time_text AS item, count(*) OVER () AS item_count,
    row_number() OVER (ORDER BY mmsi, time_text, ship_name, ship_category, latitude, longitude) AS item_no,
    mmsi, ship_name, ship_category, latitude, longitude
FROM audited QUALIFY item_no <= 5"""

AUDIT_WITH_EVIDENCE = f"""
SELECT 'tracks' AS table_name, * FROM (WITH audited AS ({_TRACKS_AS_TEXT}), {_EVIDENCE})
UNION ALL SELECT 'unchecked_tracks', * FROM (WITH audited AS (FROM unchecked_tracks), {_EVIDENCE})"""

DUPLICATE_KEYS = """
SELECT mmsi, time_text, count(*) AS row_count,
    count(DISTINCT (ship_name, ship_category, latitude, longitude, sog, cog, heading)) AS variant_count
FROM unchecked_tracks GROUP BY ALL HAVING row_count > 1"""

MALFORMED_TIMESTAMPS = f"""
SELECT DISTINCT row_id, time_text, {_SHAPE} AS time_shape, count(*) OVER (PARTITION BY time_shape) AS shape_rows
FROM unchecked_tracks WHERE {_IS_MALFORMED}
QUALIFY dense_rank() OVER (PARTITION BY time_shape ORDER BY row_id) <= 5"""

CATEGORY_VALUES = f"""
SELECT ship_category, count(*) AS row_count, count(DISTINCT mmsi) AS vessel_count, {_IS_ALLOWED} AS is_allowed
FROM unchecked_tracks GROUP BY ship_category"""

SAMPLE_TRACKS = f"""
WITH {STORED_TRACKS_CTE}
SELECT mmsi, ship_name, ship_category, latitude, longitude, report_time, count(*) OVER () AS total_rows
FROM stored ORDER BY mmsi, report_time LIMIT 5"""

TELEMETRY_QUALITY = """
WITH readings(mmsi, field_name, reading, unavailable, upper_limit) AS (
    SELECT mmsi, 'sog', sog, 102.3::DOUBLE, 102.3::DOUBLE FROM tracks
    UNION ALL SELECT mmsi, 'cog', cog, 360, 360 FROM tracks
    UNION ALL SELECT mmsi, 'heading', heading, 511, 360 FROM tracks)
SELECT mmsi, field_name, count(*) FILTER (reading IS NULL) AS null_count,
    count(*) FILTER (reading = unavailable) AS unavailable_count,
    count(*) FILTER (reading <> unavailable AND (reading < 0 OR reading >= upper_limit)) AS invalid_count,
    count(*) FILTER (reading >= 0 AND reading < upper_limit) AS usable_count
FROM readings GROUP BY ALL"""
