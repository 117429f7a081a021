"""DuckDB SQL equivalents of the raw feed queries."""

from wakeline.queries.shared_sql import (
    WITH_CLEANED_MESSAGES,
    FILE_MESSAGES_CTES,
    IN_BOUNDING_BOX,
    TRACK_COLUMNS,
    distance_nm_sql,
    seconds_between_sql,
    type_code_sql,
)

_OUTCOMES = f"""{WITH_CLEANED_MESSAGES},
outcomes AS (
    SELECT seq, batch_id, fault AS reason, NULL AS kept_seq FROM reports WHERE fault IS NOT NULL
    UNION ALL
    SELECT seq, batch_id,
        CASE WHEN seq > min(seq) OVER same_values THEN 'exact_duplicate'
            WHEN seq > min(seq) OVER same_key THEN 'key_collision' END,
        min(seq) OVER same_key
    FROM valid
    WINDOW same_key AS (PARTITION BY batch_id, mmsi, report_time), same_values AS (
        PARTITION BY batch_id, mmsi, report_time, ship_name, latitude, longitude, sog, cog, heading))"""

SCAN_JSON_FILES = f"""
WITH {FILE_MESSAGES_CTES}
SELECT batch_id AS file_id, seq AS message_no, * EXCLUDE (batch_id, seq, ship_type),
    coalesce(ship_type <> 'null', false) AS has_type, {type_code_sql("ship_type")} AS ship_type_code
FROM messages"""

POSITION_REPORTS = f"""{WITH_CLEANED_MESSAGES}
SELECT seq, batch_id, mmsi, ship_name, ship_type_code, latitude, longitude, sog, cog, heading, time_text
FROM reports"""

VESSEL_TYPES = f"{WITH_CLEANED_MESSAGES} SELECT * FROM types"

NORMALIZE_TIMESTAMPS = (
    f"{WITH_CLEANED_MESSAGES} SELECT seq, report_time, day_first_time FROM reports"
)

RECOVER_TIMESTAMPS = rf"""{WITH_CLEANED_MESSAGES},
shaped AS (
    SELECT seq, time_text, CASE
        WHEN regexp_full_match(time_text, '\d{{13}}') THEN 'epoch_millis'
        WHEN regexp_full_match(time_text, '\d{{10}}\.\d+') THEN 'epoch_fraction'
        WHEN regexp_full_match(time_text, '\d\d\.\d\d\.\d{{4}} \d\d:\d\d:\d\d') THEN 'dotted'
        WHEN regexp_full_match(time_text, '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)? \+0000 UTC')
            THEN 'zone_suffix' END AS shape,
        CASE WHEN shape LIKE 'epoch%' THEN make_timestamp(time_text[1:10]::BIGINT * 1000000)
            WHEN shape = 'dotted' THEN try_strptime(time_text, '%d.%m.%Y %H:%M:%S')
            WHEN shape = 'zone_suffix' THEN try_strptime(time_text[1:19], '%Y-%m-%d %H:%M:%S') END AS instant
    FROM reports WHERE report_time IS NULL)
SELECT seq, time_text, CASE WHEN instant IS NOT NULL THEN shape END AS format_name, instant AS report_time
FROM shaped"""

RESOLVE_AMBIGUOUS_DATES = f"""{WITH_CLEANED_MESSAGES},
anchored AS (
    SELECT *, coalesce(
        max(seq) FILTER (report_time = day_first_time) OVER (PARTITION BY mmsi ORDER BY seq),
        min(seq) FILTER (report_time = day_first_time) OVER (PARTITION BY mmsi ORDER BY seq DESC)) AS nearest
    FROM reports)
SELECT r.seq, r.mmsi, a.seq AS anchor_seq,
    CASE WHEN abs({seconds_between_sql("a.report_time", "r.day_first_time")})
            < abs({seconds_between_sql("a.report_time", "r.report_time")})
        THEN r.day_first_time ELSE r.report_time END AS resolved_time,
    resolved_time = r.day_first_time AS is_day_first
FROM anchored r LEFT JOIN reports a ON a.seq = r.nearest AND a.mmsi = r.mmsi
WHERE r.report_time <> r.day_first_time"""

VALID_REPORTS = f"""{WITH_CLEANED_MESSAGES}
SELECT seq, batch_id, mmsi, report_time, ship_name, latitude, longitude, sog, cog, heading FROM valid"""

DISTINCT_REPORTS = f"""{WITH_CLEANED_MESSAGES}
SELECT min(seq) AS first_seq, batch_id, mmsi, ship_name, ship_type_code, latitude, longitude, sog, cog,
    heading, report_time, count(*) AS copy_count
FROM valid GROUP BY ALL"""

CLEAN_MESSAGES = f"{WITH_CLEANED_MESSAGES} SELECT * FROM clean"

CLEAN_RECOVERED_MESSAGES = f"""{WITH_CLEANED_MESSAGES},
retimed AS (
    SELECT reports.* REPLACE (coalesce(resolved_time, reports.report_time, recovered.report_time) AS report_time)
    FROM reports LEFT JOIN ({RESOLVE_AMBIGUOUS_DATES}) resolved USING (seq)
    LEFT JOIN ({RECOVER_TIMESTAMPS}) recovered USING (seq))
SELECT batch_id, {TRACK_COLUMNS} FROM retimed WHERE mmsi IS NOT NULL AND report_time IS NOT NULL AND {IN_BOUNDING_BOX}
QUALIFY seq = min(seq) OVER (PARTITION BY batch_id, mmsi, report_time)"""

CARRY_VESSEL_TYPES = f"""{WITH_CLEANED_MESSAGES}
SELECT c.* REPLACE (coalesce(t.ship_category, 'Other') AS ship_category), t.batch_id AS type_batch_id
FROM clean c ASOF LEFT JOIN types t ON c.mmsi = t.mmsi AND c.batch_id >= t.batch_id"""

REJECTED_REPORTS = f"{_OUTCOMES} SELECT * FROM outcomes WHERE reason IS NOT NULL"

CLEANING_REPORT = f"""{_OUTCOMES}
SELECT batch_id, count(*) AS message_count, count(outcomes.seq) AS position_count,
    count(*) FILTER (reason = 'bad_timestamp') AS bad_timestamp,
    count(*) FILTER (reason = 'missing_coordinate') AS missing_coordinate,
    count(*) FILTER (reason = 'outside_box') AS outside_box,
    count(*) FILTER (reason = 'missing_mmsi') AS missing_mmsi,
    count(*) FILTER (reason = 'exact_duplicate') AS exact_duplicate,
    count(*) FILTER (reason = 'key_collision') AS key_collision,
    count(reason) AS dropped_count, count(*) FILTER (kept_seq = seq) AS kept_count
FROM messages LEFT JOIN outcomes USING (batch_id, seq) GROUP BY batch_id"""

REPORTS_BY_CATEGORY = f"""{WITH_CLEANED_MESSAGES}
SELECT batch_id, ship_category, count(*) AS report_count,
    (row_number() OVER (PARTITION BY batch_id ORDER BY count(*) DESC, ship_category))::INT AS category_rank
FROM clean GROUP BY batch_id, ship_category"""

COLLISION_CONFLICTS = f"""{WITH_CLEANED_MESSAGES},
beside_kept AS (
    SELECT *, first(latitude) OVER same_key AS kept_latitude, first(longitude) OVER same_key AS kept_longitude
    FROM valid WINDOW same_key AS (PARTITION BY batch_id, mmsi, report_time ORDER BY seq))
SELECT batch_id, mmsi, report_time, min(seq) AS kept_seq, count(*) AS report_count,
    count(DISTINCT (ship_name, latitude, longitude, sog, cog, heading)) AS variant_count,
    max({distance_nm_sql("kept_")}) AS max_offset_nm, max(sog) - min(sog) AS sog_spread
FROM beside_kept GROUP BY ALL HAVING variant_count > 1"""

FEED_LATENESS = f"""{WITH_CLEANED_MESSAGES},
delays AS (
    SELECT batch_id, {seconds_between_sql("report_time", "max(report_time) OVER (PARTITION BY mmsi ORDER BY seq)")} AS delay
    FROM valid WHERE report_time = day_first_time)
SELECT batch_id, count(*) AS report_count, count(*) FILTER (delay > 0) AS late_count,
    count(*) FILTER (delay > 3600) AS late_over_hour, count(*) FILTER (delay > 86400) AS late_over_day,
    max(delay) AS max_delay_seconds
FROM delays GROUP BY ALL"""

HEAVY_SENDERS = """
SELECT batch_id, meta_data.mmsi AS mmsi, (sum(count(*)) OVER (PARTITION BY batch_id))::BIGINT AS batch_messages,
    count(*) AS message_estimate
FROM ais_messages WHERE meta_data.mmsi <> 0 GROUP BY 1, 2
QUALIFY message_estimate * 100 >= batch_messages"""

EXPORT_REPORTS_CSV = f"""{WITH_CLEANED_MESSAGES}
SELECT batch_id, row_number() OVER (PARTITION BY batch_id ORDER BY seq) AS record_no, mmsi,
    nullif(ship_name, '') AS ship_name, ship_type_code, latitude, longitude, sog, cog, heading,
    nullif(time_text, '') AS time_text
FROM reports"""
