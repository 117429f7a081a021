"""DuckDB SQL for the expected output of the streaming jobs after all input is processed."""

from wakeline.queries.shared_sql import (
    TIME_BUCKET,
    WITH_CLEANED_MESSAGES,
    CLEANING_CTES,
    FILE_MESSAGES_CTES,
    GRID_CELL,
    IN_AREA,
    LATEST_REPORTS_CTE,
    TRACK_LEGS_CTES,
    LINE_MESSAGES_CTES,
    STORED_TRACKS_CTE,
    STORED_MESSAGES_CTE,
    TRACK_COLUMNS,
    UPSERTED_TRACKS_CTES,
    seconds_between_sql,
)


def _message_outcomes_sql(messages_ctes: str) -> str:
    """Build SQL that labels each message with its cleaning outcome (null unless it is a position report)."""
    return f"""WITH {messages_ctes}, {CLEANING_CTES}
    SELECT batch_id AS load_id, seq, mmsi, report_time, ship_category,
        CASE WHEN reports.seq IS NULL OR fault IS NOT NULL THEN fault
            WHEN seq = min(seq) OVER (PARTITION BY batch_id, fault, mmsi, report_time) THEN 'kept'
            WHEN seq = min(seq) OVER (PARTITION BY batch_id, fault, mmsi, report_time, reports.ship_name, latitude,
                longitude, reports.sog, reports.cog, reports.heading) THEN 'key_collision'
            ELSE 'exact_duplicate' END AS outcome
    FROM messages LEFT JOIN reports USING (batch_id, seq)"""


_REASONS = (
    "bad_timestamp",
    "missing_coordinate",
    "outside_box",
    "missing_mmsi",
    "exact_duplicate",
    "key_collision",
)
_TALLIES = {reason: f"outcome = '{reason}'" for reason in _REASONS} | {
    "kept_count": "outcome = 'kept'"
}
_TALLIES |= {
    f"{category.lower()}_count": f"outcome = 'kept' AND ship_category = '{category}'"
    for category in ("Cargo", "Tanker", "Fishing", "Other")
}

REPORT_LOADS = f"""
WITH {STORED_TRACKS_CTE},
loads AS (
    SELECT DISTINCT 'batch' AS source, batch_id AS load_id, NULL AS file_name, true AS is_readable FROM ais_messages
    UNION ALL SELECT 'file', file_id, file_name, CASE WHEN body IS NULL OR NOT json_valid(body) THEN false
        ELSE json_type(body) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(body, '$[*]')) END
    FROM json_files),
outcomes AS (
    SELECT 'batch' AS source, * FROM ({_message_outcomes_sql(STORED_MESSAGES_CTE)})
    UNION ALL SELECT 'file', * FROM ({_message_outcomes_sql(FILE_MESSAGES_CTES)})),
marked AS (
    SELECT outcomes.*, outcome = 'kept' AND stored.mmsi IS NULL
        AND row_number() OVER (PARTITION BY outcome, mmsi, report_time ORDER BY source, load_id) = 1 AS is_new
    FROM outcomes LEFT JOIN stored USING (mmsi, report_time))
SELECT source, load_id, file_name, is_readable, count(seq) AS message_count, count(outcome) AS position_count,
    {", ".join(f"count(*) FILTER ({predicate}) AS {alias}" for alias, predicate in _TALLIES.items())},
    ((SELECT count(*) FROM stored) + sum(count(*) FILTER (is_new)) OVER (ORDER BY source, load_id))::BIGINT
        AS stored_rows
FROM loads LEFT JOIN marked USING (source, load_id) GROUP BY source, load_id, file_name, is_readable"""

STREAM_TRACK_CHANGES = f"""{WITH_CLEANED_MESSAGES}, {STORED_TRACKS_CTE},
history AS (
    SELECT *, row_number() OVER versions AS place, lead(batch_id) OVER versions AS replaced_by
    FROM (FROM clean UNION ALL SELECT NULL, * FROM stored)
    WINDOW versions AS (PARTITION BY mmsi, report_time ORDER BY batch_id NULLS FIRST))
SELECT batch_id, CASE WHEN batch_id IS NULL THEN 'initial' WHEN place = 1 THEN 'insert' ELSE 'after' END AS change_type,
    {TRACK_COLUMNS} FROM history
UNION ALL SELECT replaced_by, 'before', {TRACK_COLUMNS} FROM history WHERE replaced_by IS NOT NULL"""

STREAM_INGEST_FOLDER = f"WITH {FILE_MESSAGES_CTES}, {CLEANING_CTES}, {UPSERTED_TRACKS_CTES} SELECT * FROM updated"

STREAM_ACTIVE_VESSELS = f"""{WITH_CLEANED_MESSAGES},
remembered AS (SELECT mmsi, arg_max(ship_category, batch_id) AS category FROM types GROUP BY ALL)
SELECT mmsi, ship_name, coalesce(category, 'Other') AS ship_category, latitude, longitude, sog, cog, heading,
    report_time
FROM valid LEFT JOIN remembered USING (mmsi)
QUALIFY row_number() OVER (PARTITION BY mmsi ORDER BY report_time DESC, batch_id DESC, seq) = 1"""

STREAM_DENSITY_GRID = f"""
WITH {STORED_TRACKS_CTE}, {LATEST_REPORTS_CTE} SELECT {GRID_CELL}, ship_category, count(*) AS vessel_count FROM latest GROUP BY ALL"""

STREAM_TRAFFIC_TREND = f"""{WITH_CLEANED_MESSAGES}
SELECT {TIME_BUCKET} AS bucket_start, count(DISTINCT (mmsi, report_time)) AS report_count,
    count(DISTINCT mmsi) AS vessel_count
FROM valid GROUP BY ALL"""

STREAM_AREA_ALERTS = f"""{WITH_CLEANED_MESSAGES}
SELECT area_id, mmsi, report_time::DATE AS report_date, min(report_time) AS first_time,
    max(report_time) AS last_time
FROM valid JOIN watch_areas ON area_kind = 'restricted' AND {IN_AREA} GROUP BY ALL"""

STREAM_CONTACT_SESSIONS = f"""
WITH {TRACK_LEGS_CTES},
numbered AS (
    SELECT *, count(*) FILTER (coalesce({seconds_between_sql("prev_time", "report_time")} > 3600, true))
        OVER (PARTITION BY mmsi ORDER BY report_time) AS run
    FROM steps)
SELECT mmsi, min(report_time) AS start_time, max(report_time) AS end_time, count(*) AS report_count,
    {seconds_between_sql("end_time", "max(end_time) OVER ()")} <= 3600 AS is_open
FROM numbered GROUP BY mmsi, run"""

STREAM_FEED_HEALTH = rf"""
WITH {LINE_MESSAGES_CTES}, {CLEANING_CTES}
SELECT CASE WHEN regexp_full_match(coalesce(line_text, ''), '[ \t]*') THEN 'blank'
        WHEN envelope IS NULL THEN 'corrupt'
        WHEN message_type = 'ShipStaticData' THEN 'static'
        WHEN message_type IS DISTINCT FROM 'PositionReport' THEN 'other_type'
        ELSE coalesce(fault, 'valid') END AS outcome,
    count(*) AS line_count, max(line_no) AS last_line_no
FROM lines LEFT JOIN messages ON messages.seq = line_no LEFT JOIN reports ON reports.seq = line_no
GROUP BY ALL"""
