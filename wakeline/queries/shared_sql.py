"""Shared DuckDB SQL fragments, written for readability rather than performance."""

TRACK_COLUMNS = "mmsi, ship_name, ship_category, latitude, longitude, sog, cog, heading, report_time"
IN_BOUNDING_BOX = "latitude BETWEEN 12 AND 28 AND longitude BETWEEN 50 AND 65"
IN_AREA = (
    "latitude BETWEEN lat_min AND lat_max AND longitude BETWEEN lon_min AND lon_max"
)
GRID_CELL = "(floor(latitude / 2) * 2)::INT AS lat_min, (floor(longitude / 2) * 2)::INT AS lon_min"
TIME_BUCKET = "time_bucket(INTERVAL 10 MINUTE, report_time)"


def distance_nm_sql(start_prefix: str, end_prefix: str = "") -> str:
    """Build SQL for the great-circle distance in nautical miles between two positions, given their column prefixes."""
    return f"""(2 * 3440.065::DOUBLE * asin(sqrt(least(1, abs(
        pow(sin(radians({end_prefix}latitude - {start_prefix}latitude) / 2), 2)
        + cos(radians({start_prefix}latitude)) * cos(radians({end_prefix}latitude))
          * pow(sin(radians({end_prefix}longitude - {start_prefix}longitude) / 2), 2))))))"""


def seconds_between_sql(start: str, end: str) -> str:
    return f"date_diff('second', {start}, {end})"


def category(code: str) -> str:
    return f"""CASE WHEN {code} = 30 THEN 'Fishing' WHEN {code} BETWEEN 70 AND 79 THEN 'Cargo'
        WHEN {code} BETWEEN 80 AND 89 THEN 'Tanker' ELSE 'Other' END"""


def type_code_sql(json_expr: str) -> str:
    return rf"""CASE WHEN NOT json_valid({json_expr}) THEN NULL
        WHEN json_type({json_expr}) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(trunc(try_cast({json_expr} AS DOUBLE)) AS INT)
        WHEN json_type({json_expr}) = 'VARCHAR' AND regexp_full_match({json_expr} ->> '$', ' *[+-]?\d+ *')
            THEN try_cast({json_expr} ->> '$' AS INT) END"""


def parse_timestamp_sql(text: str, day_first: bool = False) -> str:
    formats = ["%m/%d/%Y %H:%M:%S", "%d/%m/%Y %H:%M:%S"]
    preferred_format, fallback_format = reversed(formats) if day_first else formats
    return rf"""nullif(greatest(TIMESTAMP '0001-01-01' - INTERVAL 1 SECOND, CASE
        WHEN regexp_full_match({text}, '\d+') AND try_cast({text} AS HUGEINT) <= 9223372036
            THEN make_timestamp({text}::BIGINT * 1000000)
        WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d') THEN try_strptime({text}, '%Y-%m-%d')
        WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)?')
            THEN try_strptime({text}[1:10] || ' ' || {text}[12:19], '%Y-%m-%d %H:%M:%S')
                - to_minutes(CASE WHEN {text}[-6] IN ('+', '-')
                    THEN {text}[-6:-4]::INT * 60 + ({text}[-6] || {text}[-2:])::INT ELSE 0 END)
        WHEN regexp_full_match({text}, '\d{{4}}/\d\d?/\d\d? \d\d?:\d\d:\d\d')
            THEN try_strptime({text}, '%Y/%m/%d %H:%M:%S')
        WHEN regexp_full_match({text}, '\d\d?/\d\d?/\d{{4}} \d\d?:\d\d:\d\d')
            THEN coalesce(try_strptime({text}, '{preferred_format}'), try_strptime({text}, '{fallback_format}'))
        END), TIMESTAMP '0001-01-01' - INTERVAL 1 SECOND)"""


def _nan_to_null_sql(expr: str) -> str:
    return f"CASE WHEN NOT isnan({expr}) THEN {expr} END"


def _json_number_sql(path: str, sql_type: str) -> str:
    allowed_types = (
        "'BIGINT', 'UBIGINT', 'DOUBLE'"
        if sql_type == "DOUBLE"
        else "'BIGINT', 'UBIGINT'"
    )
    value = f"try_cast(envelope ->> '$.{path}' AS {sql_type})"
    return f"CASE WHEN json_type(envelope, '$.{path}') IN ({allowed_types}) THEN {value} END"


_ENVELOPE_FIELDS = f"""
    envelope ->> '$.MessageType' AS message_type,
    {_json_number_sql("MetaData.MMSI", "BIGINT")} AS meta_mmsi,
    envelope ->> '$.MetaData.ShipName' AS ship_name,
    envelope ->> '$.MetaData.time_utc' AS time_utc,
    {_json_number_sql("MetaData.latitude", "DOUBLE")} AS meta_latitude,
    {_json_number_sql("MetaData.longitude", "DOUBLE")} AS meta_longitude,
    {_json_number_sql("Message.PositionReport.Mmsi", "BIGINT")} AS body_mmsi,
    {_json_number_sql("Message.PositionReport.Latitude", "DOUBLE")} AS body_latitude,
    {_json_number_sql("Message.PositionReport.Longitude", "DOUBLE")} AS body_longitude,
    {_json_number_sql("Message.PositionReport.Sog", "DOUBLE")} AS sog,
    {_json_number_sql("Message.PositionReport.Cog", "DOUBLE")} AS cog,
    {_json_number_sql("Message.PositionReport.TrueHeading", "INT")} AS heading,
    (envelope -> '$.Message.ShipStaticData.Type')::VARCHAR AS ship_type"""

# Three alternative definitions of the `messages` CTE, each with one flattened row per envelope.
STORED_MESSAGES_CTE = """
messages AS (
    SELECT batch_id, seq, message_type, meta_data.mmsi AS meta_mmsi, meta_data.ship_name, meta_data.time_utc,
        meta_data.latitude AS meta_latitude, meta_data.longitude AS meta_longitude,
        message.position_report.mmsi AS body_mmsi, message.position_report.latitude AS body_latitude,
        message.position_report.longitude AS body_longitude, message.position_report.sog,
        message.position_report.cog, message.position_report.true_heading AS heading,
        message.ship_static_data.ship_type
    FROM ais_messages)"""

FILE_MESSAGES_CTES = f"""
arrays AS (
    SELECT file_id, CASE WHEN NOT json_valid(body) THEN NULL
        WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]') END AS elements
    FROM json_files),
messages AS MATERIALIZED (
    SELECT file_id AS batch_id, seq, {_ENVELOPE_FIELDS}
    FROM (
        SELECT file_id, unnest(range(len(elements))) AS seq, unnest(elements) AS envelope
        FROM arrays WHERE len(list_filter(elements, lambda e: json_type(e) = 'OBJECT')) = len(elements)))"""

LINE_MESSAGES_CTES = f"""
lines AS MATERIALIZED (
    SELECT *, CASE WHEN NOT json_valid(line_text) THEN NULL
        WHEN json_type(line_text) = 'OBJECT' THEN line_text END AS envelope
    FROM json_lines),
messages AS MATERIALIZED (
    SELECT 0 AS batch_id, line_no AS seq, {_ENVELOPE_FIELDS} FROM lines WHERE envelope IS NOT NULL)"""


def build_cleaning_ctes(day_first: bool = False) -> str:
    """Build the CTEs that enrich, validate and deduplicate ``messages`` to produce ``clean``."""
    return f"""
types AS (
    SELECT batch_id, meta_mmsi AS mmsi, seq AS source_seq, {type_code_sql("ship_type")} AS ship_type_code,
        {category("ship_type_code")} AS ship_category
    FROM messages
    WHERE message_type = 'ShipStaticData' AND meta_mmsi <> 0 AND trim(ship_type) <> 'null'
    QUALIFY seq = max(seq) OVER (PARTITION BY batch_id, meta_mmsi)),
flat AS (
    SELECT seq, batch_id, coalesce(nullif(meta_mmsi, 0), body_mmsi) AS mmsi, ship_name,
        {_nan_to_null_sql("coalesce(nullif(meta_latitude, 0), body_latitude)")} AS latitude,
        {_nan_to_null_sql("coalesce(nullif(meta_longitude, 0), body_longitude)")} AS longitude,
        {_nan_to_null_sql("sog")} AS sog, {_nan_to_null_sql("cog")} AS cog, heading, time_utc AS time_text,
        {parse_timestamp_sql("time_utc", day_first)} AS report_time,
        {parse_timestamp_sql("time_utc", day_first=True)} AS day_first_time
    FROM messages WHERE message_type = 'PositionReport'),
reports AS MATERIALIZED (
    SELECT flat.*, ship_type_code, coalesce(ship_category, 'Other') AS ship_category,
        CASE WHEN report_time IS NULL THEN 'bad_timestamp'
            WHEN latitude IS NULL OR longitude IS NULL THEN 'missing_coordinate'
            WHEN NOT ({IN_BOUNDING_BOX}) THEN 'outside_box'
            WHEN mmsi IS NULL THEN 'missing_mmsi' END AS fault
    FROM flat LEFT JOIN types USING (batch_id, mmsi)),
valid AS (SELECT * FROM reports WHERE fault IS NULL),
clean AS (
    SELECT batch_id, {TRACK_COLUMNS} FROM valid
    QUALIFY seq = min(seq) OVER (PARTITION BY batch_id, mmsi, report_time))"""


CLEANING_CTES = build_cleaning_ctes()
WITH_CLEANED_MESSAGES = f"WITH {STORED_MESSAGES_CTE}, {CLEANING_CTES}"

# The track table with naive UTC timestamps, regardless of the connection's time zone.
STORED_TRACKS_CTE = "stored AS (SELECT * REPLACE (make_timestamp(epoch_us(report_time)) AS report_time) FROM tracks)"

LATEST_REPORTS_CTE = "latest AS (SELECT * FROM stored QUALIFY report_time = max(report_time) OVER (PARTITION BY mmsi))"

# `loaded` deduplicates `clean`, keeping the latest batch per key; `updated` upserts `loaded` into `stored`.
LOADED_TRACKS_CTE = f"""
loaded AS (
    SELECT {TRACK_COLUMNS} FROM clean QUALIFY batch_id = max(batch_id) OVER (PARTITION BY mmsi, report_time))"""
UPSERTED_TRACKS_CTES = f"""{STORED_TRACKS_CTE}, {LOADED_TRACKS_CTE},
updated AS (FROM loaded UNION ALL SELECT stored.* FROM stored ANTI JOIN loaded USING (mmsi, report_time))"""

TRACK_LEGS_CTES = f"""{STORED_TRACKS_CTE},
steps AS (
    SELECT *, lag(report_time) OVER track AS prev_time, lag(latitude) OVER track AS prev_latitude,
        lag(longitude) OVER track AS prev_longitude, lead(report_time) OVER track AS next_time,
        lead(latitude) OVER track AS next_latitude, lead(longitude) OVER track AS next_longitude
    FROM stored WINDOW track AS (PARTITION BY mmsi ORDER BY report_time)),
legs AS (
    SELECT *, {seconds_between_sql("prev_time", "report_time")} AS duration_seconds, {distance_nm_sql("prev_")} AS distance_nm,
        distance_nm / (duration_seconds / 3600) AS implied_knots,
        distance_nm > 1 AND implied_knots > 50 AS is_jump
    FROM steps WHERE prev_time IS NOT NULL)"""
