"""DuckDB SQL for the expected output of the load and maintenance jobs."""

from wakeline.queries.shared_sql import (
    TIME_BUCKET,
    WITH_CLEANED_MESSAGES,
    CLEANING_CTES,
    FILE_MESSAGES_CTES,
    GRID_CELL,
    IN_BOUNDING_BOX,
    LINE_MESSAGES_CTES,
    LOADED_TRACKS_CTE,
    STORED_TRACKS_CTE,
    STORED_MESSAGES_CTE,
    TRACK_COLUMNS,
    UPSERTED_TRACKS_CTES,
    category,
    build_cleaning_ctes,
    parse_timestamp_sql,
)


def _csv_number_sql(index: int, sql_type: str) -> str:
    pattern = r"(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?" if sql_type == "DOUBLE" else r"\d+"
    cast_expr = f"try_cast(fields[{index}] AS {sql_type})"
    is_number = f"regexp_full_match(fields[{index}], ' *[+-]?{pattern} *') AND isfinite({cast_expr})"
    return f"CASE WHEN {is_number} THEN {cast_expr} END"


_REPAIRED = f"""
timed AS (SELECT *, {parse_timestamp_sql("time_text")} AS report_time FROM unchecked_tracks),
repaired AS (
    SELECT mmsi, ship_name,
        CASE translate(trim(ship_category, ' '), 'ACEFGHIKNORST', 'acefghiknorst')
            WHEN 'cargo' THEN 'Cargo' WHEN 'tanker' THEN 'Tanker' WHEN 'fishing' THEN 'Fishing'
            ELSE 'Other' END AS ship_category,
        latitude, longitude, sog, cog, heading, report_time
    FROM timed WHERE mmsi IS NOT NULL AND report_time IS NOT NULL AND {IN_BOUNDING_BOX}
    QUALIFY row_number() OVER (PARTITION BY mmsi, report_time ORDER BY row_id DESC) = 1)"""

INGEST_JSON_FILES = f"WITH {FILE_MESSAGES_CTES}, {CLEANING_CTES}, {LOADED_TRACKS_CTE} SELECT * FROM loaded"

INGEST_JSON_LINES = f"WITH {LINE_MESSAGES_CTES}, {CLEANING_CTES}, {LOADED_TRACKS_CTE} SELECT * FROM loaded"

INGEST_CSV_FILES = rf"""
WITH files AS (SELECT file_id, regexp_extract_all(body, '(?:[^"\r\n]|"[^"]*")+')[2:] AS records FROM csv_files),
records AS (
    SELECT file_id AS batch_id, unnest(range(len(records))) AS seq, unnest(records) AS record FROM files),
split AS MATERIALIZED (
    SELECT batch_id, seq, list_transform(
        regexp_extract_all(record || ',', '((?:[^",]|"[^"]*")*),', 1),
        lambda f: nullif(CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')) AS fields
    FROM records),
typed AS (
    SELECT batch_id, seq, {_csv_number_sql(1, "BIGINT")} AS mmsi, fields[2] AS ship_name,
        {_csv_number_sql(3, "INT")} AS code, {category("code")} AS ship_category,
        {_csv_number_sql(4, "DOUBLE")} AS latitude, {_csv_number_sql(5, "DOUBLE")} AS longitude,
        {_csv_number_sql(6, "DOUBLE")} AS sog, {_csv_number_sql(7, "DOUBLE")} AS cog,
        {_csv_number_sql(8, "INT")} AS heading, {parse_timestamp_sql("fields[9]", day_first=True)} AS report_time
    FROM split WHERE len(fields) = 9),
clean AS (
    SELECT batch_id, {TRACK_COLUMNS} FROM typed WHERE mmsi IS NOT NULL AND report_time IS NOT NULL AND {IN_BOUNDING_BOX}
    QUALIFY seq = min(seq) OVER (PARTITION BY batch_id, mmsi, report_time)),
{LOADED_TRACKS_CTE}
SELECT * FROM loaded"""

UPSERT_BATCHES = (
    f"{WITH_CLEANED_MESSAGES}, {UPSERTED_TRACKS_CTES} SELECT * FROM updated"
)

REPROCESS_STORE = f"""
WITH wrong AS MATERIALIZED ({UPSERT_BATCHES}),
corrected AS MATERIALIZED (WITH {STORED_MESSAGES_CTE}, {build_cleaning_ctes(day_first=True)}, {UPSERTED_TRACKS_CTES} SELECT * FROM updated)
SELECT 'removed' AS change_type, wrong.* FROM wrong ANTI JOIN corrected USING (mmsi, report_time)
UNION ALL SELECT 'added', corrected.* FROM corrected ANTI JOIN wrong USING (mmsi, report_time)
UNION ALL SELECT 'changed', fresh.*
FROM (FROM corrected EXCEPT FROM wrong) fresh SEMI JOIN wrong USING (mmsi, report_time)"""

RESUME_INTERRUPTED_LOAD = f"""{WITH_CLEANED_MESSAGES}, {STORED_TRACKS_CTE},
fates AS (
    SELECT batch_id, stored.mmsi IS NULL
        AND batch_id = min(batch_id) OVER (PARTITION BY clean.mmsi, clean.report_time) AS is_insert
    FROM clean LEFT JOIN stored USING (mmsi, report_time))
SELECT batch_id, count(is_insert) AS clean_rows, count(*) FILTER (is_insert) AS inserted_rows,
    count(*) FILTER (NOT is_insert) AS replaced_rows,
    ((SELECT count(*) FROM stored) + sum(inserted_rows) OVER (ORDER BY batch_id))::BIGINT AS stored_rows
FROM (SELECT DISTINCT batch_id FROM messages) LEFT JOIN fates USING (batch_id) GROUP BY batch_id"""

LOAD_VERIFY_PUBLISH = f"""{WITH_CLEANED_MESSAGES}, {UPSERTED_TRACKS_CTES},
verdict AS (
    SELECT count(*) AS stored_rows, coalesce(
        bool_and({IN_BOUNDING_BOX} AND ship_category IN ('Cargo', 'Tanker', 'Fishing', 'Other')), false) AS audit_passed
    FROM updated),
snapshot AS (
    SELECT ship_category, {GRID_CELL} FROM updated
    QUALIFY report_time = max(report_time) OVER (PARTITION BY mmsi)),
figures AS (
    SELECT count(*) AS snapshot_rows, count(*) FILTER (ship_category = 'Tanker') AS tanker_rows,
        (SELECT round(avg(sog), 2) FROM updated) AS average_speed_overall,
        count(DISTINCT (lat_min, lon_min)) AS grid_cells,
        (SELECT count(DISTINCT {TIME_BUCKET}) FROM updated) AS trend_buckets
    FROM snapshot)
SELECT * FROM verdict LEFT JOIN figures ON audit_passed"""

REFRESH_DAILY_STATS = f"""{WITH_CLEANED_MESSAGES}, {UPSERTED_TRACKS_CTES}
SELECT report_time::DATE AS report_date, ship_category, count(*) AS report_count,
    count(DISTINCT mmsi) AS vessel_count, count(sog) AS speed_count, avg(sog) AS avg_speed
FROM updated GROUP BY ALL"""

RECATEGORIZE_STORE = f"""{WITH_CLEANED_MESSAGES}, {STORED_TRACKS_CTE},
feed AS (
    SELECT mmsi, arg_max(ship_category, batch_id) AS from_feed
    FROM types WHERE ship_category <> 'Other' GROUP BY ALL),
history AS (
    SELECT mmsi, arg_max(ship_category, report_time) AS from_history
    FROM stored WHERE ship_category IN ('Cargo', 'Tanker', 'Fishing') GROUP BY ALL)
SELECT mmsi, report_time, coalesce(from_feed, from_history) AS ship_category,
    CASE WHEN from_feed IS NULL THEN 'history' ELSE 'feed' END AS category_source
FROM stored LEFT JOIN feed USING (mmsi) LEFT JOIN history USING (mmsi)
WHERE stored.ship_category = 'Other' AND coalesce(from_feed, from_history) IS NOT NULL"""

THIN_OLD_TRACKS = f"""
WITH {STORED_TRACKS_CTE}
SELECT * FROM stored
QUALIFY report_time >= (max(report_time) OVER ())::DATE - 30
    OR report_time = max(report_time) OVER (PARTITION BY mmsi, {TIME_BUCKET})"""

REPAIR_TRACKS = f"WITH {_REPAIRED} SELECT * FROM repaired"

RECONCILE_STORES = f"""
WITH {STORED_TRACKS_CTE}, {_REPAIRED}
SELECT report_time::DATE AS report_date,
    count(*) FILTER (theirs.mmsi IS NULL) AS only_tracks, count(*) FILTER (ours.mmsi IS NULL) AS only_unchecked,
    count(*) FILTER (ours IS NOT DISTINCT FROM theirs) AS equal_rows,
    count(*) FILTER (ours.mmsi = theirs.mmsi AND ours IS DISTINCT FROM theirs) AS different_rows
FROM stored ours FULL JOIN repaired theirs USING (mmsi, report_time) GROUP BY ALL"""
