"""DuckDB SQL for the area and proximity queries. Spatial joins use brute-force pairwise comparison."""

from wakeline.queries.movement_sql import CELL_TRANSITIONS, VESSEL_STOPS
from wakeline.queries.shared_sql import (
    TIME_BUCKET,
    IN_AREA,
    LATEST_REPORTS_CTE,
    TRACK_LEGS_CTES,
    STORED_TRACKS_CTE,
    distance_nm_sql,
    seconds_between_sql,
)

# Connected components of the symmetric edge list `links(a, b)`, each labelled with its lowest node.
_COMPONENTS = """
components(node, lowest) USING KEY (node) AS (
    SELECT DISTINCT a, a FROM links
    UNION ALL
    SELECT b, min(met.lowest)
    FROM components met JOIN links ON a = met.node JOIN recurring.components known ON known.node = b
    WHERE met.lowest < known.lowest GROUP BY b)"""

AREA_TRAFFIC = f"""
WITH {STORED_TRACKS_CTE}
SELECT area_id, area_name, report_time::DATE AS report_date, ship_category, count(*) AS report_count,
    count(DISTINCT mmsi) AS vessel_count, avg(sog) FILTER (sog < 102.3) AS avg_speed
FROM stored JOIN watch_areas ON {IN_AREA} GROUP BY ALL"""

AREA_VISITS = f"""
WITH {TRACK_LEGS_CTES},
inside AS (
    SELECT *, prev_latitude BETWEEN lat_min AND lat_max AND prev_longitude BETWEEN lon_min AND lon_max
        AND {seconds_between_sql("prev_time", "report_time")} <= 21600 AS continues
    FROM steps JOIN watch_areas ON {IN_AREA}),
numbered AS (
    SELECT *,
        count(*) FILTER (continues IS NOT TRUE) OVER (PARTITION BY area_id, mmsi ORDER BY report_time) AS run
    FROM inside)
SELECT area_id, mmsi, min(report_time) AS first_time, max(report_time) AS last_time,
    {seconds_between_sql("first_time", "last_time")} AS dwell_seconds, count(*) AS report_count,
    last(CASE WHEN {seconds_between_sql("report_time", "next_time")} <= 21600 THEN next_time END ORDER BY report_time)
        AS exit_time
FROM numbered GROUP BY area_id, mmsi, run"""

PORT_CONGESTION = f"""
WITH stays AS MATERIALIZED (
    SELECT *, greatest(first_time, midnight) AS comes
    FROM (
        SELECT *, unnest(generate_series(first_time::DATE::TIMESTAMP, last_time, INTERVAL 1 DAY)) AS midnight
        FROM ({AREA_VISITS}) JOIN watch_areas USING (area_id) WHERE area_kind IN ('port', 'anchorage'))),
crowds AS (
    SELECT *, (SELECT count(*) FROM stays other WHERE other.area_id = stays.area_id AND other.midnight = stays.midnight
        AND stays.comes BETWEEN other.first_time AND other.last_time) AS present
    FROM stays)
SELECT area_id, midnight::DATE AS report_date, count(DISTINCT mmsi) AS vessel_count,
    count(*) FILTER (comes = first_time) AS arrival_count, max(present) AS peak_vessels,
    first(comes ORDER BY present DESC, comes) AS peak_time,
    sum({seconds_between_sql("comes", "least(last_time, midnight + INTERVAL 1 DAY)")}) / 3600 AS vessel_hours
FROM crowds GROUP BY area_id, midnight"""

PORT_TRIPS = f"""
WITH {STORED_TRACKS_CTE},
in_port AS (
    SELECT mmsi, report_time, min(area_id) AS port
    FROM stored JOIN watch_areas ON area_kind = 'port' AND {IN_AREA} GROUP BY ALL)
SELECT mmsi, report_time AS depart_time, lead(report_time) OVER track AS arrive_time,
    port AS from_area_id, lead(port) OVER track AS to_area_id
FROM in_port WINDOW track AS (PARTITION BY mmsi ORDER BY report_time)
QUALIFY from_area_id <> to_area_id AND {seconds_between_sql("depart_time", "arrive_time")} <= 72 * 3600"""

PORT_FLOWS = f"""
SELECT from_area_id, to_area_id, count(*) AS trip_count, count(DISTINCT mmsi) AS vessel_count,
    median({seconds_between_sql("depart_time", "arrive_time")} / 3600) AS median_hours
FROM ({PORT_TRIPS}) GROUP BY ALL"""

SAILING_DISTANCES = f"""
WITH RECURSIVE moves AS ({CELL_TRANSITIONS}),
links AS MATERIALIZED (
    SELECT *, (from_y + 0.5) / 4 AS a_latitude, (from_x + 0.5) / 4 AS a_longitude,
        (to_y + 0.5) / 4 AS b_latitude, (to_x + 0.5) / 4 AS b_longitude, {distance_nm_sql("a_", "b_")} AS step
    FROM (SELECT from_y, from_x, to_y, to_x FROM moves UNION SELECT to_y, to_x, from_y, from_x FROM moves)),
port_nodes AS MATERIALIZED (
    SELECT DISTINCT area_id, from_y AS y, from_x AS x
    FROM links JOIN watch_areas
        ON from_y / 4 <= lat_max AND (from_y + 1) / 4 > lat_min
        AND from_x / 4 <= lon_max AND (from_x + 1) / 4 > lon_min
    WHERE area_kind = 'port' AND lat_min <= lat_max AND lon_min <= lon_max),
reached(port, y, x, cost) USING KEY (port, y, x) AS (
    SELECT area_id, y, x, 0::DOUBLE FROM port_nodes
    UNION ALL
    SELECT near.port, to_y, to_x, min(near.cost + step)
    FROM reached near JOIN links ON from_y = near.y AND from_x = near.x
    LEFT JOIN recurring.reached known ON known.port = near.port AND known.y = to_y AND known.x = to_x
    WHERE known.cost IS NULL OR near.cost + step < known.cost GROUP BY ALL)
SELECT port AS area_a, area_id AS area_b, min(cost) AS distance_nm
FROM reached JOIN port_nodes USING (y, x) WHERE port < area_id GROUP BY ALL"""

HEATMAP_CELLS = """
SELECT zoom::INT AS zoom, floor(latitude / (2 / pow(2, zoom)))::INT AS cell_y,
    floor(longitude / (2 / pow(2, zoom)))::INT AS cell_x, count(*) AS report_count,
    count(DISTINCT mmsi) AS vessel_count, vessel_count / max(vessel_count) OVER (PARTITION BY zoom) AS intensity
FROM (SELECT *, unnest(range(7)) AS zoom FROM tracks) GROUP BY zoom, cell_y, cell_x"""

TRAFFIC_CORRIDORS = f"""
WITH RECURSIVE busy AS MATERIALIZED (
    SELECT [floor(latitude * 8)::INT, floor(longitude * 8)::INT] AS node, count(DISTINCT mmsi) AS vessel_count
    FROM tracks GROUP BY node QUALIFY vessel_count >= avg(vessel_count) OVER ()),
links AS MATERIALIZED (
    SELECT one.node AS a, other.node AS b
    FROM busy one JOIN busy other
        ON abs(one.node[1] - other.node[1]) <= 1 AND abs(one.node[2] - other.node[2]) <= 1),
{_COMPONENTS}
SELECT node[1] AS cell_y, node[2] AS cell_x, vessel_count, lowest[1] AS corridor_y, lowest[2] AS corridor_x,
    count(*) OVER (PARTITION BY lowest) AS corridor_cells
FROM busy JOIN components USING (node)"""

TRAFFIC_ANOMALIES = f"""
WITH {STORED_TRACKS_CTE},
hours AS (
    SELECT unnest(generate_series(date_trunc('hour', min(report_time)), max(report_time), INTERVAL 1 HOUR))
        AS hour_start
    FROM stored),
counts AS (
    SELECT hour_start, count(mmsi) AS report_count
    FROM hours LEFT JOIN stored ON date_trunc('hour', report_time) = hour_start GROUP BY ALL)
SELECT *, CASE WHEN count(*) OVER week = 7 THEN (median(report_count) OVER week)::BIGINT END AS baseline,
    CASE WHEN baseline IS NULL THEN 'unknown' WHEN 4 * report_count < baseline THEN 'drop'
        WHEN baseline > 0 AND report_count > 4 * baseline THEN 'surge' ELSE 'normal' END AS traffic_status
FROM counts
WINDOW week AS (PARTITION BY hour(hour_start) ORDER BY hour_start ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)"""

CLOSE_ENCOUNTERS = f"""
WITH {STORED_TRACKS_CTE},
places AS (
    SELECT *, {TIME_BUCKET} AS bucket FROM stored
    QUALIFY report_time = max(report_time) OVER (PARTITION BY mmsi, bucket))
SELECT a.mmsi AS mmsi_a, b.mmsi AS mmsi_b, count(*) AS bucket_count, min(bucket) AS first_bucket,
    max(bucket) AS last_bucket, min({distance_nm_sql("a.", "b.")}) AS min_distance_nm
FROM places a JOIN places b USING (bucket) WHERE a.mmsi < b.mmsi AND {distance_nm_sql("a.", "b.")} <= 0.25
GROUP BY ALL"""

ENCOUNTER_GROUPS = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([mmsi_a, mmsi_b]) AS a, unnest([mmsi_b, mmsi_a]) AS b
    FROM ({CLOSE_ENCOUNTERS}) WHERE bucket_count >= 3),
{_COMPONENTS}
SELECT node AS mmsi, lowest AS group_mmsi, count(*) OVER (PARTITION BY lowest) AS group_size,
    count(*) AS partner_count
FROM components JOIN links ON a = node GROUP BY node, lowest"""

NEAREST_VESSELS = f"""
WITH {STORED_TRACKS_CTE}, {LATEST_REPORTS_CTE},
pairs AS (
    SELECT a.mmsi, b.mmsi AS neighbor_mmsi, {distance_nm_sql("b.", "a.")} AS distance_nm
    FROM latest a JOIN latest b ON a.mmsi <> b.mmsi)
SELECT mmsi, (row_number() OVER (PARTITION BY mmsi ORDER BY distance_nm, neighbor_mmsi))::INT AS neighbor_rank,
    neighbor_mmsi, distance_nm
FROM pairs QUALIFY neighbor_rank <= 3"""

ANCHORAGE_CLUSTERS = f"""
WITH RECURSIVE stops AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY mmsi, start_time) AS id FROM ({VESSEL_STOPS})),
near AS MATERIALIZED (
    SELECT one.id AS a, other.id AS b FROM stops one JOIN stops other ON {distance_nm_sql("one.", "other.")} <= 1),
core AS MATERIALIZED (SELECT a AS id FROM near GROUP BY a HAVING count(*) > 3),
links AS MATERIALIZED (FROM near WHERE a IN (FROM core) AND b IN (FROM core)),
{_COMPONENTS},
labels AS (SELECT a AS id, min(lowest) AS name FROM near JOIN components ON node = b GROUP BY a)
SELECT stops.mmsi, stops.start_time, stops.id IN (FROM core) AS is_core,
    named.mmsi AS cluster_mmsi, named.start_time AS cluster_start
FROM stops LEFT JOIN labels USING (id) LEFT JOIN stops named ON named.id = labels.name"""
