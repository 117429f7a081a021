"""Explicit schemas for all inputs. The library never relies on schema inference."""

TRACK_SCHEMA = """
    mmsi BIGINT, ship_name STRING, ship_category STRING, latitude DOUBLE, longitude DOUBLE,
    sog DOUBLE, cog DOUBLE, heading INT, report_time TIMESTAMP
"""
TRACK_KEY = ("mmsi", "report_time")
TRACK_VALUES = (
    "ship_name",
    "ship_category",
    "latitude",
    "longitude",
    "sog",
    "cog",
    "heading",
)
TRACK_COLUMNS = ("mmsi", *TRACK_VALUES, "report_time")
TRACK_REQUIRED = ("mmsi", "ship_category", "latitude", "longitude", "report_time")

# Composite key that identifies and orders the batches or delivered files within a load.
LOAD_KEY = ("load_id", "file_name")

# A track table from a system that enforces no constraints and stores timestamps as strings.
UNCHECKED_TRACK_SCHEMA = """
    row_id BIGINT, mmsi BIGINT, ship_name STRING, ship_category STRING, latitude DOUBLE, longitude DOUBLE,
    sog DOUBLE, cog DOUBLE, heading INT, time_text STRING
"""

# The feed's raw JSON envelope. All keys are case-sensitive and optional.
ENVELOPE_TYPE = """STRUCT<
    MessageType: STRING,
    MetaData: STRUCT<MMSI: BIGINT, ShipName: STRING, time_utc: STRING, latitude: DOUBLE, longitude: DOUBLE>,
    Message: STRUCT<
        PositionReport: STRUCT<
            Mmsi: BIGINT, Latitude: DOUBLE, Longitude: DOUBLE, Sog: DOUBLE, Cog: DOUBLE, TrueHeading: INT>,
        ShipStaticData: STRUCT<Type: VARIANT>>>
"""

# A parsed envelope. `seq` is the arrival order, `batch_id` identifies the delivery, and `ship_type` is a JSON string.
MESSAGE_SCHEMA = """
    seq BIGINT, batch_id BIGINT, message_type STRING,
    meta_data STRUCT<mmsi: BIGINT, ship_name: STRING, time_utc: STRING, latitude: DOUBLE, longitude: DOUBLE>,
    message STRUCT<
        position_report: STRUCT<
            mmsi: BIGINT, latitude: DOUBLE, longitude: DOUBLE, sog: DOUBLE, cog: DOUBLE, true_heading: INT>,
        ship_static_data: STRUCT<ship_type: STRING>>
"""
MESSAGE_COLUMNS = ("seq", "batch_id", "message_type", "meta_data", "message")

# The two message types that carry data.
POSITION_REPORT = "PositionReport"
STATIC_DATA = "ShipStaticData"

# A flattened report as stored in CSV files.
REPORT_SCHEMA = """
    mmsi BIGINT, ship_name STRING, ship_type_code INT, latitude DOUBLE, longitude DOUBLE,
    sog DOUBLE, cog DOUBLE, heading INT, timestamp STRING
"""
REPORT_FIELDS = (
    "mmsi",
    "ship_name",
    "ship_type_code",
    "latitude",
    "longitude",
    "sog",
    "cog",
    "heading",
)

LINE_SCHEMA = "line_no BIGINT, line_text STRING"

# Delivered files archived as rows; `file_id` is the delivery order.
ARCHIVE_SCHEMA = "file_id BIGINT, file_name STRING, body STRING"

AREA_SCHEMA = """
    area_id BIGINT, area_name STRING, area_kind STRING,
    lat_min DOUBLE, lat_max DOUBLE, lon_min DOUBLE, lon_max DOUBLE
"""
