"""A full set of small input tables covering boundary values and malformed records.

All data, including the corrupted text, is synthetic.
"""

import csv
import io
import json
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.builders import (
    make_timestamp,
    make_envelope,
    position,
    make_static_message,
    make_static_envelope,
    make_track,
)
from wakeline.sources.inputs import TABLE_SCHEMAS

NAMES = [
    *(None, "", "  ", "@@", "ORCA", "ORCA @ @", " ORCA", "\tORCA", "orca", "N" * 3000),
    *(
        "ÉLAN",
        "Ｍ77",
        "ΟΔΟΣ",
        "🚢 X",
        'A, "B" \\',
        '""',
        "#1",
        "NULL",
        "a\x00b",
        "\r",
        "end\n",
    ),
]
TYPES = [
    "30",
    "70",
    "79.9",
    "89",
    "0",
    "-3",
    "8e1",
    '"74"',
    '" +84 "',
    '"70.9"',
    "[70]",
    "true",
    "null",
    "3000000000",
]
TIMESTAMPS = [
    "2025-03-09T05:30:00Z",
    "2025-03-09 05:30:00.999999999999",
    "2025-03-09T09:00:00.9+03:30",
    "2025-03-08T21:30:00-05:00",
    "1741498200",
    "2025/3/9 5:30:00",
    "3/9/2025 05:30:00",
    "09/03/2025 5:30:00",
    "3/3/2025 0:00:00",
    "13/03/2025 10:00:00",
    "03/13/2025 10:00:00",
    "2025-03-08",
    "1969-12-31 23:59:59.5",
    "1582-10-10 00:00:00",
    "9999-12-31 23:59:59",
    "2025-03-09T05:00:00-00:30",
    "0",
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "now",
    " 1741498200",
    "1741498200000",
    "1741498200.5",
    "2025-02-30 10:00:00",
    "31/31/2025 10:00:00",
    "0/5/2025 1:00:00",
    "2025-03-09T24:00:00Z",
    "9223372037",
    "9999999999999",
    "09.03.2025 05:30:00",
    "30.02.2025 05:30:00",
    "2025-03-09 05:30:00.1 +0000 UTC",
]
# Seconds between reports: values at and just above each operator threshold.
TIME_STEPS_SECONDS = [
    1,
    60,
    599,
    600,
    600,
    600,
    900,
    1800,
    1800,
    3600,
    3600,
    3601,
    21_600,
    21_601,
    86_400,
    259_200,
    259_201,
]
BERTHS = [
    (26.0, 56.5),
    (26.1, 56.4),
    (26.25, 56.75),
    (26.5, 56.5),
    (27.0, 56.5),
    (27.0, 56.4),
    (26.75, 56.25),
]
DISTANT_POSITIONS = [
    (12.0, 50.0),
    (28.0, 65.0),
    (0.0, 0.0),
    (-33.9, -70.1),
    (10.0, 179.999),
    (10.0, -179.999),
    (89.999, 5.0),
]
AREAS = [
    (1, "Inner", "port", 26.0, 26.1, 56.4, 56.5),
    (2, "Inner", "port", 26.05, 26.25, 56.4, 56.75),
    (3, None, "port", 27.0, 27.0, 56.4, 56.5),
    (4, "Inverted", "port", 26.6, 26.5, 56.5, 56.6),
    (5, "Everywhere", "sector", -1e9, 1e9, -1e9, 1e9),
    (6, "Range", "restricted", 20.0, 28.0, 60.0, 65.0),
    (7, "Corner", "restricted", 12.0, 20.0, 50.0, 60.0),
    (8, "South", "anchorage", -34.0, 0.0, -71.0, 0.0),
    (9, "Outer", "port", 26.7, 26.8, 56.2, 56.3),
]


def generate_tables() -> dict[str, list[tuple]]:
    rng = random.Random(11)
    return {
        "tracks": _generate_tracks(rng),
        "ais_messages": _messages(rng),
        "json_files": _generate_json_files(rng),
        "json_lines": _generate_json_lines(rng),
        "csv_files": _generate_csv_files(rng),
        "unchecked_tracks": _generate_unchecked_tracks(rng),
        "watch_areas": AREAS,
    }


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every input table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, ddl in TABLE_SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _generate_tracks(rng: random.Random) -> list[tuple]:
    rows = []
    for mmsi in [0, -5, 1, 2, 3, *range(770, 810)]:
        offset_seconds, location = rng.choice([0, 0, -1, 86_399]), rng.choice(
            BERTHS + DISTANT_POSITIONS
        )
        name = rng.choice(NAMES)
        category = "Cargo"
        speed = 0.0
        steps = TIME_STEPS_SECONDS if mmsi % 2 else TIME_STEPS_SECONDS[:11]
        for _ in range(900 if mmsi == 1 else rng.choice([1, 2, 40, 70])):
            if rng.random() < 0.25:
                location = rng.choice(
                    BERTHS if rng.random() < 0.85 else DISTANT_POSITIONS
                )
                speed = rng.choice([0.0, 0.5, 0.5, 0.51, -1.0, 1.0, 14.0])
                name = rng.choice(NAMES)
                category = rng.choice(
                    ["Cargo", "Tanker", "Tanker", "tanker", "Fishing", "Other"]
                )
            latitude, longitude = (
                value + rng.choice([0, 0, -0.002, -0.0041, -0.015])
                for value in location
            )
            sog = rng.choice([speed] * 8 + [None, 102.3, 200.0])
            cog = rng.choice([None, 0.0, 45.0, 360.0, 409.5])
            heading = rng.choice([None, -1, 0, 360, 511])
            rows.append(
                make_track(
                    mmsi,
                    make_timestamp(offset_seconds),
                    latitude,
                    longitude,
                    sog,
                    category,
                    name,
                    cog,
                    heading,
                )
            )
            offset_seconds += rng.choice(steps)
    # A chain of vessels across the antimeridian where only adjacent ones meet. The last leaves one time bucket too early.
    for mmsi, longitude, buckets in [
        (903, 179.996, 3),
        (901, 179.999, 3),
        (902, -179.998, 3),
        (900, -179.995, 2),
    ]:
        rows += [
            make_track(
                mmsi, make_timestamp(bucket * 600), 5.0, longitude + mmsi % 7 * 1e-5
            )
            for bucket in range(buckets)
        ]
    rng.shuffle(rows)
    return rows


def _generate_report(rng: random.Random) -> dict:
    latitude, longitude = rng.choice(
        [(20.0, 60.0)] * 6 + [(12.0, 50.0), (28.0, 65.0), (28.0001, 60.0), (None, 60.0)]
    )
    return {
        "mmsi": rng.choice([1, 1, 1, 2, 3, 4, 5, 0, None]),
        "time": rng.choice(TIMESTAMPS * 3 + INVALID_TIMESTAMPS),
        "lat": rng.choice([latitude] * 12 + [0.0]),
        "lon": longitude,
        "sog": rng.choice([10.0, 10.0, 0.0, None, 102.3]),
        "name": rng.choice(["ORCA"] * 20 + NAMES),
    }


def _messages(rng: random.Random) -> list[tuple]:
    rows, seq = [], -(2**43)
    for _ in range(900):
        seq += rng.choice([1, 7, 2**19, 2**36])
        batch = rng.choice([-1, 2, 2, 7, 10])
        draw = rng.random()
        if draw < 0.04:
            rows.append(
                make_static_message(
                    seq,
                    rng.choice([1, 2, 3, 4, 0, None]),
                    rng.choice([*TYPES, None]),
                    batch,
                )
            )
        elif draw < 0.08:
            rows.append(
                (
                    seq,
                    batch,
                    rng.choice([None, "PositionReport", "positionreport"]),
                    None,
                    None,
                )
            )
        else:
            body = rng.choice([(None, None, None), (2, 21.0, 61.0), (0, 0.0, math.nan)])
            report = _generate_report(rng) | rng.choice(
                [{}] * 12 + [{"lat": math.nan}, {"sog": math.nan}]
            )
            rows.append(position(seq, **report, batch=batch, body=body))
    return [
        *rows,
        make_static_message(seq + 1, 5, "80", batch=5),
        position(seq + 2, 6, "1/2/2025 0:00:00", name="TWO\r\nLINES"),
    ]


def _generate_envelope(rng: random.Random) -> dict:
    if rng.random() < 0.12:
        return make_static_envelope(
            rng.choice([1, 2, 3, "4"]), json.loads(rng.choice(TYPES))
        )
    type_mismatches = [
        {"mmsi": "1"},
        {"mmsi": 10**20},
        {"time": 1741498200},
        {"lat": "20"},
        {"sog": [1]},
        {"lat": 20},
    ]
    envelope = make_envelope(
        **_generate_report(rng) | rng.choice([{}] * 20 + type_mismatches)
    )
    return envelope | rng.choice(
        [{}] * 20
        + [{"MetaData": None}, {"Message": "?"}, {"MessageType": None}, {"x": {}}]
    )


def _generate_json_files(rng: random.Random) -> list[tuple]:
    bodies = [
        json.dumps(
            [_generate_envelope(rng) for _ in range(size)],
            indent=indent,
            ensure_ascii=indent is None,
        )
        for size, indent in [(1, None), (120, 2), (40, None), (40, 1), (15, None)]
    ]
    valid = json.dumps(make_envelope(9, TIMESTAMPS[0]))
    bodies += [
        None,
        "",
        "[]",
        valid,
        f"[{valid}",
        f"[{valid}] x",
        f"[{valid}][]",
        f"[{valid}, null]",
        f"[{valid}, 1]",
    ]
    return [
        (file_id, f"z{-file_id} ü/+.json", body)
        for file_id, body in zip(range(-20, 200, 9), bodies)
    ]


def _generate_json_lines(rng: random.Random) -> list[tuple]:
    valid = json.dumps(make_envelope(9, TIMESTAMPS[0]))
    lines = [json.dumps(_generate_envelope(rng)) for _ in range(200)]
    lines += [
        None,
        "",
        " \t",
        "null",
        "17",
        "{}",
        f" {valid} ",
        f"[{valid}]",
        valid[:-1],
        valid + valid,
        f"{valid},{valid}",
    ]
    return [(index * 3 - 50, line) for index, line in enumerate(lines)]


def _generate_csv_files(rng: random.Random) -> list[tuple]:
    header = (
        "mmsi,ship_name,ship_type_code,latitude,longitude,sog,cog,heading,timestamp"
    )
    bodies = [None, "", header, header + "\r\n"]
    for line_ending, quoting in [
        ("\n", csv.QUOTE_MINIMAL),
        ("\r\n", csv.QUOTE_ALL),
        ("\r\n", csv.QUOTE_MINIMAL),
    ] * 2:
        buffer = io.StringIO()
        writer = csv.writer(buffer, lineterminator=line_ending, quoting=quoting)
        for index in range(70):
            _, time, latitude, longitude, sog, _ = _generate_report(rng).values()
            mmsi = rng.choice(
                [
                    1,
                    " 2 ",
                    "3.0",
                    None,
                    len(bodies) * 100 + index,
                    len(bodies) * 100 + index,
                ]
            )
            name = rng.choice([*NAMES, "TWO\r\nLINES", '"'])
            code = rng.choice([30, " 84 ", "30.0", 70, None])
            record = [
                mmsi,
                name,
                code,
                latitude,
                longitude,
                sog,
                rng.choice(["1e2", "1d", "NaN", "12,5"]),
                511,
                time,
            ]
            writer.writerow(
                rng.choice([record] * 12 + [record[:-1], [*record, ""], [*record, "x"]])
            )
        bodies.append(
            header
            + line_ending
            + buffer.getvalue().removesuffix(rng.choice([line_ending, ""]))
        )
    return [
        (file_id, f"{99 - file_id}.csv", body)
        for file_id, body in enumerate(bodies, start=3)
    ]


def _generate_unchecked_tracks(rng: random.Random) -> list[tuple]:
    rows = []
    for row_id in range(250):
        mmsi, time, latitude, longitude, sog, name = _generate_report(rng).values()
        category = rng.choice(
            ["Cargo", " tanker ", "FISHING", "Other", "", None, "TanKer"]
        )
        rows += [
            (row_id, mmsi, name, category, latitude, longitude, sog, 90.0, 511, time)
        ] * rng.choice([1, 1, 3])
    return [
        *rows,
        (250, 7, None, "Cargo", None, 70.0, None, None, None, "2025-03-09 05:30:00\n"),
    ]
