"""Tests for timestamp, type code and geometry column expressions."""

from datetime import UTC, datetime, timedelta, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.builders import miles
from wakeline.functions import clock, geo
from wakeline.functions.categories import category_from_code, parse_type_code
from wakeline.functions.timestamps import RECEIVER_FORMATS, TimeFormat, parse_time
from wakeline.sources.inputs import create_small_df

TEXT = "text"


def evaluate(spark, texts, expression) -> dict:
    df = create_small_df(spark, [(text,) for text in texts], f"{TEXT} STRING")
    return dict(df.select(TEXT, expression).collect())


def read(spark, texts, **options) -> dict:
    return evaluate(spark, texts, clock.format_utc(parse_time(col(TEXT), **options)))


@pytest.mark.parametrize("ansi", [True, False])
def test_parse_time_accepts_supported_formats(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    expected = {
        "2026-07-02T12:00:00Z": "2026-07-02 12:00:00",
        "2026-07-02 12:00:00": "2026-07-02 12:00:00",
        "2026-07-02T16:00:00.9+04:00": "2026-07-02 12:00:00",
        "2026-07-02T23:59:59.999999999-03:30": "2026-07-03 03:29:59",
        "1969-12-31T23:59:59.5": "1969-12-31 23:59:59",
        "2025-03-09T02:30:00": "2025-03-09 02:30:00",
        "2024-02-29": "2024-02-29 00:00:00",
        "2026/7/2 9:05:00": "2026-07-02 09:05:00",
        "1782993600": "2026-07-02 12:00:00",
        "0000000000000000000000060": "1970-01-01 00:01:00",
        "20260702": "1970-08-23 11:58:22",
        "9223372036": "2262-04-11 23:47:16",
    }
    assert read(spark, expected) == expected


def test_parse_time_returns_null_for_invalid_input(spark):
    invalid_inputs = [
        *(
            None,
            "",
            "now",
            "12:00:00",
            "-1",
            "1782993600.5",
            "1782993600000",
            "9223372037",
            "9" * 30,
        ),
        *(
            "2025-02-29",
            "2026-07-02T24:00:00Z",
            "2026-07-02T12:00:60Z",
            "0000-01-01 00:00:00",
            "31/31/2026 1:00:00",
        ),
        *(
            "2026-07-02T12:00Z",
            "2026-7-2 12:00:00",
            "2026-07-02T12:00:00+0400",
            "2026-07-02T12:00:00+25:00",
        ),
        *(
            " 1782993600",
            "1782993600\n",
            "2026-07-02T12:00:00Z ",
            "١٧٨٢٩٩٣٦٠٠",
            "2/30/2026 1:00:00",
        ),
    ]
    assert read(spark, invalid_inputs) == dict.fromkeys(invalid_inputs)


def test_parse_time_respects_day_first_and_swaps_only_if_month_is_invalid(spark):
    texts = ["02/07/2026 1:00:00", "13/07/2026 1:00:00", "7/13/2026 1:00:00"]
    assert [time[:10] for time in read(spark, texts).values()] == [
        "2026-02-07",
        "2026-07-13",
        "2026-07-13",
    ]
    day_first = read(spark, texts, day_first=True)
    assert [time[:10] for time in day_first.values()] == [
        "2026-07-02",
        "2026-07-13",
        "2026-07-13",
    ]


def test_extra_formats_are_fallbacks_for_built_in_formats(spark):
    compact_format = TimeFormat(
        "compact", r"(\d{4})(\d\d)(\d\d)_(\d\d)(\d\d)", "$1-$2-$3 $4:$5:00"
    )
    texts = [
        "1782993600",
        "1782993600999",
        "1782993600.9",
        "02.07.2026 12:00:00",
        "20260702_1200",
    ]
    texts.append("2026-07-02 12:00:00.5 +0000 UTC")
    assert set(
        read(spark, texts, extra_formats=(*RECEIVER_FORMATS, compact_format)).values()
    ) == {"2026-07-02 12:00:00"}


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.datetimes(
            datetime(1970, 1, 2), datetime(2262, 1, 1), timezones=st.just(UTC)
        ),
        min_size=40,
    )
)
def test_timestamps_round_trip_across_formats(spark, instants):
    expected = {}
    for instant in instants:
        local_time = instant.astimezone(
            timezone(timedelta(minutes=30 * (instant.second % 48 - 24)))
        )
        formatted_times = [
            local_time.isoformat(),
            f"{instant:%Y/%m/%d %H:%M:%S}",
            f"{instant:%d/%m/%Y %H:%M:%S}",
        ]
        formatted_times.append(str(int(instant.replace(microsecond=0).timestamp())))
        expected |= dict.fromkeys(formatted_times, f"{instant:%Y-%m-%d %H:%M:%S}")
    assert read(spark, expected, day_first=True) == expected


def test_chart_labels_do_not_zero_pad_minutes(spark):
    label = clock.format_chart_label(clock.period_start(parse_time(col(TEXT)), 600))
    expected = {
        "2025-03-04 09:09:59": "2025-03-04 09:0:00",
        "1969-12-31 23:10:01": "1969-12-31 23:10:00",
    }
    assert evaluate(spark, expected, label) == expected


def test_parse_type_code(spark):
    expected = {
        "70": 70,
        "79.9": 79,
        "-0.5": 0,
        "8e1": 80,
        '"30"': 30,
        '" +84 "': 84,
        '"\\u00370"': 70,
    }
    expected |= dict.fromkeys(
        [
            None,
            "null",
            "true",
            '"70.9"',
            '""',
            "[70]",
            "2147483648",
            "1e999",
            "070",
            "NaN",
        ]
    )
    assert evaluate(spark, expected, parse_type_code(col(TEXT))) == expected


def test_category_ranges_are_inclusive(spark):
    expected = {
        "30": "Fishing",
        "70": "Cargo",
        "79": "Cargo",
        "80": "Tanker",
        "89": "Tanker",
    }
    expected |= dict.fromkeys([None, "0", "29", "31", "69", "90"], "Other")
    assert (
        evaluate(spark, expected, category_from_code(parse_type_code(col(TEXT))))
        == expected
    )


def test_distance_handles_antimeridian_antipodes_and_nulls(spark):
    pairs = [
        (10.0, 179.9, 10.0, -179.9),
        (26.0, 56.0, -26.0, -124.0),
        (26.0, 56.0, 26.0, 56.0),
        (None, 1.0, 2.0, 3.0),
    ]
    df = create_small_df(
        spark,
        pairs,
        "a_latitude DOUBLE, a_longitude DOUBLE, latitude DOUBLE, longitude DOUBLE",
    )
    distances = [row[0] for row in df.select(geo.distance_nm("a_")).collect()]
    assert distances == [
        pytest.approx(miles((10, 0), (10, 0.2))),
        pytest.approx(10_807.28, abs=0.01),
        0,
        None,
    ]


def test_cell_ids_preserve_index_order_and_round_trip(spark):
    cells = [(y, x) for y in (-720, -1, 0, 5) for x in (-1440, -1, 0, 1440)]
    ids_df = create_small_df(spark, cells, "y INT, x INT").select(
        geo.cell_id(col("y"), col("x")).alias("id")
    )
    assert [
        tuple(row)
        for row in ids_df.orderBy("id").select(*geo.decode_cell_id(col("id"))).collect()
    ] == cells
