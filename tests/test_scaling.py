"""Tests for the physical plan properties that let jobs scale to large and skewed data."""

import re
from unittest import mock

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import col, desc, spark_partition_id, timestamp_seconds

from wakeline.operators import cleaning, feed_quality, fleet, legs, periods, statistics
from wakeline.operators.ordering import number_rows, with_preceding_max, with_offsets
from wakeline.queries import dashboard, feed, movement, places
from wakeline.scratch import materialize
from wakeline.sources.inputs import read_table
from wakeline.sources.json_records import write_records
from wakeline.sources.track_store import TrackStore

HOT_KEY_ROWS = 60_000


def get_query_plan(df: DataFrame) -> str:
    """Return the formatted query plan. After the DataFrame is collected, this is the final executed plan."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def largest_task_share(df: DataFrame) -> float:
    partition_sizes = (
        df.withColumn("task", spark_partition_id())
        .toArrow()["task"]
        .value_counts()
        .field("counts")
        .to_numpy()
    )
    return partition_sizes.max() / partition_sizes.sum()


@pytest.fixture
def one_vessel(spark):
    """Return a skewed track table with a single MMSI and a different ship name in every row."""
    return spark.range(HOT_KEY_ROWS).selectExpr(
        "1L AS mmsi",
        "string(id) AS ship_name",
        "'Cargo' AS ship_category",
        "20D AS latitude",
        "60D AS longitude",
        "0D AS sog",
        "0D AS cog",
        "0 AS heading",
        "timestamp_seconds(id * 300) AS report_time",
    )


def test_vessel_filter_is_pushed_down_but_category_filter_is_not(spark, small_data):
    tracks_df = read_table(spark, small_data, "tracks")
    for df in (
        fleet.get_snapshot(tracks_df, "Tanker", 7),
        fleet.get_vessel_history(tracks_df, 7),
    ):
        pushed_filters = re.findall(r"PushedFilters: .*", get_query_plan(df))
        assert pushed_filters and all(
            "EqualTo(mmsi,7)" in line and "category" not in line
            for line in pushed_filters
        )


def test_scans_prune_unused_columns(spark, small_data):
    trend_df = statistics.traffic_trend(read_table(spark, small_data, "tracks"))
    assert re.findall(r"ReadSchema: (.*)", get_query_plan(trend_df)) == [
        "struct<report_time:timestamp>"
    ]
    (read_schema,) = re.findall(
        r"ReadSchema: .*", get_query_plan(feed.vessel_types(spark, small_data))
    )
    assert "position_report" not in read_schema and "ship_name" not in read_schema


@pytest.mark.parametrize(
    "query",
    [
        feed.clean_messages,
        feed.cleaning_report,
        dashboard.last_seen,
        dashboard.search_vessels,
        movement.reporting_gaps,
        movement.fleet_playback,
        places.area_visits,
        places.port_flows,
        places.traffic_anomalies,
        places.close_encounters,
        places.nearest_vessels,
    ],
)
def test_plans_have_no_cross_joins_or_python_udfs(spark, small_data, query):
    assert not re.search(
        "Cartesian|NestedLoop|EvalPython|InArrow|InPandas",
        get_query_plan(query(spark, small_data)),
    )


def test_chained_track_operators_shuffle_the_reports_once(spark, small_data):
    for df in (
        movement.track_segments(spark, small_data),
        places.area_visits(spark, small_data),
    ):
        assert (
            len(
                re.findall(
                    r"hashpartitioning\(mmsi#\w+, (?:area_id#\w+, )?day#",
                    get_query_plan(df),
                )
            )
            == 1
        )


@pytest.mark.parametrize(
    "operator",
    [legs.track_legs, periods.vessel_identity_history, fleet.track_histories],
)
def test_single_vessel_is_distributed_across_tasks(one_vessel, many_tasks, operator):
    assert largest_task_share(operator(one_vessel)) < 0.25


def test_hot_date_partition_is_written_by_multiple_tasks(
    one_vessel, many_tasks, tmp_path
):
    single_day_df = one_vessel.withColumn(
        "report_time", timestamp_seconds(col("ship_name").cast("int"))
    )
    store = TrackStore.create(single_day_df, str(tmp_path))
    assert len(store.partitions()) == 1 and len(store.read().inputFiles()) == 8


def test_small_upsert_does_not_shuffle_stored_rows(one_vessel, many_tasks, tmp_path):
    store = TrackStore.create(one_vessel.limit(500), str(tmp_path))
    with mock.patch.object(
        TrackStore, "_write", autospec=True, side_effect=TrackStore._write
    ) as mock_write:
        store.upsert(materialize(one_vessel.limit(2)))
    plan = mock_write.call_args.args[1]._jdf.queryExecution().executedPlan().toString()
    new_rows_plan, stored_rows_plan = plan.split("BroadcastHashJoin")
    assert (
        new_rows_plan.count(" Exchange") == 1
        and " Exchange" not in stored_rows_plan
        and "LeftAnti" in stored_rows_plan
    )
    assert store.row_count() == 500


@pytest.mark.parametrize("collect_at_most", [3, 100])
def test_offsets_are_independent_of_collect_limit(spark, collect_at_most):
    blocks_df = with_offsets(
        spark.range(100).selectExpr("id", "id AS count"),
        ["id"],
        collect_at_most=collect_at_most,
    )
    assert sorted(map(tuple, blocks_df.collect())) == [
        (n, n, sum(range(n))) for n in range(100)
    ]


def test_ordered_write_caps_shuffle_partitions_to_keep_file_names_sortable(
    spark, configure
):
    configure({"spark.sql.shuffle.partitions": 250_000})
    partition_counts = []
    with mock.patch.object(DataFrameWriter, "json") as mock_write:
        mock_write.side_effect = lambda *_, **__: partition_counts.append(
            int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        write_records(spark.range(1), "unused")
    assert len(str(partition_counts[0] - 1)) == 5
    assert spark.conf.get("spark.sql.shuffle.partitions") == "250000"


def test_row_numbers_and_running_max_carry_across_blocks(spark, many_tasks):
    df = spark.range(-5_000, 5_000).selectExpr(
        "0 AS sender", "id * id * id * 1000 AS seq", "id AS value"
    )
    running_max_df = with_preceding_max(df, ["sender"], "seq", "value", "before")
    assert [
        row.value for row in running_max_df.where("NOT before <=> value - 1").collect()
    ] == [-5_000]
    assert largest_task_share(running_max_df) < 0.25
    assert (
        number_rows(df, "place", [desc("seq")]).where("place = 5000 - value").count()
        == 10_000
    )


@pytest.mark.parametrize(
    "operator", [cleaning.position_reports, feed_quality.collision_conflicts]
)
def test_hot_key_uses_skew_join_when_broadcast_is_disabled(spark, configure, operator):
    # Build a hot key: many distinct reports with the same vessel, batch and timestamp.
    metadata_sql = "7L AS mmsi, md5(string(id)) AS ship_name, '0' AS time_utc, 20D AS latitude, 60D AS longitude"
    position_sql = "named_struct('mmsi', 7L, 'latitude', 0D, 'longitude', 0D, 'sog', 1D, 'cog', 1D, 'true_heading', 1)"
    skewed_df = spark.range(HOT_KEY_ROWS, numPartitions=8).selectExpr(
        "id AS seq",
        "1L AS batch_id",
        "if(id = 0, 'ShipStaticData', 'PositionReport') AS message_type",
        f"struct({metadata_sql}) AS meta_data",
        f"struct({position_sql} AS position_report, struct('70' AS ship_type) AS ship_static_data) AS message",
    )
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    result_df = operator(materialize(skewed_df))
    result_df.collect()
    assert "skew=true" in get_query_plan(result_df)
