"""Exact vessel proximity queries that avoid a cross join.

Positions are converted to 3D Cartesian points (``to_cartesian``) and compared only within the same grid cube.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    conv,
    count,
    explode,
    floor,
    lag,
    lit,
    log2,
    pmod,
    posexplode,
    row_number,
    sequence,
    shiftright,
    sort_array,
    spark_partition_id,
    sqrt,
    struct,
)

from wakeline.functions.clock import MINUTE, period_start
from wakeline.functions.geo import (
    AXES,
    EARTH_RADIUS_NM,
    chord_nm,
    distance_nm,
    to_cartesian,
    squared_chord,
)
from wakeline.operators.components import connected_components
from wakeline.operators.distribution import skew_join
from wakeline.operators.fleet import get_latest_coordinates
from wakeline.scratch import materialize

CUBE_COLUMNS = tuple(f"cube_{axis}" for axis in AXES)
TILE_VESSELS = 256

# Added to every search radius, so that floating-point error cannot cause a missed match.
_TOLERANCE_NM = 1e-7
_Z_ORDER_BITS = 21


def find_close_encounters(
    tracks: DataFrame,
    radius_nm: float = 0.25,
    bucket_seconds: int = 10 * MINUTE,
    tile_vessels: int = TILE_VESSELS,
) -> DataFrame:
    """Find pairs of vessels whose latest positions in the same time bucket are within ``radius_nm``.

    Each position is replicated to the cubes within half the radius, so matching positions always share a cube.
    Cubes are only a few radii wide, which keeps the number of comparisons proportional to the pairs found. A
    cube with more than ``tile_vessels`` vessels is salted into tiles that are joined in different tasks.
    """
    buffer_nm = chord_nm(radius_nm) / 2 + _TOLERANCE_NM
    bucket = period_start("report_time", bucket_seconds).alias("bucket")
    positions = get_latest_coordinates(tracks, [bucket]).withColumns(to_cartesian())
    replicated = _explode_to_nearby_cubes(
        positions, lit(buffer_nm), lit(8 * buffer_nm)
    ).drop(*AXES)
    shared_cubes = (
        replicated.groupBy("bucket", *CUBE_COLUMNS).count().filter("count > 1")
    )
    candidates = materialize(
        skew_join(replicated, shared_cubes, ["bucket", *CUBE_COLUMNS])
    )

    num_salts = ceil(col("count") / tile_vessels).cast("int")
    salt = pmod(F.hash("mmsi"), num_salts)
    all_salts = explode(sequence(lit(0), num_salts - 1))

    def build_join_side(prefix: str, row_salt: Column, col_salt: Column) -> DataFrame:
        fields = (
            col(name).alias(prefix + name)
            for name in ("mmsi", "latitude", "longitude", "lowest")
        )
        return candidates.select(
            "bucket",
            *CUBE_COLUMNS,
            row_salt.alias("row"),
            col_salt.alias("column"),
            *fields,
        )

    # Deduplicate pairs: exactly one shared cube is, on every axis, the lowest for at least one of the two positions.
    is_first_shared_cube = (
        col("a_lowest").bitwiseOR(col("b_lowest")) == 2 ** len(AXES) - 1
    )
    return (
        build_join_side("a_", salt, all_salts)
        .join(
            build_join_side("b_", all_salts, salt).hint("merge"),
            ["bucket", *CUBE_COLUMNS, "row", "column"],
        )
        .filter((col("a_mmsi") < col("b_mmsi")) & is_first_shared_cube)
        .withColumn("distance", distance_nm("a_", "b_"))
        .filter(col("distance") <= radius_nm)
        .groupBy(col("a_mmsi").alias("mmsi_a"), col("b_mmsi").alias("mmsi_b"))
        .agg(
            count("*").alias("bucket_count"),
            F.min("bucket").alias("first_bucket"),
            F.max("bucket").alias("last_bucket"),
            F.min("distance").alias("min_distance_nm"),
        )
    )


def find_encounter_groups(encounters: DataFrame, min_buckets: int = 3) -> DataFrame:
    """Find connected components of the ``find_close_encounters`` pairs seen in at least ``min_buckets`` buckets."""
    frequent_pairs = encounters.filter(col("bucket_count") >= min_buckets)
    edges = materialize(
        frequent_pairs.select(col("mmsi_a").alias("a"), col("mmsi_b").alias("b"))
    )
    node_degrees = (
        edges.select(explode(array("a", "b")).alias("node")).groupBy("node").count()
    )
    return node_degrees.join(connected_components(edges), "node").select(
        col("node").alias("mmsi"),
        col("component").alias("group_mmsi"),
        col("component_size").alias("group_size"),
        col("count").alias("partner_count"),
    )


def find_nearest_vessels(tracks: DataFrame, k: int = 3) -> DataFrame:
    """Find each vessel's ``k`` nearest neighbors by latest position, at any distance. Ties go to the lower MMSI.

    Vessels at the same position share one search, and only the ``k + 1`` with the lowest MMSIs can be returned
    as neighbors. Each position gets a radius guaranteed to contain that many vessels and searches cubes of about
    that size, so dense ports and the open sea both need only a few comparisons per vessel.
    """
    positions = materialize(get_latest_coordinates(tracks))
    mmsi_rank = row_number().over(
        Window.partitionBy("latitude", "longitude").orderBy("mmsi")
    )
    eligible = (
        positions.withColumn("seat", mmsi_rank)
        .filter(col("seat") <= k + 1)
        .withColumns(to_cartesian())
    )
    points = materialize(
        _with_search_radius(eligible, k).withColumn(
            "level", ceil(log2(2 * col("radius")))
        )
    )

    cube_size = F.pow(lit(2.0), "level")
    searches = _explode_to_nearby_cubes(
        points.filter("seat = 1"), col("radius"), cube_size
    )
    levels_in_use = points.agg(collect_set("level")).scalar()
    candidates = (
        points.withColumn("levels", levels_in_use)
        .withColumn("level", explode("levels"))
        .select(
            "level",
            *(
                floor(col(axis) / cube_size).alias(cube_col)
                for axis, cube_col in zip(AXES, CUBE_COLUMNS)
            ),
            *(
                col(name).alias(f"neighbor_{name}")
                for name in ("mmsi", "latitude", "longitude")
            ),
            struct(*AXES).alias("neighbor"),
        )
    )
    distance_window = Window.partitionBy("latitude", "longitude").orderBy(
        "distance_nm", "neighbor_mmsi"
    )
    neighbor_lists = (
        candidates.join(searches.hint("merge"), ["level", *CUBE_COLUMNS])
        .filter(
            squared_chord(struct(*AXES), col("neighbor"))
            <= col("radius") * col("radius")
        )
        .withColumn("distance_nm", distance_nm("neighbor_"))
        .withColumn("rank", row_number().over(distance_window))
        .filter(col("rank") <= k + 1)
        .groupBy("latitude", "longitude")
        .agg(
            sort_array(collect_list(struct("distance_nm", "neighbor_mmsi"))).alias(
                "shortlist"
            )
        )
    )
    without_self = F.slice(
        F.filter(
            "shortlist", lambda neighbor: neighbor["neighbor_mmsi"] != col("mmsi")
        ),
        1,
        k,
    )
    return (
        skew_join(positions, neighbor_lists, ["latitude", "longitude"])
        .select("mmsi", posexplode(without_self).alias("index", "other"))
        .select(
            "mmsi",
            (col("index") + 1).alias("neighbor_rank"),
            "other.neighbor_mmsi",
            "other.distance_nm",
        )
    )


def _explode_to_nearby_cubes(
    points: DataFrame, radius: Column, cube_size: Column
) -> DataFrame:
    """Replicate each point to every cube within ``radius`` along each axis.

    ``lowest`` is a bitmask of the axes on which the cube has the lowest index for that point.
    """
    lowest_mask = lit(0)
    for bit, (axis, cube_col) in enumerate(zip(AXES, CUBE_COLUMNS)):
        first = floor((col(axis) - radius) / cube_size)
        last = floor((col(axis) + radius) / cube_size)
        points = points.withColumn(cube_col, explode(sequence(first, last)))
        lowest_mask += (col(cube_col) == first).cast("int") * 2**bit
    return points.withColumn("lowest", lowest_mask)


def _with_search_radius(points: DataFrame, k: int) -> DataFrame:
    """Add a search ``radius`` that contains at least ``k`` other points.

    Any ``k`` points give an upper bound. Choosing them from both sides along a Z-order curve keeps it tight.
    """
    partitioned = (
        points.withColumn("curve", _z_order())
        .repartitionByRange("curve")
        .withColumn("range", spark_partition_id())
    )
    z_order_window = Window.partitionBy("range").orderBy("curve", "mmsi")
    point = struct(*AXES)
    max_squared_chord = lit((2 * EARTH_RADIUS_NM) ** 2)
    offsets = [offset for offset in range(-k, k + 1) if offset]
    neighbors = {
        f"beside_{index}": lag(point, offset).over(z_order_window)
        for index, offset in enumerate(offsets)
    }
    squared_chords = array(
        *(
            coalesce(squared_chord(point, col(name)), max_squared_chord)
            for name in neighbors
        )
    )
    radius = sqrt(sort_array(squared_chords)[k - 1]) + _TOLERANCE_NM
    return partitioned.withColumns(neighbors).select(
        *points.columns, radius.alias("radius")
    )


def _z_order() -> Column:
    """Return a point's Z-order (Morton) code as ``coarse`` and ``fine`` words, with micrometre-scale resolution."""
    quantized = [
        floor((col(axis) / (4 * EARTH_RADIUS_NM) + 0.5) * 2 ** (2 * _Z_ORDER_BITS))
        for axis in AXES
    ]

    def interleave_bits(words: list[Column]) -> Column:
        # Parsing binary digits as octal inserts two zero bits between adjacent bits.
        return sum(
            conv(F.bin(word), 8, 10).cast("bigint") * 2**bit
            for bit, word in enumerate(words)
        )

    return struct(
        interleave_bits(
            [shiftright(coordinate, _Z_ORDER_BITS) for coordinate in quantized]
        ).alias("coarse"),
        interleave_bits(
            [coordinate.bitwiseAND(2**_Z_ORDER_BITS - 1) for coordinate in quantized]
        ).alias("fine"),
    )
