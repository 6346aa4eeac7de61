"""Coverage insights from silver readings: the impact of signal strength on service, and poor-coverage areas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellmart.functions import bands, alias_columns
from cellmart.operators.components import connected_components
from cellmart.plans.insights import ratio_to_baseline
from cellmart.session import materialize

# An area has poor coverage if its percentage of Poor readings exceeds the first threshold; otherwise
# it has excellent coverage if its percentage of Excellent readings exceeds the second.
POOR_COVERAGE_THRESHOLD_PCT = 30
EXCELLENT_COVERAGE_THRESHOLD_PCT = 50

# The coverage target is met when more than this percentage of readings are Excellent or Good.
COVERAGE_TARGET_PCT = 80

# Map tiles are 1/128 of a degree wide, a little under a kilometre.
TILES_PER_DEGREE = 128

# Tile IDs are row-major. Each grid row is padded at both ends to prevent wraparound at longitude 180.
_GRID_HALF_WIDTH = 180 * TILES_PER_DEGREE + 1
_GRID_WIDTH = 2 * _GRID_HALF_WIDTH + 1


def _count_readings_in_category(category: str) -> Column:
    return F.count_if(F.col("signal_category") == category)


def _has_poor_coverage() -> Column:
    return (
        F.col("poor_readings") * 100 > F.col("readings") * POOR_COVERAGE_THRESHOLD_PCT
    )


def throughput_by_category(readings: DataFrame) -> DataFrame:
    """Compute throughput per signal category, also as a percentage of Excellent and as a 5G-to-4G ratio."""

    def avg_throughput(generation: str) -> Column:
        return F.avg(
            F.when(F.col("network_type_clean") == generation, F.col("throughput_mbps"))
        )

    categories_df = readings.groupBy("signal_category").agg(
        *alias_columns(
            measurements=F.count("*"),
            avg_throughput_mbps=F.avg("throughput_mbps"),
            avg_latency_ms=F.avg("latency_ms"),
            throughput_5g_mbps=avg_throughput("5G"),
            throughput_4g_mbps=avg_throughput("4G/LTE"),
        )
    )
    ratio_to_excellent = ratio_to_baseline(
        "avg_throughput_mbps", F.col("signal_category") == "Excellent"
    )
    return categories_df.select(
        "signal_category",
        "measurements",
        "avg_throughput_mbps",
        "avg_latency_ms",
        (ratio_to_excellent * 100).alias("pct_of_excellent"),
        "throughput_5g_mbps",
        "throughput_4g_mbps",
        F.try_divide("throughput_5g_mbps", "throughput_4g_mbps").alias("gain_5g"),
    )


def coverage_goal(readings: DataFrame) -> DataFrame:
    """Compare the percentage of Excellent or Good readings to the coverage target, per locality and generation.

    ``readings_short`` is the number of other readings that would have to improve to Good to meet the target.
    """
    total_count = F.count("*")
    acceptable_count = _count_readings_in_category(
        "Excellent"
    ) + _count_readings_in_category("Good")
    required_count = F.floor(total_count * COVERAGE_TARGET_PCT / 100) + 1
    return readings.groupBy(
        "locality", F.col("network_type_clean").alias("generation")
    ).agg(
        *alias_columns(
            readings=total_count,
            acceptable_readings=acceptable_count,
            pct_acceptable=acceptable_count * 100.0 / total_count,
            meets_goal=acceptable_count >= required_count,
            readings_short=F.greatest(required_count - acceptable_count, F.lit(0)),
        )
    )


def signal_against_drops(readings: DataFrame, sessions: DataFrame) -> DataFrame:
    """Compare drop rates under poor and excellent coverage, and correlate poor signal with drops, per generation.

    Both tables are pre-aggregated on the join key, so the join is one-to-one.
    """
    coverage_df = readings.groupBy(
        *alias_columns(location="locality", generation="network_type_clean")
    ).agg(
        *alias_columns(
            readings=F.count("*"),
            poor_readings=_count_readings_in_category("Poor"),
            excellent_readings=_count_readings_in_category("Excellent"),
        )
    )
    session_counts_df = sessions.groupBy(
        "location", bands.generation("network_type").alias("generation")
    ).agg(
        *alias_columns(sessions=F.count("*"), dropped=F.count_if("dropped_connection"))
    )
    is_poor = _has_poor_coverage()
    is_excellent = ~is_poor & (
        F.col("excellent_readings") * 100
        > F.col("readings") * EXCELLENT_COVERAGE_THRESHOLD_PCT
    )

    def drop_rate(condition: Column) -> Column:
        return (
            F.sum(F.when(condition, F.col("dropped")))
            * 100.0
            / F.sum(F.when(condition, F.col("sessions")))
        )

    metrics = alias_columns(
        locations=F.count("*"),
        poor_locations=F.count_if(is_poor),
        excellent_locations=F.count_if(is_excellent),
        poor_drop_rate_pct=drop_rate(is_poor),
        excellent_drop_rate_pct=drop_rate(is_excellent),
        drop_ratio=F.try_divide(drop_rate(is_poor), drop_rate(is_excellent)),
        correlation=_safe_corr(
            F.col("poor_readings") / F.col("readings"),
            F.col("dropped") / F.col("sessions"),
        ),
    )
    return (
        coverage_df.join(session_counts_df, ["location", "generation"])
        .groupBy("generation")
        .agg(*metrics)
    )


def _safe_corr(x: Column, y: Column) -> Column:
    """Return a Pearson correlation aggregate that is null if either input is constant, where ``F.corr`` raises."""
    both_have_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(
        both_have_variance,
        F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)),
    )


def find_poor_coverage_tiles(readings: DataFrame) -> DataFrame:
    """Return map tiles with poor coverage, ignoring readings with null, out-of-range or (0, 0) coordinates."""
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    has_valid_coords = (
        latitude.between(-90, 90)
        & longitude.between(-180, 180)
        & ((latitude != 0) | (longitude != 0))
    )
    tile_cols = alias_columns(
        tile_y=F.floor(latitude * TILES_PER_DEGREE).cast("int"),
        tile_x=F.floor(longitude * TILES_PER_DEGREE).cast("int"),
    )
    counts = alias_columns(
        readings=F.count("*"), poor_readings=_count_readings_in_category("Poor")
    )
    return (
        readings.filter(has_valid_coords)
        .groupBy(*tile_cols)
        .agg(*counts)
        .filter(_has_poor_coverage())
    )


def holes(readings: DataFrame) -> DataFrame:
    """Group poor-coverage tiles into coverage holes: 8-connected components labelled by their lowest-ID tile."""
    # Merge horizontally adjacent tiles into runs first, which makes the graph much smaller.
    # Each window partition is one grid row, so its size is bounded by the grid width.
    row_window = Window.partitionBy("tile_y").orderBy("tile_x")
    tile_id = (
        F.col("tile_y").cast("long") * _GRID_WIDTH + F.col("tile_x") + _GRID_HALF_WIDTH
    )
    is_run_start = ~F.lag("tile_x").over(row_window).eqNullSafe(F.col("tile_x") - 1)
    tiles_df = find_poor_coverage_tiles(readings).withColumns(
        {"tile": tile_id, "run": F.when(is_run_start, tile_id)}
    )
    tiles_df = materialize(
        tiles_df.withColumn("run", F.max("run").over(row_window)), "weak-tiles"
    )

    tile_above = F.col("tile") + _GRID_WIDTH
    adjacent_df = tiles_df.select(
        F.explode(F.sequence(tile_above - 1, tile_above + 1)).alias("tile"),
        F.col("run").alias("below"),
    )
    components_df = connected_components(
        adjacent_df.join(tiles_df, "tile").select("below", "run").distinct()
    )

    labelled_df = tiles_df.join(
        components_df.withColumnRenamed("node", "run"), "run", "left"
    )
    labelled_df = labelled_df.withColumn("hole", F.coalesce("component", "run"))
    hole_sizes_df = materialize(
        labelled_df.groupBy("hole").agg(F.count("*").alias("hole_tiles")), "hole-sizes"
    )
    return labelled_df.join(hole_sizes_df, "hole").select(
        "tile_y",
        "tile_x",
        "readings",
        "poor_readings",
        F.floor(F.col("hole") / _GRID_WIDTH).cast("int").alias("hole_y"),
        (F.pmod("hole", _GRID_WIDTH) - _GRID_HALF_WIDTH).cast("int").alias("hole_x"),
        "hole_tiles",
    )
