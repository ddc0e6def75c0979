"""Rasterize graphs and region boundaries. Output size is bounded by resolution, not input size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placeweave.functions.columns import alias_columns
from placeweave.functions.geo import has_valid_coordinates
from placeweave.operators.joins import Lookup
from placeweave.workspace import checkpoint, choose_partition_count

PIXELS_PER_DEGREE = 16


def rasterize_edges(
    edges: DataFrame, places: DataFrame, pixels_per_degree: int = PIXELS_PER_DEGREE
) -> DataFrame:
    """Return the edge count, total weight and maximum weight for each covered pixel ``(x, y)``.

    An edge with valid endpoint coordinates is a straight line with one pixel per step along its
    major axis. Edges between the same two pixels are pre-aggregated, so each line is drawn once.
    """
    _check_resolution(pixels_per_degree)
    x, y = (F.floor(F.col(axis) * pixels_per_degree) for axis in ("lng", "lat"))
    pixels = places.filter(has_valid_coordinates()).select(
        "city", F.struct(*alias_columns(x=x, y=y)).alias("pixel")
    )
    endpoints = ("src_pixel", "dst_pixel")
    lines = checkpoint(
        Lookup(pixels, "city")
        .join_ends(edges)
        .groupBy(*alias_columns(p=F.least(*endpoints), q=F.greatest(*endpoints)))
        .agg(
            *alias_columns(n=F.count("*"), total=F.sum("weight"), most=F.max("weight"))
        )
        .withColumn("steps", F.expr("greatest(abs(q.x - p.x), abs(q.y - p.y))")),
        pixels=F.sum(F.col("steps") + 1),
    )
    n_partitions = choose_partition_count(
        edges.sparkSession, lines.metrics["pixels"] or 0
    )
    return (
        lines.frame.repartition(n_partitions, "p", "q")
        .withColumn("step", F.expr("explode(sequence(0, steps))"))
        .groupBy(
            *alias_columns(
                x=_interpolate_coordinate("x"), y=_interpolate_coordinate("y")
            )
        )
        .agg(
            *alias_columns(
                n_edges=F.sum("n"),
                total_weight=F.sum("total"),
                max_weight=F.max("most"),
            )
        )
    )


def rasterize_regions(
    regions: DataFrame, by: Sequence[str], pixels_per_degree: int = PIXELS_PER_DEGREE
) -> DataFrame:
    """Return ``(*by, y, x_from, x_to)`` for each maximal run of pixels that a region covers.

    The ``by`` columns identify a region. It covers a pixel whose centre lies inside the exterior
    ring of one of its ``polygons`` and outside that polygon's holes. Uses scanline filling: only
    boundary crossings are computed, never individual pixels, and scanlines are filled independently.
    """
    _check_resolution(pixels_per_degree)
    ring_window = Window.partitionBy(*by, "y", "polygon", "ring").orderBy("x")
    is_entering = F.row_number().over(ring_window) % 2 == 1
    crossings = _find_scanline_crossings(regions, by, pixels_per_degree).repartition(
        *by, "y"
    )
    deltas = crossings.withColumn(
        "step", F.when(is_entering == (F.col("ring") == 0), 1).otherwise(-1)
    )
    run_boundaries = _find_run_boundaries(
        _find_run_boundaries(deltas, [*by, "y", "polygon"]), [*by, "y"]
    )
    x_to = F.lead("x").over(Window.partitionBy(*by, "y").orderBy("x")) - 1
    runs = run_boundaries.withColumn("x_to", x_to).filter("step > 0")
    return runs.select(
        *by, *map(F.expr, ("int(y) y", "int(x) x_from", "int(x_to) x_to"))
    )


def _check_resolution(pixels_per_degree: int) -> None:
    if pixels_per_degree <= 0:
        raise ValueError(f"pixels_per_degree must be positive; got {pixels_per_degree}")


def _find_scanline_crossings(
    regions: DataFrame, by: Sequence[str], pixels_per_degree: int
) -> DataFrame:
    """Return the first pixel ``x`` at or after each crossing of a ring segment and scanline ``y``."""
    # In these units, pixel centres have integer coordinates.
    x, y = (f"get(position, {axis}) * {pixels_per_degree} - 0.5D" for axis in (0, 1))
    points = f"transform(positions, position -> named_struct('x', {x}, 'y', {y}))"
    next_points = "array_append(slice(p, 2, size(p)), get(p, 0))"
    return (
        regions.select(*by, F.posexplode("polygons").alias("polygon", "rings"))
        .select(*by, "polygon", F.posexplode("rings").alias("ring", "positions"))
        .withColumn(
            "p", F.expr(f"filter({points}, point -> point.x + point.y IS NOT NULL)")
        )
        .withColumn("q", F.expr(next_points))
        .select(*by, "polygon", "ring", F.inline(F.arrays_zip("p", "q")))
        .filter("ceil(p.y) != ceil(q.y)")
        .selectExpr(
            "*",
            "explode(sequence(ceil(least(p.y, q.y)), ceil(greatest(p.y, q.y)) - 1)) y",
        )
        .withColumn("x", F.expr("ceil(p.x + (q.x - p.x) * (y - p.y) / (q.y - p.y))"))
        .drop("p", "q")
    )


def _find_run_boundaries(deltas: DataFrame, group_keys: list[str]) -> DataFrame:
    """Find where the running sum of ``step`` along ``x`` starts (1) and stops (-1) being positive."""
    summed = deltas.groupBy(*group_keys, "x").agg(F.sum("step").alias("step"))
    summed = summed.withColumn(
        "level", F.sum("step").over(Window.partitionBy(group_keys).orderBy("x"))
    )
    transition = F.expr("int(level > 0) - int(level - step > 0)")
    return summed.withColumn("step", transition).filter("step != 0").drop("level")


def _interpolate_coordinate(axis: str) -> Column:
    """Interpolate a line's coordinate at ``step``, rounding half up with integer arithmetic."""
    denominator = "2 * greatest(steps, 1)"
    numerator = f"2 * (q.{axis} - p.{axis}) * step + greatest(steps, 1)"
    return F.expr(
        f"int(p.{axis} + ({numerator} - pmod({numerator}, {denominator})) div ({denominator}))"
    )
