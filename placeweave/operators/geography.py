"""Geospatial operators for the place graph: states, distances, grid cells and boundaries.

``places`` is always a gazetteer deduplicated by name, as returned by ``build_gazetteer_lookup``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeweave.functions.columns import alias_columns
from placeweave.functions.geo import edge_length_km, has_valid_coordinates
from placeweave.operators.edges import symmetrize_edges
from placeweave.operators.gazetteer import join_endpoint_attributes
from placeweave.operators.joins import Lookup
from placeweave.workspace import checkpoint

UNKNOWN_STATE = "(unknown)"
UNKNOWN_DISTANCE = -1


def aggregate_state_flows(edges: DataFrame, places: DataFrame) -> DataFrame:
    """Aggregate edge count, weight and share of total weight per unordered pair of states."""
    states = [
        F.coalesce(column, F.lit(UNKNOWN_STATE))
        for column in ("src_admin", "dst_admin")
    ]
    flows = checkpoint(
        join_endpoint_attributes(edges, places, "admin")
        .groupBy(
            F.least(*states).alias("state_a"), F.greatest(*states).alias("state_b")
        )
        .agg(*_flow_aggregates()),
        weight=F.sum(F.col("total_weight").cast("double")),
    )
    return flows.frame.withColumn(
        "share", F.col("total_weight") / (flows.metrics["weight"] or 1)
    )


def compute_distance_decay(
    edges: DataFrame, places: DataFrame, band_km: int = 100
) -> DataFrame:
    """Aggregate edge count and weight per distance band; band -1 holds edges of unknown length."""
    band = F.coalesce(
        F.floor(edge_length_km() / band_km) * band_km, F.lit(UNKNOWN_DISTANCE)
    )
    return (
        join_endpoint_attributes(edges, places, "lat", "lng")
        .groupBy(band.cast("int").alias("band_km"))
        .agg(*_flow_aggregates())
        .withColumn("mean_weight", F.col("total_weight") / F.col("n_edges"))
    )


def aggregate_grid_flows(
    edges: DataFrame, places: DataFrame, cell_sizes: Sequence[int]
) -> DataFrame:
    """Aggregate edge count and weight per cell size (in degrees) and unordered pair of grid cells."""

    def grid_cell(endpoint: str) -> Column:
        x, y = (
            F.floor(F.col(f"{endpoint}_{axis}") / F.col("cell_deg"))
            for axis in ("lng", "lat")
        )
        return F.struct(x.cast("int").alias("x"), y.cast("int").alias("y"))

    first = F.least(grid_cell("src"), grid_cell("dst"))
    second = F.greatest(grid_cell("src"), grid_cell("dst"))
    coordinates = Lookup(
        places.filter(has_valid_coordinates()).select("city", "lat", "lng"), "city"
    )
    return (
        coordinates.join_ends(edges)
        .withColumn("cell_deg", F.explode(F.lit(list(cell_sizes))))
        .groupBy(
            "cell_deg",
            first.x.alias("x1"),
            first.y.alias("y1"),
            second.x.alias("x2"),
            second.y.alias("y2"),
        )
        .agg(*_flow_aggregates())
    )


def impute_missing_coordinates(edges: DataFrame, places: DataFrame) -> DataFrame:
    """Return vertices lacking valid coordinates, imputed as the weighted mean of geocoded neighbours."""
    coordinates = Lookup(
        places.select("city", "lat", "lng", has_valid_coordinates().alias("placed")),
        "city",
    )
    unlocated_edges = coordinates.join(
        symmetrize_edges(edges), "src", how="left", prefix="src_"
    ).filter("src_placed IS NOT TRUE")
    reason = F.when(F.col("src_placed").isNull(), "unlisted").otherwise("bad_position")
    weight = F.when(F.col("placed"), F.col("weight").cast("double"))
    return (
        coordinates.join(unlocated_edges, "dst", how="left")
        .groupBy(F.col("src").alias("node"), reason.alias("reason"))
        .agg(
            F.count(weight).alias("n_placed"),
            (F.sum(weight * F.col("lat")) / F.sum(weight)).alias("lat"),
            (F.sum(weight * F.col("lng")) / F.sum(weight)).alias("lng"),
        )
    )


def join_enclosing_feature(
    points: DataFrame, key: str, boundaries: DataFrame, label: Column
) -> DataFrame:
    """Add the ``label`` of each point's first match from :func:`find_containing_polygons`."""
    matches = find_containing_polygons(points, key, boundaries, label)
    first_matches = matches.groupBy(key).agg(
        F.min_by("label", "feature_no").alias("label")
    )
    return points.join(first_matches, key, "left")


def count_region_mentions(
    entity_sets: DataFrame, places: DataFrame, boundaries: DataFrame
) -> DataFrame:
    """Count each polygon feature's mentioned cities (``n_cities``) and their pages (``n_pages``).

    ``entity_sets`` has each page's ``doc_key`` and ``entities``. Where regions overlap, a place
    counts towards each of them.
    """
    regions = checkpoint(
        boundaries.filter("geometry_type IN ('Polygon', 'MultiPolygon')")
    ).frame
    city_regions = find_containing_polygons(places, "city", regions, F.col("file_name"))
    city_regions = Lookup(
        city_regions.selectExpr("city", "label AS file_name", "feature_no"), "city"
    )
    region_keys = ["file_name", "feature_no"]
    counts = (
        city_regions.join(
            entity_sets.select("doc_key", F.explode("entities").alias("city"))
        )
        .groupBy(region_keys)
        .agg(
            *alias_columns(
                n_cities=F.count_distinct("city"), n_pages=F.count_distinct("doc_key")
            )
        )
    )
    return regions.join(counts, region_keys, "left").fillna(0, ["n_cities", "n_pages"])


def find_containing_polygons(
    points: DataFrame, key: str, boundaries: DataFrame, label: Column
) -> DataFrame:
    """Return ``(key, feature_no, label)`` for each polygon containing a point's ``lng`` and ``lat``.

    Uses ray casting: a point is inside a ring if a ray from it crosses the ring an odd number of
    times. Segments are bucketed into narrow latitude bands, so a point is joined only to segments
    that its ray could cross. ``key`` must uniquely identify a point.
    """
    segments = checkpoint(
        _extract_ring_segments(boundaries, label),
        south=F.min(F.least("y1", "y2")),
        north=F.max(F.greatest("y1", "y2")),
        height=F.avg(F.abs(F.col("y2") - F.col("y1"))),
    )
    # Using the mean segment height keeps the average replication below three copies per segment.
    band_height = segments.metrics["height"] or 1.0
    x1, y1, x2, y2, lng, lat = map(F.col, ("x1", "y1", "x2", "y2", "lng", "lat"))
    spanned_bands = F.sequence(F.floor(y1 / band_height), F.floor(y2 / band_height))
    segments_by_band = Lookup(
        segments.frame.withColumn("band", F.explode(spanned_bands)), "band"
    )

    candidates = points.filter(
        lat.between(segments.metrics["south"], segments.metrics["north"])
    )
    ray_intersects = ((y1 > lat) != (y2 > lat)) & (
        lng < x1 + (x2 - x1) * (lat - y1) / (y2 - y1)
    )
    group_keys = [key, "feature_no", "label", "polygon_no"]
    return (
        segments_by_band.join(
            candidates.select(
                key, "lng", "lat", F.floor(lat / band_height).alias("band")
            )
        )
        .filter(ray_intersects)
        .groupBy(*group_keys, "ring_no")
        .agg(F.bit_xor(F.lit(1)).alias("inside"))
        .filter("inside = 1")
        .groupBy(*group_keys)
        .agg(F.max("ring_no").alias("last_ring"))
        .filter("last_ring = 0")
        .select(key, "feature_no", "label")
    )


def _extract_ring_segments(boundaries: DataFrame, label: Column) -> DataFrame:
    """Close each ring and return its segments, excluding horizontal ones, which no ray can cross."""
    rings = boundaries.select(
        "feature_no",
        label.alias("label"),
        F.posexplode("polygons").alias("polygon_no", "rings"),
    ).select(
        "feature_no",
        "label",
        "polygon_no",
        F.posexplode("rings").alias("ring_no", "ring"),
    )
    next_vertices = F.concat(F.slice("ring", 2, F.size("ring")), F.slice("ring", 1, 1))
    segments = F.zip_with(
        "ring",
        next_vertices,
        lambda a, b: F.struct(
            F.get(a, 0).alias("x1"),
            F.get(a, 1).alias("y1"),
            F.get(b, 0).alias("x2"),
            F.get(b, 1).alias("y2"),
        ),
    )
    return rings.select("*", F.inline(segments)).drop("ring").filter("y1 != y2")


def _flow_aggregates() -> list[Column]:
    return [F.count("*").alias("n_edges"), F.sum("weight").alias("total_weight")]
