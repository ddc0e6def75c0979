"""DuckDB reference SQL for the queries in :mod:`placeweave.plans.maps`."""

from placeweave.plans.inputs_sql import CITY_GRAPH, PLACE_GRAPH

_MARKER_COLUMNS = """lng, lat, population, population / 1000 AS size,
    coalesce(population >= 500000, true) AS labelled"""
_EDGES_WITH_ENDPOINTS = (
    "edges JOIN nodes a ON a.node = src JOIN nodes b ON b.node = dst"
)
_SCORED = f"""{PLACE_GRAPH},
scored AS (
    SELECT *, sqrt(if(weight_norm > 0.25, weight_norm, 0.001)) AS strength FROM (
        SELECT *,
            (weight - min(weight) OVER ()) / nullif(max(weight) OVER () - min(weight) OVER (), 0)
                AS weight_norm
        FROM edges
    )
)"""

CRAWL_TO_MAP = f"""
WITH {CITY_GRAPH},
listed AS (SELECT * FROM cities QUALIFY line_no = max(line_no) OVER (PARTITION BY lower(city)))
SELECT node, degree, {_MARKER_COLUMNS} FROM degrees LEFT JOIN listed ON lower(city) = node
"""

NODE_LAYER = f"""
WITH {PLACE_GRAPH}
SELECT node, {_MARKER_COLUMNS} FROM nodes
"""

EDGE_STRENGTH = f"""
WITH {_SCORED}
SELECT * FROM scored
"""

STRENGTH_HISTOGRAM = f"""
WITH {_SCORED},
summary AS (
    SELECT count(*) AS n, min(strength) AS low, max(strength) AS high,
        quantile_cont(strength, 0.75) - quantile_cont(strength, 0.25) AS iqr
    FROM scored HAVING count(*) > 0
),
sized AS (
    SELECT low, high, least(50, CASE WHEN low = high THEN 1 WHEN iqr < 1e-15 THEN floor(sqrt(n))
        ELSE ceil((high - low) / (2 * iqr / cbrt(n))) END)::INT AS k
    FROM summary
),
bins AS (
    SELECT bin::INT AS bin, bin = k AS is_last, low + (high - low) / k * (bin - 1) AS lo,
        if(bin = k, high, low + (high - low) / k * bin) AS hi
    FROM (SELECT *, unnest(generate_series(1, k)) AS bin FROM sized)
)
SELECT bin, lo, hi, count(strength) AS n_edges
FROM bins LEFT JOIN scored ON strength >= lo AND (strength < hi OR is_last) GROUP BY ALL
"""

MAJOR_SUBGRAPH = f"""
WITH {PLACE_GRAPH}
SELECT src, dst, weight, a.population AS src_population, b.population AS dst_population
FROM {_EDGES_WITH_ENDPOINTS} WHERE coalesce(least(a.population, b.population) >= 500000, true)
"""

STATE_FLOWS = f"""
WITH {PLACE_GRAPH},
ends AS (
    SELECT coalesce(a.admin, '(unknown)') AS one, coalesce(b.admin, '(unknown)') AS other, weight
    FROM {_EDGES_WITH_ENDPOINTS}
)
SELECT least(one, other) AS state_a, greatest(one, other) AS state_b, count(*) AS n_edges,
    sum(weight)::BIGINT AS total_weight, sum(weight) / (SELECT sum(weight) FROM edges) AS share
FROM ends GROUP BY 1, 2
"""

EDGE_DISTANCE_DECAY = f"""
WITH {PLACE_GRAPH},
measured AS (
    SELECT weight, CASE WHEN a.placed AND b.placed THEN 2 * 6371 * asin(sqrt(least(1,
        sin(radians(a.lat - b.lat) / 2) ^ 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(a.lng - b.lng) / 2) ^ 2
    ))) END AS km
    FROM {_EDGES_WITH_ENDPOINTS}
)
SELECT coalesce(floor(km / 100) * 100, -1)::INT AS band_km, count(*) AS n_edges,
    sum(weight)::BIGINT AS total_weight, avg(weight) AS mean_weight
FROM measured GROUP BY 1
"""

MAP_GRID_FLOWS = f"""
WITH {PLACE_GRAPH},
cells AS (
    SELECT node, cell_deg, [floor(lng / cell_deg)::INT, floor(lat / cell_deg)::INT] AS cell
    FROM (SELECT *, unnest([1, 4, 16]) AS cell_deg FROM nodes WHERE placed)
),
flows AS (
    SELECT a.cell_deg, least(a.cell, b.cell) AS one, greatest(a.cell, b.cell) AS other, weight
    FROM edges JOIN cells a ON a.node = src JOIN cells b ON b.node = dst AND b.cell_deg = a.cell_deg
)
SELECT cell_deg, one[1] AS x1, one[2] AS y1, other[1] AS x2, other[2] AS y2, count(*) AS n_edges,
    sum(weight)::BIGINT AS total_weight
FROM flows GROUP BY ALL
"""

LOCATE_UNPLACED_VERTICES = f"""
WITH {PLACE_GRAPH}
SELECT a.node, if(a.listed, 'bad_position', 'unlisted') AS reason, count(b.node) AS n_placed,
    sum(weight * b.lat) / sum(weight) FILTER (b.placed) AS lat,
    sum(weight * b.lng) / sum(weight) FILTER (b.placed) AS lng
FROM arcs JOIN nodes a ON a.node = src LEFT JOIN nodes b ON b.node = dst AND b.placed
WHERE NOT a.placed GROUP BY 1, 2
"""
