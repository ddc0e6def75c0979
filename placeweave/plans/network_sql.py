"""DuckDB SQL equivalents of the queries in :mod:`placeweave.plans.network`."""

from placeweave.plans.inputs_sql import CITY_GRAPH, PLACE_GRAPH

DEGREE_DISTRIBUTION = f"""
WITH {PLACE_GRAPH}
SELECT degree, count(*) AS n_vertices, sum(total_weight)::BIGINT AS total_weight,
    sum(count(*)) OVER (ORDER BY degree DESC) / sum(count(*)) OVER () AS share_at_least
FROM nodes GROUP BY degree
"""

TOP_NEIGHBORS = f"""
WITH {PLACE_GRAPH}
SELECT src AS node, (row_number() OVER (PARTITION BY src ORDER BY weight DESC, dst))::INT AS rank,
    dst AS neighbor, weight, weight / sum(weight) OVER (PARTITION BY src) AS share
FROM arcs QUALIFY rank <= 5
"""

TRIANGLE_CLUSTERING = f"""
WITH {PLACE_GRAPH},
corners AS (
    SELECT unnest([a.src, a.dst, b.dst]) AS corner
    FROM edges a JOIN edges b ON b.src = a.dst JOIN edges c ON c.src = a.src AND c.dst = b.dst
)
SELECT node, degree, count(corner) AS triangles,
    if(degree = 1, 0, 2 * count(corner) / (degree * (degree - 1))) AS clustering
FROM nodes LEFT JOIN corners ON corner = node GROUP BY node, degree
"""

SUGGEST_CITY_LINKS = f"""
WITH {CITY_GRAPH},
common AS (
    SELECT a.src, b.dst, count(*) AS n_common
    FROM arcs a JOIN arcs b ON b.src = a.dst WHERE a.src <> b.dst GROUP BY ALL
)
SELECT src AS city, (row_number() OVER (PARTITION BY src ORDER BY n_common DESC, dst))::INT AS rank,
    dst AS candidate, n_common, n_common / (a.degree + b.degree - n_common) AS jaccard
FROM (SELECT * FROM common ANTI JOIN arcs USING (src, dst))
JOIN degrees a ON a.node = src JOIN degrees b ON b.node = dst
QUALIFY rank <= 5
"""
