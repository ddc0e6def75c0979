"""DuckDB reference SQL for the queries in :mod:`placeweave.plans.maintenance`."""

from placeweave.plans.inputs_sql import CRAWL, PLACE_GRAPH, crawl

_IS_LATEST_CAPTURE = """record_no IN (
    SELECT first(record_no ORDER BY fetched_at DESC NULLS LAST, record_no DESC)
    FROM records WHERE contains(host, '.au') GROUP BY uri
)"""

CANONICAL_PAIRS = f"""
WITH {PLACE_GRAPH}
SELECT line_no, src, dst, weight, was_reversed FROM valid
"""

UNDIRECTED_GRAPH = f"""
WITH {PLACE_GRAPH}
SELECT src, dst, weight FROM edges
"""

EXPORT_UNDIRECTED_ADJACENCY = rf"""
WITH {PLACE_GRAPH}
SELECT src AS node, list(dst ORDER BY dst) AS neighbors, count(*) AS degree
FROM arcs WHERE src <> '' AND dst <> '' AND NOT regexp_matches(src || dst, '[ \t\n\x0b\f\r]')
GROUP BY src
"""

ROLLUP_EDGE_EXPORTS = f"""
WITH {PLACE_GRAPH}
SELECT src, dst, sum(weight)::BIGINT AS total_weight, count(*) AS n_exports,
    min(export_date) AS first_export, max(export_date) AS last_export
FROM exports GROUP BY ALL
"""

EXPORT_CHANGES = f"""
WITH {PLACE_GRAPH},
aged AS (SELECT *, dense_rank() OVER (ORDER BY export_date DESC) AS age FROM exports),
compared AS (
    SELECT src, dst, max(weight) FILTER (age = 2) AS old_weight,
        max(weight) FILTER (age = 1) AS new_weight
    FROM aged GROUP BY ALL
)
SELECT *, CASE WHEN old_weight IS NULL THEN 'added' WHEN new_weight IS NULL THEN 'removed'
    WHEN new_weight > old_weight THEN 'up' ELSE 'down' END AS change
FROM compared WHERE old_weight IS DISTINCT FROM new_weight
"""

GAZETTEER_LOOKUP = f"""
WITH {PLACE_GRAPH}
SELECT name AS city, line_no, lat, lng, population, n_rows FROM gazetteer
"""

MERGE_CRAWL_INTO_GRAPH = f"""
WITH {CRAWL}, {PLACE_GRAPH},
merged AS (
    SELECT src, dst, coalesce(weight, 0) AS old_weight, coalesce(added, 0) AS added_weight
    FROM edges
    FULL JOIN (SELECT src, dst, 2 * count(*) AS added FROM pairs GROUP BY ALL) USING (src, dst)
)
SELECT *, old_weight + added_weight AS weight FROM merged
"""

RECRAWL_GRAPH_UPDATE = f"""
WITH {crawl(_IS_LATEST_CAPTURE)}
SELECT src, dst, 2 * count(*) AS weight FROM pairs GROUP BY ALL
"""
