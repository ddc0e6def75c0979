"""DuckDB SQL equivalents of the queries in :mod:`placeweave.plans.searches`."""

from placeweave.plans.inputs_sql import ADJACENCY, PLACE_GRAPH

_REACHED = f"""{ADJACENCY},
walks(node, steps) AS (
    SELECT node, 0 FROM heads WHERE node = 'abervarn'
    UNION SELECT dst, steps + 1 FROM walks JOIN arcs ON src = node WHERE steps < 21
),
reached AS (SELECT node, min(steps) AS distance FROM walks GROUP BY node)"""

BFS_DISTANCES = f"""
WITH RECURSIVE {_REACHED}
SELECT node, distance FROM reached
"""

BFS_ROUND_STATES = f"""
WITH RECURSIVE {_REACHED}
SELECT rounds_done, node, if(hops <= rounds_done, hops, NULL) AS distance,
    CASE WHEN hops < rounds_done THEN 'EXPLORED' WHEN hops = rounds_done THEN 'TO_BE_EXPLORED'
        ELSE 'UNEXPLORED' END AS status
FROM (
    SELECT node, distance AS hops, unnest([0, 1, 2, 3]) AS rounds_done
    FROM heads FULL JOIN reached USING (node)
)
WHERE hops <= rounds_done OR node IN (SELECT node FROM heads)
"""

BFS_TRACE = f"""
WITH RECURSIVE {_REACHED},
levels AS (
    SELECT distance AS iteration, count(DISTINCT node) AS frontier_size, count(dst) AS offers,
        count(*) FILTER (dst = 'ulmethal') AS hits
    FROM reached LEFT JOIN arcs ON src = node GROUP BY 1
),
sinks AS (SELECT distance FROM reached ANTI JOIN heads USING (node))
SELECT iteration, frontier_size,
    offers + (SELECT count(*) FROM heads)
        + (SELECT count(*) FROM sinks WHERE distance <= iteration) AS values_processed,
    hits
FROM levels WHERE iteration <= least(20, (SELECT min(iteration) FROM levels WHERE hits > 0))
"""

MOST_ASKED_SEPARATIONS = f"""
WITH RECURSIVE {ADJACENCY},
asked AS (
    SELECT least(a, b) AS start_city, greatest(a, b) AS target_city, count(*) AS n_requests
    FROM (SELECT DISTINCT request_id, lower(start_city) a, lower(target_city) b FROM search_requests)
    WHERE a <> b GROUP BY 1, 2 ORDER BY 3 DESC, 1, 2 LIMIT 3
),
walks(origin, node, steps) AS (
    SELECT start_city, start_city, 0 FROM asked
    UNION SELECT origin, dst, steps + 1 FROM walks JOIN arcs ON src = node WHERE steps < 21
),
reached AS (SELECT origin, node, min(steps) AS distance FROM walks GROUP BY ALL),
arrivals AS (
    SELECT origin, dst, distance + 1 AS hops, count(*) AS directions
    FROM reached JOIN arcs ON src = node WHERE distance < 21 GROUP BY ALL
)
SELECT start_city, target_city, n_requests, min(hops) AS hops,
    coalesce(arg_min(directions, hops), 0) AS directions
FROM asked LEFT JOIN arrivals ON origin = start_city AND dst = target_city GROUP BY ALL
"""

EGO_NETWORK = f"""
WITH RECURSIVE {PLACE_GRAPH},
walks(node, steps) AS (
    SELECT 'sarnokeld', 0
    UNION SELECT dst, steps + 1 FROM walks JOIN arcs ON src = node WHERE steps < 2
),
near AS (SELECT node, min(steps) AS hops FROM walks GROUP BY node)
SELECT src, dst, weight, a.hops AS src_hops, b.hops AS dst_hops
FROM edges JOIN near a ON a.node = src JOIN near b ON b.node = dst
"""
