"""DuckDB reference SQL for the queries in :mod:`placeweave.plans.cooccurrence`."""

from placeweave.plans.inputs_sql import CRAWL, crawl

_ALL_PLACES_CRAWL = crawl("contains(content, 'WARC-Target-URI: ')", city_list="places")

CRAWL_TO_EDGE_FILE = f"""
WITH {CRAWL}
SELECT src, dst, 2 * count(*) AS weight FROM pairs GROUP BY ALL
"""

CRAWL_TO_ADJACENCY_FILE = f"""
WITH {CRAWL}
SELECT src AS node, list(DISTINCT dst ORDER BY dst) AS neighbors FROM pairs GROUP BY src
"""

STRICT_CRAWL_TO_EDGES = f"""
WITH {crawl("ends_with(parsed_host, '.au.example')", "rest")}
SELECT src, dst, count(*) AS weight FROM pairs GROUP BY ALL
"""

FULL_GAZETTEER_EDGES = f"""
WITH {_ALL_PLACES_CRAWL}
SELECT src, dst, 2 * count(*) AS weight FROM pairs GROUP BY ALL
"""

PROXIMITY_EDGES = f"""
WITH {CRAWL},
found AS (SELECT * FROM words WHERE token IN (SELECT entity FROM names))
SELECT a.token AS src, b.token AS dst, 2 * count(DISTINCT record_no) AS weight,
    min(abs(a.place - b.place))::INT AS min_gap
FROM found a JOIN found b USING (record_no)
WHERE a.token < b.token AND abs(a.place - b.place) <= 10
GROUP BY ALL
"""

EDGES_BY_HOST_FILTER = f"""
WITH {crawl("host IS NOT NULL")}
SELECT needle, src, dst, 2 * count(*) AS weight
FROM pairs JOIN pages USING (record_no)
JOIN (SELECT unnest(['.au', '.gov.au', '.com', '.xb', '.xc']) AS needle) ON contains(host, needle)
GROUP BY ALL
"""

WEEKLY_EDGE_EXPORTS = f"""
WITH {CRAWL}
SELECT date_trunc('week', coalesce(fetched_at, make_timestamp(epoch_us(arrived_at))))::DATE AS week,
    src, dst, 2 * count(*) AS weight
FROM pairs JOIN pages USING (record_no) GROUP BY ALL
"""

PAGE_CITY_PAIRS = f"""
WITH {CRAWL}
SELECT src, dst, record_no, uri FROM pairs JOIN pages USING (record_no)
"""

EDGE_ASSOCIATION_SCORES = f"""
WITH {CRAWL},
alone AS (SELECT entity, count(*) AS n FROM mentions GROUP BY 1)
SELECT src, dst, n_both, a.n AS n_src, b.n AS n_dst, n_both / (a.n + b.n - n_both) AS jaccard,
    n_both * (SELECT count(*) FROM pages) / (a.n * b.n) AS lift
FROM (SELECT src, dst, count(*) AS n_both FROM pairs GROUP BY ALL)
JOIN alone a ON a.entity = src JOIN alone b ON b.entity = dst
"""

EDGE_HOST_SUPPORT = f"""
WITH {CRAWL},
per_host AS (
    SELECT src, dst, host, count(*) AS n FROM pairs JOIN pages USING (record_no) GROUP BY ALL
)
SELECT src, dst, sum(n)::BIGINT AS n_pages, count(*) AS n_hosts,
    first(host ORDER BY n DESC, host) AS top_host, max(n) / sum(n) AS top_share
FROM per_host GROUP BY ALL
"""

FREQUENT_CITY_TRIPLES = f"""
WITH {CRAWL}
SELECT src AS city_a, dst AS city_b, entity AS city_c, count(*) AS n_pages,
    count(*) / (SELECT count(*) FROM pages) AS support
FROM pairs JOIN mentions USING (record_no) WHERE entity > dst GROUP BY 1, 2, 3
HAVING count(*) >= 3 AND 1000 * count(*) >= (SELECT count(*) FROM pages)
"""

APPROX_HEAVY_PAIRS = f"""
WITH {_ALL_PLACES_CRAWL}
SELECT src, dst, count(*) AS est_pages FROM pairs GROUP BY ALL
HAVING 500 * count(*) >= (SELECT count(*) FROM pairs)
"""
