"""Common table expressions (CTEs) shared by the DuckDB reference queries."""

BLANK_LINE = "chr(13) || chr(10) || chr(13) || chr(10)"


def parse_timestamp_sql(expr: str) -> str:
    """Return SQL that parses ``expr`` as a UTC timestamp, yielding null if it is invalid."""
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ"
    return f"""CASE WHEN regexp_full_match({expr}, '{pattern}') AND {expr} NOT LIKE '0000%'
        THEN try_strptime({expr}, '%Y-%m-%dT%H:%M:%SZ') END"""


RECORDS = rf"""
records AS (
    SELECT *,
        nullif(regexp_extract(content, 'WARC-Target-URI: https?://([a-z0-9.]*)/', 1), '') AS host,
        regexp_extract(content, 'WARC-Target-URI: ([^\r\n]*)', 1) AS uri,
        regexp_replace(regexp_extract(uri, '://([^/?#]*)', 1), '^.*@', '') AS host_and_port,
        nullif(lower(regexp_extract(host_and_port, '^(\[[^\]]*\]|[^:]*)')), '') AS parsed_host,
        regexp_extract(content, 'WARC-Date: ([^\r\n]*)', 1) AS fetch_text,
        {parse_timestamp_sql("fetch_text")} AS fetched_at,
        split_part(content, {BLANK_LINE}, 1) AS head,
        substr(content, length(head) + 5) AS rest
    FROM wet_records
)"""


def crawl(
    predicate: str = "contains(host, '.au')",
    text_col: str = "content",
    city_list: str = "cities",
) -> str:
    """Return CTEs for ``records``, ``pages``, ``names``, ``words``, ``mentions`` and ``pairs``."""
    return rf"""{RECORDS},
pages AS (
    SELECT min(record_no) AS record_no, min(arrived_at) AS arrived_at, count(*) AS n_copies,
        content, host, uri, rest, fetched_at
    FROM records WHERE {predicate} GROUP BY content, host, uri, rest, fetched_at
),
names AS (
    SELECT * FROM (
        SELECT *, lower(regexp_replace(city, '^[\x00- ]+|[\x00- ]+$', '', 'g')) AS entity
        FROM {city_list}
    ) WHERE entity <> ''
),
words AS (
    SELECT record_no, place, lower(word) AS token FROM (
        SELECT record_no, unnest(found) AS word, generate_subscripts(found, 1) AS place
        FROM (SELECT record_no, regexp_extract_all({text_col}, '\w+') AS found FROM pages)
    )
),
mentions AS (
    SELECT record_no, token AS entity, count(*) AS n
    FROM words WHERE token IN (SELECT entity FROM names) GROUP BY ALL
),
pairs AS (
    SELECT a.record_no, a.entity AS src, b.entity AS dst
    FROM mentions a JOIN mentions b ON a.record_no = b.record_no AND a.entity < b.entity
)"""


CRAWL = crawl()

CITY_GRAPH = f"""{CRAWL},
arcs AS (SELECT src, dst FROM pairs UNION SELECT dst, src FROM pairs),
degrees AS (SELECT src AS node, count(*) AS degree FROM arcs GROUP BY src)"""

PLACE_GRAPH = """
valid AS (
    SELECT line_no, export_date, least(src, dst) AS src, greatest(src, dst) AS dst, weight,
        src > dst AS was_reversed
    FROM edge_rows WHERE src <> dst AND weight > 0
),
edges AS (SELECT src, dst, arg_max(weight, line_no) AS weight FROM valid GROUP BY ALL),
exports AS (
    SELECT export_date, src, dst, arg_max(weight, line_no) AS weight FROM valid GROUP BY ALL
),
arcs AS (SELECT src, dst, weight FROM edges UNION ALL SELECT dst, src, weight FROM edges),
gazetteer AS (
    SELECT lower(city) AS name, line_no, lat, lng, admin, population,
        count(*) OVER (PARTITION BY lower(city)) AS n_rows
    FROM places WHERE city IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY lower(city))
),
nodes AS (
    SELECT node, degree, total_weight, lat, lng, admin, population, name IS NOT NULL AS listed,
        coalesce(lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180, false) AS placed
    FROM (SELECT src AS node, count(*) AS degree, sum(weight) AS total_weight FROM arcs GROUP BY 1)
    LEFT JOIN gazetteer ON name = node
)"""

ADJACENCY = r"""
lines AS (SELECT regexp_extract_all(line_text, '[^ \t\n\x0b\f\r]+') AS names FROM adjacency_lines),
heads AS (SELECT DISTINCT names[1] AS node FROM lines WHERE len(names) > 0),
arcs AS (
    SELECT DISTINCT src, dst FROM (SELECT names[1] AS src, unnest(names) AS dst FROM lines)
    WHERE src <> dst
)"""
