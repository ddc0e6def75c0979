"""DuckDB reference SQL for the queries in :mod:`placeweave.plans.crawl`."""

from placeweave.plans.inputs_sql import BLANK_LINE, CRAWL, RECORDS, parse_timestamp_sql


def _header_value(name: str) -> str:
    lines = "string_split(head, chr(13) || chr(10))"
    return (
        f"substr([line FOR line IN {lines} IF line ^@ '{name}: '][1], {len(name) + 3})"
    )


CORPUS_COUNTS = f"""
WITH {RECORDS}
SELECT count(*) AS n_records, count(*) FILTER (contains(host, '.au')) AS n_kept FROM records
"""

RECORD_HOSTS = f"""
WITH {RECORDS}
SELECT record_no, host, coalesce(contains(host, '.au'), false) AS kept, parsed_host,
    coalesce(ends_with(parsed_host, '.au.example'), false) AS kept_strict
FROM records
"""

PAGE_KEYS = f"""
WITH {RECORDS}
SELECT min(record_no) AS record_no, sha256(content) AS doc_key, count(*) AS n_copies,
    count(DISTINCT file_name) AS n_files
FROM records WHERE contains(host, '.au') GROUP BY content
"""

VALIDATE_WET_RECORDS = rf"""
WITH {RECORDS},
headers AS (
    SELECT *, {_header_value("WARC-Type")} AS kind, {_header_value("WARC-Target-URI")} AS address,
        {_header_value("WARC-Date")} AS dated, {_header_value("Content-Length")} AS declared,
        strlen(rest) - if(ends_with(rest, {BLANK_LINE}), 4, 0) AS body_bytes
    FROM records
)
SELECT record_no, file_name, CASE
    WHEN head = content OR kind IS NULL THEN 'fragment'
    WHEN kind <> 'conversion' THEN 'not_page'
    WHEN coalesce(address, '') = '' THEN 'no_uri'
    WHEN {parse_timestamp_sql("dated")} IS NULL THEN 'bad_date'
    WHEN NOT coalesce(regexp_full_match(declared, '0*' || body_bytes), false) THEN 'bad_length'
    WHEN record_no > min(record_no) OVER (PARTITION BY content) THEN 'repeat'
    ELSE 'ok' END AS verdict
FROM headers
"""

TOKEN_COUNTS = rf"""
WITH {CRAWL}
SELECT token, count(*) AS n_occurrences, count(*) FILTER (place > n_in_header) AS n_in_body,
    count(DISTINCT record_no) AS n_pages
FROM words
JOIN (SELECT record_no, len(regexp_extract_all(head, '\w+')) AS n_in_header FROM records)
    USING (record_no)
GROUP BY token
"""

CITY_MENTIONS = rf"""
WITH {CRAWL},
runs AS (
    SELECT record_no, unnest(cut) AS written, generate_subscripts(cut, 1) AS place
    FROM (SELECT record_no, regexp_extract_all(content, '\w+|\W+') AS cut FROM pages)
),
located AS (
    SELECT record_no, written,
        (sum(length(written)) OVER (PARTITION BY record_no ORDER BY place))::INT AS last_char,
        (last_char - length(written) + 1)::INT AS char_pos
    FROM runs
)
SELECT record_no, char_pos, lower(written) AS city, written,
    content[greatest(char_pos - 30, 1):last_char + 30] AS snippet
FROM located JOIN pages USING (record_no)
WHERE lower(written) IN (SELECT entity FROM names) AND regexp_full_match(written, '\w+')
"""

PAGE_CITY_SETS = f"""
WITH {CRAWL}
SELECT record_no, host, list(entity ORDER BY entity) AS entities
FROM mentions JOIN pages USING (record_no) GROUP BY ALL
"""

CITY_MENTION_RANKING = f"""
WITH {CRAWL},
listed AS (SELECT entity, arg_max_null(population, line_no) AS population FROM names GROUP BY 1),
counted AS (
    SELECT entity, population, count(n) AS n_pages, coalesce(sum(n), 0)::BIGINT AS n_mentions
    FROM listed LEFT JOIN mentions USING (entity) GROUP BY ALL
)
SELECT entity AS city, n_pages, n_mentions, rank() OVER (ORDER BY n_pages DESC) AS rank,
    CASE WHEN population > 0 THEN 100000 * n_pages / population END AS pages_per_100k
FROM counted
"""

DICTIONARY_AUDIT = rf"""
WITH {CRAWL},
in_body AS (
    SELECT record_no, lower(word) AS entity, bool_or(regexp_matches(word, '[A-Z]')) AS capitalised
    FROM (SELECT record_no, unnest(regexp_extract_all(rest, '\w+')) AS word FROM pages)
    GROUP BY ALL
)
SELECT entity AS city, regexp_full_match(entity, '[a-z0-9_]+') AS matchable, count(n) AS n_pages,
    count(n) - count(capitalised) AS n_header_only,
    count(*) FILTER (NOT capitalised) AS n_lower_only
FROM (SELECT DISTINCT entity FROM names)
LEFT JOIN (SELECT * FROM mentions LEFT JOIN in_body USING (record_no, entity)) USING (entity)
GROUP BY entity
"""

HOST_CITY_PROFILES = f"""
WITH {CRAWL},
per_city AS (
    SELECT host, entity, count(*) AS n FROM mentions JOIN pages USING (record_no) GROUP BY ALL
),
per_host AS (
    SELECT host, sum(n_copies)::BIGINT AS n_records, count(*) AS n_pages FROM pages GROUP BY 1
)
SELECT host, n_records, n_pages, count(entity) AS n_cities,
    first(entity ORDER BY n DESC, entity) AS top_city, coalesce(max(n), 0) AS top_pages
FROM per_host LEFT JOIN per_city USING (host) GROUP BY ALL
"""

RESOLVE_NAMESAKES = f"""
WITH {CRAWL},
named AS (
    SELECT record_no, entity, line_no, admin, shared
    FROM mentions
    JOIN (SELECT *, count(*) OVER (PARTITION BY entity) > 1 AS shared FROM names) USING (entity)
),
polled AS (
    SELECT town.record_no, town.entity AS city, town.line_no, town.admin,
        count(voter.entity) AS votes
    FROM named town
    LEFT JOIN named voter
        ON voter.record_no = town.record_no AND voter.admin = town.admin AND NOT voter.shared
    WHERE town.shared GROUP BY ALL
)
SELECT * FROM polled
QUALIFY row_number() OVER (PARTITION BY record_no, city ORDER BY votes DESC, line_no DESC) = 1
"""

GRAPH_GROWTH_BY_SEGMENT = f"""
WITH {CRAWL},
parts AS (SELECT *, split_part(file_name, '/', 1) AS part FROM records),
links AS (
    SELECT DISTINCT part, src, dst
    FROM parts JOIN pages USING (content) JOIN pairs ON pairs.record_no = pages.record_no
),
ends AS (SELECT part, unnest([src, dst]) AS node FROM links)
SELECT segment,
    (SELECT count(*) + count(DISTINCT file_name) FROM parts WHERE part <= segment) AS n_records,
    (SELECT count(*) FROM parts WHERE part <= segment AND contains(host, '.au')) AS n_kept,
    (SELECT count(DISTINCT node) FROM ends WHERE part <= segment) AS n_vertices,
    (SELECT count(DISTINCT (src, dst)) FROM links WHERE part <= segment) AS n_edges
FROM (SELECT DISTINCT part AS segment FROM parts)
"""
