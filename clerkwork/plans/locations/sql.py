"""The location reports as plain DuckDB SQL, which the tests compare them with."""

# The newest fetch of each page, each crawl's status, and the items of the complete crawls.
CRAWLS_SQL = """
WITH newest AS (
    SELECT crawl_id, page, CASE WHEN http_status = 200 AND json_valid(body) THEN body::JSON END AS document
    FROM location_pages QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY crawl_id, page)
),
good AS (
    SELECT crawl_id, page, document, json_extract(document, '$.results[*]') AS results FROM newest
    WHERE json_type(document, '$.results') = 'ARRAY' AND 0 = len([
        item FOR item IN json_extract(document, '$.results[*]')
        IF json_type(item, '$.residents') IS DISTINCT FROM 'ARRAY'
           OR ifnull(json_type(item, '$.id'), 'NULL') NOT IN ('BIGINT', 'UBIGINT', 'NULL')])
),
declared AS (
    SELECT crawl_id, (document ->> '$.info.pages')::INTEGER AS declared_pages FROM good
    WHERE page = 1 AND json_type(document, '$.info.pages') = 'UBIGINT' AND (document ->> '$.info.pages') <> '0'
),
wanted AS (SELECT *, unnest(generate_series(1, declared_pages)) AS page FROM declared),
status AS (
    SELECT crawl_id, declared_pages, count(results)::INTEGER AS good_pages, sum(len(results))::BIGINT AS items,
           (min(page) FILTER (results IS NULL))::INTEGER AS gap
    FROM wanted LEFT JOIN good USING (crawl_id, page) GROUP BY ALL
),
listed AS (
    SELECT crawl_id, page, generate_subscripts(results, 1) AS place, unnest(results) AS item
    FROM good JOIN status USING (crawl_id) WHERE gap IS NULL AND page BETWEEN 1 AND declared_pages
),
items AS (
    SELECT crawl_id, page, place, (item ->> 'id')::BIGINT AS id, item ->> 'name' AS name, item ->> 'type' AS type,
           item ->> 'dimension' AS dimension, json_array_length(item, '$.residents')::INTEGER AS residents_cnt
    FROM listed
)
"""

CRAWL_AUDIT_SQL = f"""{CRAWLS_SQL}
SELECT crawl_id, responses, declared_pages, ifnull(good_pages, 0) AS good_pages, ifnull(items, 0) AS items,
       CASE WHEN declared_pages IS NULL THEN 1 ELSE gap END AS first_bad_page, first_bad_page IS NULL AS complete
FROM (SELECT crawl_id, count(*) AS responses FROM location_pages GROUP BY ALL) LEFT JOIN status USING (crawl_id)
"""

TOP_LOCATIONS_SQL = f"""{CRAWLS_SQL}
SELECT crawl_id,
       (row_number() OVER (PARTITION BY crawl_id ORDER BY residents_cnt DESC, id NULLS LAST))::INTEGER AS position,
       id, name, type, dimension, residents_cnt
FROM (FROM items QUALIFY 1 = row_number() OVER (PARTITION BY crawl_id, id ORDER BY page, place))
QUALIFY position <= 3
"""

TOP_LOCATION_NAMES_SQL = f"SELECT DISTINCT name FROM ({TOP_LOCATIONS_SQL})"

TOP_LOCATIONS_OVERALL_SQL = f"""{CRAWLS_SQL}
SELECT (row_number() OVER (ORDER BY residents_cnt DESC, id NULLS LAST))::INTEGER AS position,
       id, name, type, dimension, residents_cnt
FROM (FROM items QUALIFY 1 = row_number() OVER (PARTITION BY id ORDER BY crawl_id, page, place))
QUALIFY position <= 3
"""

CATALOGUE_SQL = f"""{CRAWLS_SQL}
SELECT id, name, type, dimension, residents_cnt, crawl_id FROM items WHERE id IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY id ORDER BY crawl_id DESC, page, place)
"""

DIMENSION_TOTALS_SQL = f"""
SELECT dimension, count(*) AS locations, sum(residents_cnt)::BIGINT AS residents,
       count(*) FILTER (residents_cnt = 0) AS uninhabited, first(id ORDER BY residents_cnt DESC, id) AS largest_id
FROM ({CATALOGUE_SQL}) GROUP BY dimension
"""

LOCATION_HISTORY_SQL = f"""{CRAWLS_SQL},
sighted AS (
    FROM items WHERE id IS NOT NULL QUALIFY 1 = row_number() OVER (PARTITION BY id, crawl_id ORDER BY page, place)
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY crawl_id)
              - row_number() OVER (PARTITION BY id, name, type, dimension, residents_cnt ORDER BY crawl_id) AS others
    FROM sighted
)
SELECT id, min(crawl_id) AS from_crawl,
       lead(min(crawl_id)) OVER (PARTITION BY id ORDER BY min(crawl_id)) AS until_crawl,
       name, type, dimension, residents_cnt, count(*) AS sightings
FROM numbered GROUP BY id, name, type, dimension, residents_cnt, others
"""
