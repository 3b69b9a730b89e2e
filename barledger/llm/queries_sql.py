"""Reference DuckDB SQL for selected corpus queries, used to compute expected results in tests."""

URL_VERDICTS = """
WITH rules(host, path, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'),
           ('example.org', '/en/1', 'block'), ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), located AS (
    SELECT row_number() OVER () AS page, page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM located p LEFT JOIN rules r
  ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page ORDER BY length(r.host || r.path) DESC) = 1
"""

DOCUMENTS_WITHOUT_BOILERPLATE = """
WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS page, count(*) OVER (PARTITION BY source) AS total,
           doc_id, source, text, string_split(text, chr(10)) AS lines
    FROM documents
), lines AS (
    SELECT page, source, total, unnest(lines) AS line, generate_subscripts(lines, 1) AS place
    FROM numbered
), trimmed AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content FROM lines
), counted AS (
    SELECT *, count(DISTINCT page) OVER (PARTITION BY source, content) AS holders FROM trimmed
), judged AS (
    SELECT *, content != '' AND holders >= 5 AND holders / total > 0.02 AS is_cut FROM counted
), cleaned AS (
    SELECT page, count(*) FILTER (is_cut) AS removed,
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT is_cut), '') AS text
    FROM judged GROUP BY page
)
SELECT doc_id, source, cleaned.text, if(numbered.text != '', len(lines), 0) AS n_lines,
       coalesce(removed, 0) AS n_lines_removed
FROM numbered LEFT JOIN cleaned USING (page)
"""
