"""Reference implementations of selected jobs, as DuckDB SQL over the corpus tables."""

LINE_DEDUP = r"""
WITH numbered AS (
    SELECT row_number() OVER () AS row, doc_id, string_split(coalesce(text, ''), chr(10)) AS lines
    FROM documents
), lines AS (
    SELECT row, doc_id, generate_subscripts(lines, 1) AS position, unnest(lines) AS line
    FROM numbered
), keyed AS (
    SELECT *, translate(
        trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS key
    FROM lines
), judged AS (
    SELECT *, coalesce(length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key), false)
        AS dropped
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), ''))
        AS kept_sha256
FROM judged
GROUP BY row, doc_id
"""

ARCHIVE_RECORDS = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), linked AS (
    SELECT *, min(page_id) OVER (PARTITION BY payload_digest) AS first_page,
        CASE WHEN payload_bytes >= 100 AND page_id > first_page THEN first_page END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
    CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM linked
"""
