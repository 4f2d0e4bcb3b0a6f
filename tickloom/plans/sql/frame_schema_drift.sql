-- uses: shared/frames
WITH objects AS (
    SELECT feed, received_at, parent, doc -> parent AS object
    FROM (SELECT *, unnest(['$', '$.data', '$.data.k']) AS parent FROM frames)
    WHERE json_type(object) = 'OBJECT'
), members AS (
    SELECT *, unnest(json_keys(object)) AS name, unnest(json_type(object, '$.*')) AS kind
    FROM objects
)
SELECT feed, parent, name,
    CASE
        WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind)
    END AS json_type,
    count(*) AS frames, min(received_at) AS first_seen, max(received_at) AS last_seen
FROM members
GROUP BY ALL
