-- uses: shared/screened
SELECT feed, connection_id, received_at, value,
    CASE WHEN doc IS NULL THEN 'malformed' ELSE 'missing_key' END AS reason,
    CASE WHEN doc IS NOT NULL THEN array_to_string(absent, ',') END AS missing_keys
FROM screened
WHERE len(absent) > 0
