-- Every frame with its payload, the required keys it lacks, and its stream.
-- uses: shared/frames
SELECT *,
    CASE feed WHEN 'kline' THEN doc -> '$.data.k' ELSE doc -> '$.data' END AS payload,
    list_filter(
        split(CASE feed WHEN 'kline' THEN 's i o h c l x q n t T' ELSE 'u s b B a A E T' END, ' '),
        lambda key: NOT list_contains(coalesce(json_keys(payload), []), key)
    ) AS absent,
    CASE
        WHEN json_type(payload, '$.s') IS DISTINCT FROM 'VARCHAR' THEN NULL
        WHEN feed = 'book' THEN lower(payload ->> 's') || '@bookTicker'
        WHEN json_type(payload, '$.i') = 'VARCHAR'
            THEN lower(payload ->> 's') || '@kline_' || (payload ->> 'i')
    END AS stream
FROM frames
