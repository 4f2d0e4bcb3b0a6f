-- uses: shared/messages
WITH fields AS (
    SELECT feed, message, unnest(CASE feed
        WHEN 'kline' THEN ['open', 'high', 'low', 'close', 'volume']
        ELSE ['bestbidprice', 'bestbidqty', 'bestaskprice', 'bestaskqty']
    END) AS field
    FROM messages
    WHERE json_type(message, '$.symbol') = 'VARCHAR'
), errors AS (
    SELECT feed, message ->> 'symbol' AS symbol, field,
        TRY_CAST(message ->> field AS DOUBLE) AS precise,
        abs(precise - TRY_CAST(message ->> field AS FLOAT)::DOUBLE) AS loss
    FROM fields
    WHERE regexp_full_match(message -> field, '"[0-9]{1,20}(\.[0-9]{1,20})?"')
)
SELECT feed, symbol, field, count(*) AS checked, max(loss) AS max_abs_error,
    max(loss / precise) AS max_rel_error
FROM errors
WHERE precise > 0
GROUP BY ALL
