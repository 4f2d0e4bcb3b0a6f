WITH dated AS (
    SELECT *, transactiontime >= date_trunc('day', max(transactiontime) OVER ()) AS recent
    FROM order_book_data
    WHERE symbol IS NOT NULL AND transactiontime IS NOT NULL
)
SELECT * EXCLUDE (recent), 'raw' AS tier, 1::BIGINT AS stands_for FROM dated WHERE recent
UNION ALL
SELECT * EXCLUDE (recent), 'minute', count(*) OVER w
FROM dated
WHERE NOT recent
WINDOW w AS (PARTITION BY symbol, date_trunc('minute', transactiontime))
QUALIFY row_number() OVER (
    w ORDER BY transactiontime DESC, update_id DESC, bestbidprice DESC, bestbidqty DESC,
        bestaskprice DESC, bestaskqty DESC, eventtime DESC
) = 1
