-- uses: shared/kline_rows shared/book_rows
SELECT feed, "partition", "offset",
    CASE
        WHEN coalesce(octet_length(value), 0) = 0 THEN 'empty'
        WHEN message IS NULL THEN 'malformed'
        ELSE 'bad_fields'
    END AS reason,
    CASE WHEN message IS NOT NULL THEN names END AS null_columns,
    coalesce(octet_length(value), 0) AS value_bytes
FROM (
    SELECT 'kline' AS feed, "partition", "offset", concat_ws(
        ',', if(close IS NULL, 'close', NULL), if(high IS NULL, 'high', NULL),
        if(low IS NULL, 'low', NULL), if(open IS NULL, 'open', NULL),
        if(volume IS NULL, 'volume', NULL), if(symbol IS NULL, 'symbol', NULL),
        if("interval" IS NULL, 'interval', NULL), if(num_trades IS NULL, 'num_trades', NULL),
        if(isKlineClosed IS NULL, 'isKlineClosed', NULL), if(closetime IS NULL, 'closetime', NULL),
        if(starttime IS NULL, 'starttime', NULL)
    ) AS names
    FROM kline_rows
    UNION ALL
    SELECT 'book', "partition", "offset", concat_ws(
        ',', if(update_id IS NULL, 'update_id', NULL), if(symbol IS NULL, 'symbol', NULL),
        if(bestbidprice IS NULL, 'bestbidprice', NULL), if(bestbidqty IS NULL, 'bestbidqty', NULL),
        if(bestaskprice IS NULL, 'bestaskprice', NULL), if(bestaskqty IS NULL, 'bestaskqty', NULL),
        if(eventtime IS NULL, 'eventtime', NULL),
        if(transactiontime IS NULL, 'transactiontime', NULL)
    )
    FROM book_rows
)
JOIN messages USING (feed, "partition", "offset")
WHERE names <> ''
