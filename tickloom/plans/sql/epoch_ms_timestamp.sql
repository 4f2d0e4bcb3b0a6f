-- uses: shared/kline_fields shared/book_fields
SELECT *,
    CASE WHEN sent BETWEEN -62135596800000 AND 253402300799999 THEN epoch_ms(sent) END
        AS as_timestamp
FROM (
    SELECT 'kline' AS feed, "partition", "offset", field, sent
    FROM kline_fields UNPIVOT INCLUDE NULLS (sent FOR field IN (startTime, closeTime))
    UNION ALL
    SELECT 'book', "partition", "offset", field, sent
    FROM book_fields UNPIVOT INCLUDE NULLS (sent FOR field IN (eventtime, transactiontime))
)
