-- uses: shared/kline_fields shared/book_fields
SELECT *, TRY_CAST(sent AS FLOAT) AS as_float, TRY_CAST(sent AS DECIMAL(28, 8)) AS as_decimal
FROM (
    SELECT 'kline' AS feed, "partition", "offset", field, sent
    FROM kline_fields UNPIVOT INCLUDE NULLS (sent FOR field IN (open, high, low, close, volume))
    UNION ALL
    SELECT 'book', "partition", "offset", field, sent
    FROM book_fields
    UNPIVOT INCLUDE NULLS (sent FOR field IN (bestbidprice, bestbidqty, bestaskprice, bestaskqty))
)
