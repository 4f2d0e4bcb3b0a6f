-- The distinct sound quotes, numbered in book order.
SELECT *,
    (bestbidprice::DOUBLE + bestaskprice) / 2 AS mid,
    10000 * (bestaskprice::DOUBLE - bestbidprice) / mid AS spread,
    row_number() OVER (
        PARTITION BY symbol
        ORDER BY transactiontime, update_id, bestbidprice, bestbidqty, bestaskprice, bestaskqty,
            eventtime
    ) AS seq
FROM (SELECT DISTINCT * FROM order_book_data WHERE COLUMNS(*) IS NOT NULL)
WHERE COLUMNS('^best') > 0 AND isfinite(COLUMNS('^best')) AND bestbidprice <= bestaskprice
