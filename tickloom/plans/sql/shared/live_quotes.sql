-- The distinct sound quotes on the topic that were published within ten minutes of their time.
-- uses: shared/book_rows
SELECT DISTINCT * EXCLUDE ("partition", "offset", "timestamp"),
    (bestbidprice::DOUBLE + bestaskprice) / 2 AS mid,
    10000 * (bestaskprice::DOUBLE - bestbidprice) / mid AS spread
FROM (SELECT * FROM book_rows WHERE COLUMNS(*) IS NOT NULL)
WHERE COLUMNS('^best') > 0 AND isfinite(COLUMNS('^best')) AND bestbidprice <= bestaskprice
    AND abs(epoch_us("timestamp") - epoch_us(transactiontime)) <= 600000000
