WITH ordered AS (
    SELECT *, bestbidprice::DOUBLE - bestaskprice AS excess,
        count(*) FILTER (bestbidprice < bestaskprice) OVER w AS normal_before,
        lead(transactiontime) OVER w AS next_time, row_number() OVER w AS seq
    FROM (SELECT DISTINCT * FROM order_book_data WHERE COLUMNS(*) IS NOT NULL)
    WHERE COLUMNS('^best') > 0 AND isfinite(COLUMNS('^best'))
    WINDOW w AS (
        PARTITION BY symbol
        ORDER BY transactiontime, update_id, bestbidprice, bestbidqty, bestaskprice, bestaskqty,
            eventtime
    )
)
SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY normal_before) AS episode,
    min(transactiontime) AS started_at, arg_max_null(next_time, seq) AS ended_at,
    count(*) AS quotes, max(excess) AS max_cross
FROM ordered
WHERE excess >= 0
GROUP BY symbol, normal_before
