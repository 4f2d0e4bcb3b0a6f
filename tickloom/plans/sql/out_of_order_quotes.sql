-- uses: shared/book_rows
WITH arrivals AS (
    SELECT symbol, greatest(epoch_ms(max(transactiontime) OVER w) - epoch_ms(transactiontime), 0)
        AS behind
    FROM book_rows
    WHERE symbol IS NOT NULL AND transactiontime IS NOT NULL
    WINDOW w AS (
        PARTITION BY symbol ORDER BY "timestamp", "partition", "offset"
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT symbol, count(*) AS messages, count(*) FILTER (behind > 0) AS out_of_order,
    count(*) FILTER (behind > 1000) AS over_1s, count(*) FILTER (behind > 60000) AS over_1m,
    max(behind) AS max_behind_ms
FROM arrivals
GROUP BY symbol
