-- uses: kline_normalize book_normalize
WITH kline_copies AS (
    SELECT * EXCLUDE (sent), sum(sent) AS a, sum(1 - sent) AS b
    FROM (SELECT *, 1 AS sent FROM kline_normalize UNION ALL SELECT *, 0 FROM kline_1m_data)
    GROUP BY ALL
), book_copies AS (
    SELECT * EXCLUDE (sent), sum(sent) AS a, sum(1 - sent) AS b
    FROM (SELECT *, 1 AS sent FROM book_normalize UNION ALL SELECT *, 0 FROM order_book_data)
    GROUP BY ALL
)
SELECT feed, symbol, date_trunc('minute', time) AS minute_start,
    sum(a)::BIGINT AS topic_rows, sum(b)::BIGINT AS table_rows,
    sum(greatest(a - b, 0))::BIGINT AS missing, sum(greatest(b - a, 0))::BIGINT AS surplus
FROM (
    SELECT 'kline' AS feed, symbol, starttime AS time, a, b FROM kline_copies
    UNION ALL
    SELECT 'book', symbol, transactiontime, a, b FROM book_copies
)
WHERE symbol IS NOT NULL AND time IS NOT NULL
GROUP BY ALL
HAVING topic_rows > 0
