WITH seen AS (
    SELECT lower(symbol) AS symbol, 'kline_1m' AS channel, starttime AS time
    FROM kline_1m_data
    WHERE "interval" = '1m'
    UNION ALL
    SELECT lower(symbol), 'bookTicker', transactiontime FROM order_book_data
), newest AS (
    SELECT symbol, channel, max(time) AS last_time,
        (epoch_us(max(max(time)) OVER (PARTITION BY channel)) - epoch_us(max(time))) / 1e6
            AS lag_seconds
    FROM seen
    GROUP BY symbol, channel
)
SELECT *,
    CASE WHEN last_time IS NULL THEN 'silent' WHEN lag_seconds > 300 THEN 'stale' ELSE 'live' END
        AS status
FROM (SELECT DISTINCT symbol, channel
    FROM subscriptions WHERE channel IN ('kline_1m', 'bookTicker'))
LEFT JOIN newest USING (symbol, channel)
