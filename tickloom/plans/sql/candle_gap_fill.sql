-- uses: shared/candles
WITH spaced AS (
    SELECT *, (epoch_us(lead(starttime) OVER w) - epoch_us(starttime)) // 60000000 AS to_next
    FROM candles
    WINDOW w AS (PARTITION BY symbol ORDER BY starttime)
)
SELECT symbol, starttime, open, high, low, close, volume, false AS filled FROM candles
UNION ALL
SELECT symbol, starttime + to_minutes(unnest(range(1, to_next))), close, close, close, close,
    0::FLOAT, true
FROM spaced
WHERE to_next <= 61
