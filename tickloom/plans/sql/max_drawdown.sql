-- uses: shared/candles
WITH peaked AS (
    SELECT symbol, starttime AS trough,
        max(close) OVER (PARTITION BY symbol ORDER BY starttime) AS peak,
        1 - close::DOUBLE / peak AS depth
    FROM candles
), deepest AS (
    SELECT * FROM peaked QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY depth DESC,
        trough) = 1
)
SELECT symbol, depth AS max_drawdown,
    min(starttime) FILTER (depth > 0 AND close = peak) AS peak_time,
    min(trough) FILTER (depth > 0) AS trough_time,
    min(starttime) FILTER (depth > 0 AND starttime > trough AND close >= peak) AS recovery_time
FROM deepest
JOIN candles USING (symbol)
GROUP BY symbol, depth
