-- uses: shared/candles
SELECT symbol, starttime, sum(volume::DOUBLE) OVER w AS day_volume,
    nullif(day_volume, 0) / sum(volume / ((high::DOUBLE + low + close) / 3)) OVER w AS vwap
FROM candles
WINDOW w AS (PARTITION BY symbol, starttime::DATE ORDER BY starttime)
