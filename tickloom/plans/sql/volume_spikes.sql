-- uses: shared/candles
SELECT symbol, starttime, volume, median(volume::DOUBLE) OVER w AS baseline,
    volume / baseline AS ratio
FROM candles
WINDOW w AS (
    PARTITION BY symbol ORDER BY starttime
    RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING
)
QUALIFY count(*) OVER w >= 10 AND baseline > 0 AND volume > 5 * baseline
