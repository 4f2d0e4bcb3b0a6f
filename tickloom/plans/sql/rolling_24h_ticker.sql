-- uses: shared/candles
SELECT symbol, starttime, close, count(*) OVER w AS minutes, first_value(open) OVER w AS open_24h,
    max(high) OVER w AS high_24h, min(low) OVER w AS low_24h,
    sum(volume::DOUBLE) OVER w AS volume_24h,
    100 * (close::DOUBLE - open_24h) / open_24h AS change_pct
FROM candles
WINDOW w AS (
    PARTITION BY symbol ORDER BY starttime
    RANGE BETWEEN INTERVAL 1439 MINUTE PRECEDING AND CURRENT ROW
)
