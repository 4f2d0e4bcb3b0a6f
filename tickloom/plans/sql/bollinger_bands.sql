-- uses: shared/candles
SELECT symbol, starttime, close, avg(close::DOUBLE) OVER w AS sma,
    sma + 2 * stddev_pop(close::DOUBLE) OVER w AS upper_band,
    sma - 2 * stddev_pop(close::DOUBLE) OVER w AS lower_band
FROM candles
WINDOW w AS (PARTITION BY symbol ORDER BY starttime ROWS 19 PRECEDING)
QUALIFY count(*) OVER w = 20
