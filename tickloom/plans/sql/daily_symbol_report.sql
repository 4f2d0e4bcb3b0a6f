-- uses: shared/candles shared/quotes
WITH trading AS (
    SELECT symbol, starttime::DATE AS day, arg_max(close, starttime) AS close,
        sum(volume::DOUBLE) AS volume
    FROM candles
    GROUP BY symbol, day
), quoting AS (
    SELECT symbol, transactiontime::DATE AS day, count(*) AS n, median(spread) AS median_spread_bps
    FROM quotes
    GROUP BY symbol, day
)
SELECT symbol, day, close, volume,
    volume / nullif(sum(volume) OVER (PARTITION BY day), 0) AS volume_share,
    coalesce(n, 0) AS quotes, median_spread_bps
FROM trading
FULL JOIN quoting USING (symbol, day)
