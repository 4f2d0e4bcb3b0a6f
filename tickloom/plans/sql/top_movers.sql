-- uses: shared/candles
WITH hours AS (
    SELECT symbol, date_trunc('hour', starttime) AS hour_start,
        100 * (arg_max(close, starttime)::DOUBLE / arg_min(open, starttime) - 1) AS change_pct
    FROM candles
    GROUP BY ALL
)
SELECT hour_start, if(change_pct > 0, 'gainer', 'loser') AS side,
    row_number() OVER (PARTITION BY hour_start, side ORDER BY abs(change_pct) DESC, symbol)::INT
        AS place,
    symbol, change_pct
FROM hours
WHERE change_pct <> 0
QUALIFY place <= 5
