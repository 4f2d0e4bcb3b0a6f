WITH minutes AS (
    SELECT symbol, starttime, bool_or(isKlineClosed) AS complete,
        row_number() OVER (PARTITION BY symbol ORDER BY starttime) AS seq
    FROM kline_1m_data
    WHERE symbol IS NOT NULL AND "interval" = '1m' AND starttime = date_trunc('minute', starttime)
    GROUP BY symbol, starttime
)
SELECT symbol, lag(starttime) OVER w + INTERVAL 1 MINUTE AS gap_start,
    starttime - INTERVAL 1 MINUTE AS gap_end,
    (epoch_us(starttime) - epoch_us(gap_start)) // 60000000 AS minutes,
    seq - lag(seq) OVER w - 1 AS partial_minutes
FROM minutes
WHERE complete
WINDOW w AS (PARTITION BY symbol ORDER BY starttime)
QUALIFY gap_start <= gap_end
