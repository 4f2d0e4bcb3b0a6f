WITH revisions AS (
    SELECT *,
        volume < max(volume) OVER w OR high < max(high) OVER w OR low > min(low) OVER w AS fell
    FROM (SELECT DISTINCT * FROM kline_1m_data WHERE COLUMNS(*) IS NOT NULL)
    WHERE isfinite(open::DOUBLE + high + low + close + volume)
    WINDOW w AS (
        PARTITION BY symbol, "interval", starttime ORDER BY num_trades
        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP
    )
)
SELECT symbol, "interval", starttime, count(*) AS revisions,
    count(*) FILTER (isKlineClosed) > 1 AS closed_twice,
    coalesce(max(num_trades) FILTER (NOT isKlineClosed) > min(num_trades) FILTER (isKlineClosed),
        false)
        AS traded_after_close,
    count(DISTINCT open) > 1 AS open_changed,
    coalesce(bool_or(fell), false) AS went_backwards
FROM revisions
GROUP BY symbol, "interval", starttime
HAVING closed_twice OR traded_after_close OR open_changed OR went_backwards
