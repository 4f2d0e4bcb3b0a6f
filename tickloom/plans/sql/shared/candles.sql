-- The best sound revision of every one-minute candle.
SELECT *
FROM kline_1m_data
WHERE symbol IS NOT NULL AND "interval" = '1m' AND starttime = date_trunc('minute', starttime)
    AND COLUMNS('^(open|high|low|close)$') > 0 AND volume >= 0
    AND isfinite(open::DOUBLE + high + low + close + volume)
QUALIFY row_number() OVER (
    PARTITION BY symbol, starttime
    ORDER BY isKlineClosed DESC, num_trades DESC, close DESC, high DESC, low DESC, open DESC,
        volume DESC
) = 1
