-- The best closed and sound revision of every one-minute candle on the topic.
-- uses: shared/kline_rows
SELECT *
FROM (SELECT * FROM kline_rows WHERE COLUMNS(*) IS NOT NULL)
WHERE isKlineClosed AND "interval" = '1m' AND starttime = date_trunc('minute', starttime)
    AND least(open, high, low, close) > 0 AND volume >= 0
    AND isfinite(open::DOUBLE + high + low + close + volume)
QUALIFY row_number() OVER (
    PARTITION BY symbol, starttime
    ORDER BY num_trades DESC, close DESC, high DESC, low DESC, open DESC, volume DESC
) = 1
