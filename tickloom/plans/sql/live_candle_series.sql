-- uses: shared/kline_rows
SELECT * EXCLUDE ("partition", "offset", "timestamp")
FROM kline_rows
WHERE symbol IS NOT NULL AND "interval" IS NOT NULL
    AND abs(epoch_us("timestamp") - epoch_us(starttime)) <= 600000000
QUALIFY row_number() OVER (
    PARTITION BY symbol, "interval", starttime
    ORDER BY isKlineClosed DESC, num_trades DESC, close DESC, high DESC, low DESC, open DESC,
        volume DESC, closetime DESC
) = 1
