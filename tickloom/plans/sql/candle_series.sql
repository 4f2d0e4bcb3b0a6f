SELECT *
FROM kline_1m_data
WHERE symbol IS NOT NULL AND "interval" IS NOT NULL AND starttime IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY symbol, "interval", starttime
    ORDER BY isKlineClosed DESC, num_trades DESC, close DESC, high DESC, low DESC, open DESC,
        volume DESC, closetime DESC
) = 1
