-- uses: kline_normalize
SELECT * EXCLUDE (held),
    CASE
        WHEN held THEN 'kept'
        WHEN bool_or(held) OVER (PARTITION BY symbol, "interval", starttime) THEN 'updated'
        ELSE 'inserted'
    END AS origin
FROM (SELECT *, true AS held FROM kline_1m_data UNION ALL SELECT *, false FROM kline_normalize)
WHERE symbol IS NOT NULL AND "interval" IS NOT NULL AND starttime IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY symbol, "interval", starttime
    ORDER BY isKlineClosed DESC, num_trades DESC, close DESC, high DESC, low DESC, open DESC,
        volume DESC, closetime DESC, held DESC
) = 1
