-- uses: shared/kline_rows
SELECT * EXCLUDE ("partition", "offset", "timestamp")
FROM kline_rows
WHERE COLUMNS('^(symbol|interval|starttime)$') IS NOT NULL
EXCEPT
FROM kline_1m_data
