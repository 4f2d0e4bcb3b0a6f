-- uses: candle_series
SELECT starttime::DATE AS day, symbol, "interval", count(*) AS candles,
    count(*) FILTER (isKlineClosed) AS closed_candles, sum(n)::BIGINT AS revisions,
    sum(coalesce(num_trades, 0))::BIGINT AS trades,
    min(starttime) AS first_start, max(starttime) AS last_start
FROM candle_series
NATURAL JOIN (SELECT symbol, "interval", starttime, count(*) AS n FROM kline_1m_data GROUP BY ALL)
GROUP BY ALL
