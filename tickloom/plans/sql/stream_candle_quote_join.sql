-- uses: shared/kline_rows shared/live_quotes
SELECT c."partition", c."offset", c.symbol, c.starttime, c.close,
    count(q.symbol) AS quotes, max(bestbidprice) AS max_bid, min(bestaskprice) AS min_ask
FROM kline_rows c
LEFT JOIN live_quotes q ON q.symbol = c.symbol
    AND transactiontime >= starttime AND transactiontime < starttime + INTERVAL 1 MINUTE
WHERE isKlineClosed AND "interval" = '1m' AND c.symbol IS NOT NULL
    AND abs(epoch_us("timestamp") - epoch_us(starttime)) <= 600000000
GROUP BY ALL
