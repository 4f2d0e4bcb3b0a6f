-- uses: shared/candles shared/quotes
SELECT symbol, date_trunc('hour', starttime) AS hour_start,
    count(DISTINCT starttime) FILTER (high IS NOT NULL AND mid IS NOT NULL) AS both_minutes,
    count(DISTINCT starttime) FILTER (mid IS NULL) AS candle_only_minutes,
    count(DISTINCT starttime) FILTER (high IS NULL) AS quote_only_minutes,
    count(mid) FILTER (high IS NOT NULL) AS matched_quotes,
    count(*) FILTER (bestbidprice > high OR bestaskprice < low) AS outside_quotes
FROM candles
FULL JOIN (SELECT *, date_trunc('minute', transactiontime) AS starttime FROM quotes)
    USING (symbol, starttime)
GROUP BY ALL
