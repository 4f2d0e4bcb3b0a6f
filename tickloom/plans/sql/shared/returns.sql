-- The move of every candle that has one exactly a minute before it.
-- uses: shared/candles
SELECT c.symbol, c.starttime, c.close::DOUBLE / p.close::DOUBLE AS ratio, ln(ratio) AS value
FROM candles c
JOIN candles p ON p.symbol = c.symbol AND p.starttime = c.starttime - INTERVAL 1 MINUTE
