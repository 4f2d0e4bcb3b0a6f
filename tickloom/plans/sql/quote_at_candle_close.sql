-- uses: shared/candles shared/quotes
SELECT c.symbol, starttime, close, update_id, bestbidprice, bestaskprice,
    transactiontime AS quote_time, close BETWEEN bestbidprice AND bestaskprice AS close_inside
FROM candles c
ASOF LEFT JOIN (
    SELECT * FROM quotes QUALIFY seq = max(seq) OVER (PARTITION BY symbol, transactiontime)
) q ON q.symbol = c.symbol AND transactiontime < starttime + INTERVAL 1 MINUTE
