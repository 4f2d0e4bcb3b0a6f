-- uses: shared/live_quotes
WITH marked AS (
    SELECT *, coalesce(transactiontime > lag(transactiontime) OVER w + INTERVAL 30 SECOND, true)
        AS opens
    FROM live_quotes
    WINDOW w AS (PARTITION BY symbol ORDER BY transactiontime)
)
SELECT symbol, min(transactiontime) AS session_start, max(transactiontime) AS session_end,
    count(*) AS quotes, min(bestbidprice) AS low_bid, max(bestaskprice) AS high_ask
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY symbol ORDER BY transactiontime) AS n
    FROM marked)
GROUP BY symbol, n
