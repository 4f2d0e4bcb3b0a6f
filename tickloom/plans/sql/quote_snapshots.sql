-- uses: shared/quotes
SELECT symbol, time_bucket(INTERVAL 10 SECOND, transactiontime) + to_seconds(10 * step)
    AS snapshot_time,
    update_id, bestbidprice, bestbidqty, bestaskprice, bestaskqty, transactiontime AS quote_time
FROM (SELECT *, unnest(range(7)) AS step FROM quotes)
WHERE snapshot_time >= transactiontime AND snapshot_time < transactiontime + INTERVAL 60 SECOND
QUALIFY seq = max(seq) OVER (PARTITION BY symbol, snapshot_time)
