-- uses: shared/quotes
WITH moves AS (
    SELECT q.symbol, q.transactiontime, q.seq, max(abs(q.mid / p.mid - 1)) AS size
    FROM quotes q
    JOIN quotes p ON p.symbol = q.symbol AND p.transactiontime < q.transactiontime
        AND p.transactiontime >= q.transactiontime - INTERVAL 60 SECOND
    GROUP BY ALL
)
SELECT symbol, date_trunc('minute', transactiontime) AS minute_start, count(*) AS flagged,
    min(transactiontime) AS first_time, max(size) AS max_move
FROM moves
WHERE size > 0.01
GROUP BY ALL
