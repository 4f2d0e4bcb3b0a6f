-- uses: shared/quotes
WITH marks AS (
    SELECT *, transactiontime + to_seconds(horizon_seconds) AS marked_at
    FROM (SELECT *, unnest([1, 10, 60]) AS horizon_seconds FROM quotes)
    QUALIFY marked_at <= max(transactiontime) OVER (PARTITION BY symbol)
)
SELECT q.symbol,
    CASE WHEN q.bestbidqty > q.bestaskqty THEN 'bid' WHEN q.bestbidqty < q.bestaskqty THEN 'ask'
        ELSE 'even' END AS heavier_side,
    horizon_seconds, count(*) AS quotes,
    count(*) FILTER (later.mid > q.mid) AS up, count(*) FILTER (later.mid < q.mid) AS down,
    avg(10000 * abs(later.mid - q.mid) / q.mid) AS mean_abs_move_bps
FROM marks q
ASOF JOIN (
    SELECT * FROM quotes QUALIFY seq = max(seq) OVER (PARTITION BY symbol, transactiontime)
) later ON later.symbol = q.symbol AND later.transactiontime <= marked_at
GROUP BY ALL
