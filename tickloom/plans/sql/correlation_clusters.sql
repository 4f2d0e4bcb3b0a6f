-- uses: shared/correlations
WITH RECURSIVE edges AS (
    SELECT symbol, peer FROM correlations WHERE correlation >= 0.7
), reached AS (
    SELECT DISTINCT symbol, symbol AS member FROM candles
    UNION
    SELECT r.symbol, e.peer FROM reached r JOIN edges e ON e.symbol = r.member
)
SELECT symbol, min(member) AS cluster, count(*) AS cluster_size,
    (SELECT count(*) FROM edges e WHERE e.symbol = r.symbol) AS links
FROM reached r
GROUP BY symbol
