-- The correlation of every ordered pair of symbols that has one.
-- uses: shared/returns
SELECT a.symbol, b.symbol AS peer, corr(a.value, b.value) AS correlation, count(*) AS shared_minutes
FROM returns a
JOIN returns b ON a.starttime = b.starttime AND a.symbol <> b.symbol
GROUP BY a.symbol, b.symbol
HAVING shared_minutes >= 20 AND min(a.value) < max(a.value) AND min(b.value) < max(b.value)
