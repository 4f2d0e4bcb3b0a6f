-- uses: shared/returns
SELECT r.symbol, m.symbol AS leader, count(*) AS shared_minutes,
    regr_slope(r.value, m.value) AS beta, corr(r.value, m.value) ** 2 AS r_squared
FROM returns r
JOIN returns m ON m.starttime = r.starttime AND m.symbol <> r.symbol
WHERE m.symbol = (
    SELECT symbol FROM candles GROUP BY symbol ORDER BY sum(volume::DOUBLE) DESC, symbol LIMIT 1
)
GROUP BY r.symbol, m.symbol
HAVING shared_minutes >= 20 AND min(r.value) < max(r.value) AND min(m.value) < max(m.value)
