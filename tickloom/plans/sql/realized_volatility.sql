-- uses: shared/returns
SELECT symbol, date_trunc('hour', starttime) AS hour_start, count(*) AS candles,
    count(value) AS "returns", sqrt(sum(value * value)) AS realized_vol,
    sqrt(sum(ln(high::DOUBLE / low) ** 2) / (4 * ln(2))) AS range_vol
FROM candles
LEFT JOIN returns USING (symbol, starttime)
GROUP BY ALL
