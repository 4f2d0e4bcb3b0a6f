-- uses: shared/quotes
SELECT symbol, floor(1000 * ln(mid))::BIGINT AS band, count(*) AS band_quotes,
    sum(count(*)) OVER (PARTITION BY symbol)::BIGINT AS symbol_quotes
FROM quotes
GROUP BY symbol, band
QUALIFY 100 * band_quotes >= symbol_quotes
