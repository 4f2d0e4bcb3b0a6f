-- uses: shared/correlations
SELECT symbol,
    row_number() OVER (PARTITION BY symbol ORDER BY round(correlation, 13) DESC, peer)::INT
        AS place,
    peer, correlation, shared_minutes
FROM correlations
QUALIFY place <= 5
