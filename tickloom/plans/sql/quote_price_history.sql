-- uses: shared/quotes
WITH islands AS (
    SELECT *, seq - row_number() OVER (PARTITION BY symbol, bestbidprice, bestaskprice ORDER BY seq)
        AS island
    FROM quotes
)
SELECT symbol, row_number() OVER w AS version, bestbidprice, bestaskprice,
    min(transactiontime) AS valid_from, lead(min(transactiontime)) OVER w AS valid_to,
    count(*) AS quotes
FROM islands
GROUP BY symbol, bestbidprice, bestaskprice, island
WINDOW w AS (PARTITION BY symbol ORDER BY min(seq))
