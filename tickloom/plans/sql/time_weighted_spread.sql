-- uses: shared/quotes
WITH spans AS (
    SELECT *, least(
        lead(transactiontime) OVER (PARTITION BY symbol ORDER BY seq),
        transactiontime + INTERVAL 60 SECOND
    ) AS until
    FROM quotes
), parts AS (
    SELECT *, date_trunc('hour', transactiontime) + to_hours(step) AS hour_start,
        epoch_us(least(until, hour_start + INTERVAL 1 HOUR))
            - epoch_us(greatest(transactiontime, hour_start)) AS weight
    FROM (SELECT *, unnest([0, 1]) AS step FROM spans)
)
SELECT symbol, hour_start, sum(weight) / 1e6 AS covered_seconds,
    sum(weight * spread) / sum(weight) AS spread_bps,
    sum(weight * (bestbidprice::DOUBLE * bestbidqty + bestaskprice::DOUBLE * bestaskqty))
        / sum(weight)
        AS depth
FROM parts
WHERE weight > 0
GROUP BY symbol, hour_start
