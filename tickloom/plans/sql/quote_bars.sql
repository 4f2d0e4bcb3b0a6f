-- uses: shared/quotes
SELECT symbol, date_trunc('minute', transactiontime) AS minute_start, arg_min(mid, seq) AS open_mid,
    max(mid) AS high_mid, min(mid) AS low_mid, arg_max(mid, seq) AS close_mid, count(*) AS quotes,
    avg(spread) AS mean_spread_bps, avg(bestbidqty / (bestbidqty::DOUBLE + bestaskqty)) AS bid_share
FROM quotes
GROUP BY ALL
