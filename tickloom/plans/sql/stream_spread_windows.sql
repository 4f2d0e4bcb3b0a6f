-- uses: shared/live_quotes
SELECT symbol, date_trunc('minute', transactiontime) - to_minutes(back) AS window_start,
    count(*) AS quotes, avg(spread) AS mean_spread_bps, max(spread) AS max_spread_bps,
    min(mid) AS low_mid, max(mid) AS high_mid
FROM (SELECT *, unnest(range(5)) AS back FROM live_quotes)
GROUP BY symbol, window_start
