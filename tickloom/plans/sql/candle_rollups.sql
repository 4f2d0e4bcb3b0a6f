-- uses: shared/candles
SELECT symbol, period, time_bucket(to_minutes(width), starttime) AS bucket_start,
    arg_min(open, starttime) AS open, max(high) AS high, min(low) AS low,
    arg_max(close, starttime) AS close, sum(volume::DOUBLE) AS volume,
    sum(coalesce(num_trades, 0))::BIGINT AS num_trades, count(*) AS minutes
FROM (
    SELECT *, unnest(['5m', '15m', '1h', '1d']) AS period, unnest([5, 15, 60, 1440]) AS width
    FROM candles
)
GROUP BY symbol, period, bucket_start
