-- uses: shared/closed_minutes
SELECT symbol, time_bucket(INTERVAL 5 MINUTE, starttime) AS bucket_start,
    arg_min(open, starttime) AS open, max(high) AS high, min(low) AS low,
    arg_max(close, starttime) AS close, sum(volume::DOUBLE) AS volume,
    sum(num_trades)::BIGINT AS num_trades, count(*) AS minutes
FROM closed_minutes
GROUP BY symbol, bucket_start
