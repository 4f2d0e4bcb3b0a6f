-- Candle messages under their declared schema. Quoted or fractional integers are null.
-- uses: shared/messages
SELECT "partition", "offset", "timestamp",
    message ->> 'symbol' AS symbol,
    message ->> 'interval' AS "interval",
    message ->> 'open' AS open,
    message ->> 'high' AS high,
    message ->> 'close' AS close,
    message ->> 'low' AS low,
    CASE (message -> 'klineClosed')::VARCHAR WHEN 'true' THEN true WHEN 'false' THEN false END
        AS klineClosed,
    message ->> 'volume' AS volume,
    try(regexp_extract(message -> 'numTrades', '^-?\d+$')::BIGINT) AS numTrades,
    try(regexp_extract(message -> 'startTime', '^-?\d+$')::BIGINT) AS startTime,
    try(regexp_extract(message -> 'closeTime', '^-?\d+$')::BIGINT) AS closeTime
FROM messages
WHERE feed = 'kline'
