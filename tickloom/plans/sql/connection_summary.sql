-- uses: shared/frames
WITH spaced AS (
    SELECT *, epoch_us(received_at) - epoch_us(lag(received_at) OVER w) AS silence
    FROM frames
    WINDOW w AS (PARTITION BY feed, connection_id ORDER BY received_at)
), asked AS (
    SELECT connection_id, min(connected_at) AS connected_at, count(DISTINCT (symbol, channel)) AS n
    FROM subscriptions
    GROUP BY connection_id
)
SELECT feed, connection_id, connected_at, coalesce(n, 0) AS streams, count(*) AS frames,
    min(received_at) AS first_frame, max(received_at) AS last_frame,
    coalesce(max(silence), 0) / 1e6 AS longest_silence
FROM spaced
LEFT JOIN asked USING (connection_id)
GROUP BY ALL
