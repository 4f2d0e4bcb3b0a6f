-- uses: shared/frames
WITH silences AS (
    SELECT feed, lag(received_at) OVER (PARTITION BY feed ORDER BY received_at) AS silent_from,
        received_at AS silent_until,
        (epoch_us(received_at) - epoch_us(silent_from)) / 1e6 AS seconds
    FROM frames
    QUALIFY seconds > 5
)
SELECT s.*, count(f.feed) AS other_feed_frames
FROM silences s
LEFT JOIN frames f ON received_at > silent_from AND received_at < silent_until AND f.feed <> s.feed
GROUP BY ALL
