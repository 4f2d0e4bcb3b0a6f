-- uses: shared/screened
SELECT feed, stream, count(*) AS frames, sum(strlen(value))::BIGINT AS bytes,
    min(received_at) AS first_seen, max(received_at) AS last_seen,
    stream IN (SELECT symbol || '@' || channel FROM subscriptions) AS subscribed
FROM screened
WHERE stream IS NOT NULL
GROUP BY feed, stream
