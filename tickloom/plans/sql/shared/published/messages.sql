-- The messages that the producers would publish. Used first, it stands in for the topics.
-- uses: shared/routed
SELECT feed, NULL AS "partition", NULL AS "offset", NULL AS "timestamp", message
FROM routed
WHERE subscribed AND message IS NOT NULL
