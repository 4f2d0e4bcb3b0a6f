-- The messages of all sound frames, subscribed or not. Used first, it stands in for the topics.
-- uses: shared/routed
SELECT feed, message FROM routed WHERE message IS NOT NULL
