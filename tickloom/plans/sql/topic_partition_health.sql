-- uses: shared/messages
WITH linked AS (
    SELECT *, lag("offset") OVER w AS offset_before, lag("timestamp") OVER w AS time_before
    FROM messages
    WINDOW w AS (PARTITION BY feed, "partition" ORDER BY "offset")
)
SELECT feed, "partition", count(*) AS records,
    count(*) / sum(count(*)) OVER (PARTITION BY feed) AS share,
    coalesce(sum(octet_length(value)), 0)::BIGINT AS bytes,
    min("offset") AS first_offset, max("offset") AS last_offset,
    last_offset - first_offset + 1 - records AS missing_offsets,
    count(*) FILTER ("offset" - offset_before > 1) AS holes,
    count(*) FILTER ("timestamp" < time_before) AS backward_steps
FROM linked
GROUP BY feed, "partition"
