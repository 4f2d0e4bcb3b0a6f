-- uses: shared/frames
SELECT feed, date_trunc('hour', received_at) AS hour_start,
    translate(value, chr(13) || chr(10), '  ') AS value
FROM frames
