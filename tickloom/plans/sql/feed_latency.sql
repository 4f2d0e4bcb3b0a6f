-- uses: shared/book_rows
WITH hours AS (
    SELECT symbol, date_trunc('hour', "timestamp") AS hour_start, count(*) AS n,
        list_sort(list(epoch_ms(date_trunc('millisecond', "timestamp")) - epoch_ms(eventtime)))
            AS delays
    FROM book_rows
    WHERE symbol IS NOT NULL AND eventtime IS NOT NULL
    GROUP BY symbol, hour_start
)
SELECT symbol, hour_start, n AS messages, delays[(50 * n + 99) // 100] AS p50_ms,
    delays[(95 * n + 99) // 100] AS p95_ms, delays[(99 * n + 99) // 100] AS p99_ms,
    delays[n] AS max_ms
FROM hours
