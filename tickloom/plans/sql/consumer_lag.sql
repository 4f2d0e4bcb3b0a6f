-- uses: shared/kline_rows shared/book_rows
WITH counted AS (
    SELECT feed, "partition", "offset", "timestamp",
        symbol IS NOT NULL AND coalesce(starttime, transactiontime) IS NOT NULL AS is_placed,
        sum(owed) OVER (PARTITION BY feed, content) AS shortfall,
        row_number() OVER (PARTITION BY feed, content, "partition", owed ORDER BY "offset" DESC)
            AS from_last
    FROM (
        SELECT *,
            (symbol, close, high, low, open, volume, "interval", num_trades, isKlineClosed,
                closetime, starttime, update_id, bestbidprice, bestbidqty, bestaskprice,
                bestaskqty, eventtime, transactiontime) AS content
        FROM (
            SELECT 'kline' AS feed, 1 AS owed, * FROM kline_rows
            UNION ALL BY NAME SELECT 'kline' AS feed, -1 AS owed, * FROM kline_1m_data
            UNION ALL BY NAME SELECT 'book' AS feed, 1 AS owed, * FROM book_rows
            UNION ALL BY NAME SELECT 'book' AS feed, -1 AS owed, * FROM order_book_data
        )
    )
    QUALIFY owed = 1
), marked AS (
    SELECT *, CASE WHEN is_placed OR shortfall = 0 THEN from_last > shortfall END AS is_stored,
        min("offset") FILTER (NOT is_stored) OVER (PARTITION BY feed, "partition") AS gap
    FROM counted
), judged AS (
    SELECT *,
        max("offset") FILTER (is_stored AND (gap IS NULL OR "offset" < gap))
            OVER (PARTITION BY feed, "partition") AS safe,
        coalesce(NOT is_stored, "offset" > safe, true) AS lacking
    FROM marked
)
SELECT feed, "partition", count(*) AS records, count(*) FILTER (lacking) AS pending,
    coalesce(min("offset") FILTER (lacking), max("offset") + 1) AS resume_offset,
    coalesce(epoch_us(max("timestamp")) - epoch_us(min("timestamp") FILTER (lacking)), 0) / 1e6
        AS lag_seconds
FROM judged
GROUP BY feed, "partition"
