-- uses: shared/book_rows
SELECT * EXCLUDE ("partition", "offset", "timestamp")
FROM book_rows
ANTI JOIN order_book_data USING (symbol, update_id)
WHERE symbol IS NOT NULL AND update_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, update_id ORDER BY "timestamp", "partition",
    "offset") = 1
