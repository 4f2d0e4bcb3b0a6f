-- Quote messages as table rows. Times outside the years 1 to 9999 are null.
-- uses: shared/book_fields
SELECT "partition", "offset", "timestamp", update_id, symbol,
    TRY_CAST(COLUMNS('^best') AS FLOAT),
    CASE WHEN COLUMNS('time$') BETWEEN -62135596800000 AND 253402300799999
        THEN epoch_ms(COLUMNS('time$')) END
FROM book_fields
