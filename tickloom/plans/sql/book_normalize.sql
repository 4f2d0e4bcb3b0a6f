-- uses: shared/book_rows
SELECT * EXCLUDE ("partition", "offset", "timestamp") FROM book_rows
