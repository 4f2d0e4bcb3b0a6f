-- uses: shared/book_fields
SELECT * EXCLUDE ("timestamp") FROM book_fields
