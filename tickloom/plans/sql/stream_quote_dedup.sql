-- uses: book_normalize
SELECT DISTINCT * FROM book_normalize WHERE symbol IS NOT NULL AND update_id IS NOT NULL
