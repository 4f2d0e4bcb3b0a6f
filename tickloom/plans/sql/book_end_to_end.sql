-- uses: shared/published/messages book_normalize
SELECT * FROM book_normalize
