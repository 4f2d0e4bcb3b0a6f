-- uses: book_normalize
SELECT * FROM book_normalize
