-- uses: shared/extracted/messages shared/book_text
SELECT * FROM book_text
