-- uses: shared/published/messages shared/book_text
SELECT 'order_book_data' AS topic, * FROM book_text
