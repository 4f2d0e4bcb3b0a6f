SELECT * FROM order_book_data
