SELECT *, count(*) AS copies
FROM order_book_data
WHERE list_count([UNPACK(COLUMNS(*)::VARCHAR)]) > 0
GROUP BY ALL
