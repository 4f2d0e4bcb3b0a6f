-- The landed frames of both feeds; doc is null unless the text is JSON.
SELECT *, CASE WHEN json_valid(value) THEN value::JSON END AS doc
FROM (SELECT 'kline' AS feed, * FROM kline_frames UNION ALL SELECT 'book', * FROM book_frames)
