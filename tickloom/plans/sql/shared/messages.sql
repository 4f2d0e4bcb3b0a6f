-- The records of both topics; message is null unless the value is a UTF-8 JSON object.
SELECT *,
    try(decode(value)) AS text,
    CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') THEN text::JSON END AS message
FROM (SELECT 'kline' AS feed, * FROM kline_topic UNION ALL SELECT 'book', * FROM book_topic)
