-- uses: kline_end_to_end book_end_to_end
SELECT feed,
    count(value) AS frames,
    count(value) - count(message) AS rejected,
    count(message) FILTER (NOT subscribed) AS unsubscribed,
    count(message) FILTER (subscribed) AS published,
    published AS stored,
    published - complete AS incomplete
FROM (
    SELECT 'kline' AS feed, count(*) AS complete FROM kline_end_to_end WHERE COLUMNS(*) IS NOT NULL
    UNION ALL
    SELECT 'book', count(*) FROM book_end_to_end WHERE COLUMNS(*) IS NOT NULL
)
LEFT JOIN routed USING (feed)
GROUP BY feed, complete
