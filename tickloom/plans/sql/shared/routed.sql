-- Every frame with its message, if it is sound, and whether its stream is subscribed.
-- uses: shared/screened
SELECT *,
    EXISTS (
        FROM subscriptions
        WHERE symbol || '@' || channel = stream
            AND channel = CASE feed WHEN 'kline' THEN 'kline_1m' ELSE 'bookTicker' END
    ) AS subscribed,
    CASE
        WHEN len(absent) > 0 THEN NULL
        WHEN feed = 'kline' THEN json_object(
            'symbol', payload -> 's', 'interval', payload -> 'i', 'open', payload -> 'o',
            'high', payload -> 'h', 'close', payload -> 'c', 'low', payload -> 'l',
            'klineClosed', payload -> 'x', 'volume', payload -> 'q', 'numTrades', payload -> 'n',
            'startTime', payload -> 't', 'closeTime', payload -> 'T'
        )
        ELSE json_object(
            'update_id', payload -> 'u', 'symbol', payload -> 's',
            'bestbidprice', payload -> 'b', 'bestbidqty', payload -> 'B',
            'bestaskprice', payload -> 'a', 'bestaskqty', payload -> 'A',
            'eventtime', payload -> 'E', 'transactiontime', payload -> 'T'
        )
    END AS message
FROM screened
