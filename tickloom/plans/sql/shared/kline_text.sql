-- The fields of candle messages as text, with numbers in plain digits.
-- uses: shared/messages
SELECT CASE
        WHEN json_type(COLUMNS(*)) = 'DOUBLE'
            THEN regexp_replace((COLUMNS(*) ->> '$')::DECIMAL(38, 18)::VARCHAR, '\.?0*$', '')
        ELSE COLUMNS(*) ->> '$'
    END
FROM (
    SELECT unnest(json_transform(message, '{
        "symbol": "JSON", "interval": "JSON", "open": "JSON", "high": "JSON", "close": "JSON",
        "low": "JSON", "klineClosed": "JSON", "volume": "JSON", "numTrades": "JSON",
        "startTime": "JSON", "closeTime": "JSON"
    }'))
    FROM messages
    WHERE feed = 'kline'
)
