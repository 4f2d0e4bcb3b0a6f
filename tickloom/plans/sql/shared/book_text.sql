-- The fields of quote messages as text, with numbers in plain digits.
-- uses: shared/messages
SELECT CASE
        WHEN json_type(COLUMNS(*)) = 'DOUBLE'
            THEN regexp_replace((COLUMNS(*) ->> '$')::DECIMAL(38, 18)::VARCHAR, '\.?0*$', '')
        ELSE COLUMNS(*) ->> '$'
    END
FROM (
    SELECT unnest(json_transform(message, '{
        "update_id": "JSON", "symbol": "JSON", "bestbidprice": "JSON", "bestbidqty": "JSON",
        "bestaskprice": "JSON", "bestaskqty": "JSON", "eventtime": "JSON", "transactiontime": "JSON"
    }'))
    FROM messages
    WHERE feed = 'book'
)
