-- Quote messages under their declared schema. Quoted or fractional integers are null.
-- uses: shared/messages
SELECT "partition", "offset", "timestamp",
    try(regexp_extract(message -> 'update_id', '^-?\d+$')::BIGINT) AS update_id,
    message ->> 'symbol' AS symbol,
    message ->> 'bestbidprice' AS bestbidprice,
    message ->> 'bestbidqty' AS bestbidqty,
    message ->> 'bestaskprice' AS bestaskprice,
    message ->> 'bestaskqty' AS bestaskqty,
    try(regexp_extract(message -> 'eventtime', '^-?\d+$')::BIGINT) AS eventtime,
    try(regexp_extract(message -> 'transactiontime', '^-?\d+$')::BIGINT) AS transactiontime
FROM messages
WHERE feed = 'book'
