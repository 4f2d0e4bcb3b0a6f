SELECT *
FROM order_book_data
WHERE symbol IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY symbol
    ORDER BY transactiontime DESC, update_id DESC, bestbidprice DESC, bestbidqty DESC,
        bestaskprice DESC, bestaskqty DESC, eventtime DESC
) = 1
