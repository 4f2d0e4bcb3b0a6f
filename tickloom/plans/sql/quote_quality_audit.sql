WITH versions AS (
    SELECT symbol, update_id, count(*) > 1 AS id_conflict
    FROM (SELECT DISTINCT * FROM order_book_data)
    GROUP BY symbol, update_id
), finite AS (
    SELECT symbol, update_id, eventtime, transactiontime,
        list_count([UNPACK(COLUMNS(*)::VARCHAR)]) < 8 AS null_value,
        NOT isfinite(list_sum([bestbidprice, bestbidqty, bestaskprice, bestaskqty])) AS not_finite,
        CASE WHEN isfinite(COLUMNS('^best')) THEN COLUMNS('^best') END
    FROM order_book_data
), checks AS (
    SELECT symbol, null_value, not_finite, id_conflict,
        least(bestbidprice, bestbidqty, bestaskprice, bestaskqty) <= 0 AS bad_sign,
        bestbidprice > bestaskprice AS crossed,
        bestbidprice = bestaskprice AS locked,
        eventtime < transactiontime AS sent_early
    FROM finite
    LEFT JOIN versions USING (symbol, update_id)
), counts AS (
    SELECT {
        'failed': count(CASE WHEN COLUMNS(* EXCLUDE symbol) THEN 1 END),
        'symbols': count(DISTINCT CASE WHEN COLUMNS(* EXCLUDE symbol) THEN symbol END),
        'total': count(*)
    }
    FROM checks
)
SELECT rule, unnest(tally) FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME rule VALUE tally)
