WITH finite AS (
    SELECT symbol, "interval", num_trades, starttime, closetime,
        list_count([UNPACK(COLUMNS(*)::VARCHAR)]) < 11 AS null_value,
        NOT isfinite(list_sum([open, high, low, close, volume])) AS not_finite,
        CASE WHEN isfinite(COLUMNS('^(open|high|low|close|volume)$'))
            THEN COLUMNS('^(open|high|low|close|volume)$') END
    FROM kline_1m_data
), checks AS (
    SELECT symbol, null_value, not_finite,
        least(open, high, low, close) <= 0 OR volume < 0 OR num_trades < 0 AS bad_sign,
        high < low AS high_below_low,
        greatest(open, close) > high OR least(open, close) < low AS outside_range,
        "interval" <> '1m' AS wrong_interval,
        "interval" = '1m' AND (
            starttime <> date_trunc('minute', starttime)
            OR closetime <> starttime + INTERVAL 59999 MILLISECOND
        ) AS bad_times
    FROM finite
), counts AS (
    SELECT {
        'failed': count(CASE WHEN COLUMNS(* EXCLUDE symbol) THEN 1 END),
        'symbols': count(DISTINCT CASE WHEN COLUMNS(* EXCLUDE symbol) THEN symbol END),
        'total': count(*)
    }
    FROM checks
)
SELECT rule, unnest(tally) FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME rule VALUE tally)
