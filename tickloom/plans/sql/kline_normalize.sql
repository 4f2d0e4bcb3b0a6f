-- uses: shared/kline_rows
SELECT * EXCLUDE ("partition", "offset", "timestamp") FROM kline_rows
