-- uses: shared/kline_fields
SELECT * EXCLUDE ("timestamp") FROM kline_fields
