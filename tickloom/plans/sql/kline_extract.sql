-- uses: shared/extracted/messages shared/kline_text
SELECT * FROM kline_text
