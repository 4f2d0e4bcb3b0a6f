-- uses: shared/published/messages shared/kline_text
SELECT 'kline_data' AS topic, * FROM kline_text
