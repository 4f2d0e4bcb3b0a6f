-- uses: shared/published/messages kline_normalize
SELECT * FROM kline_normalize
