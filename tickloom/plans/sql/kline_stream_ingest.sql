-- uses: kline_normalize
SELECT * FROM kline_normalize
