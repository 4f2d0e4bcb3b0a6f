-- uses: kline_normalize
SELECT * FROM kline_1m_data UNION ALL SELECT * FROM kline_normalize
