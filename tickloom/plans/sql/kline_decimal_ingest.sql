-- uses: shared/kline_rows
SELECT r.* EXCLUDE ("timestamp") REPLACE (
    TRY_CAST(f.close AS DECIMAL(28, 8)) AS close,
    TRY_CAST(f.high AS DECIMAL(28, 8)) AS high,
    TRY_CAST(f.low AS DECIMAL(28, 8)) AS low,
    TRY_CAST(f.open AS DECIMAL(28, 8)) AS open,
    TRY_CAST(f.volume AS DECIMAL(28, 8)) AS volume
)
FROM kline_rows r
JOIN kline_fields f USING ("partition", "offset")
