-- Candle messages as table rows. Times outside the years 1 to 9999 are null.
-- uses: shared/kline_fields
SELECT "partition", "offset", "timestamp",
    TRY_CAST(close AS FLOAT) AS close,
    TRY_CAST(high AS FLOAT) AS high,
    TRY_CAST(low AS FLOAT) AS low,
    TRY_CAST(open AS FLOAT) AS open,
    TRY_CAST(volume AS FLOAT) AS volume,
    symbol, "interval", numTrades AS num_trades, klineClosed AS isKlineClosed,
    CASE WHEN closeTime BETWEEN -62135596800000 AND 253402300799999 THEN epoch_ms(closeTime) END
        AS closetime,
    CASE WHEN startTime BETWEEN -62135596800000 AND 253402300799999 THEN epoch_ms(startTime) END
        AS starttime
FROM kline_fields
