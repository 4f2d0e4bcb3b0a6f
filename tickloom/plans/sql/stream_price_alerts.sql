-- uses: shared/closed_minutes
SELECT c.symbol, c.starttime, p.close AS previous_close, c.close,
    100 * (c.close::DOUBLE - p.close) / p.close AS change_pct
FROM closed_minutes c
JOIN closed_minutes p ON p.symbol = c.symbol AND p.starttime = c.starttime - INTERVAL 1 MINUTE
WHERE abs(change_pct) > 0.5
