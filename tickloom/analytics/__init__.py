"""Analytics on the stored candle and quote tables for dashboards and analysts."""
