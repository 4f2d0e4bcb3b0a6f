"""Statistical models fitted to the stored candles and quotes."""
