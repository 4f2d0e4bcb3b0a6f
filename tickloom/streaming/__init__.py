"""Long-running services: producers, consumers and live views, each with its own checkpoint."""
