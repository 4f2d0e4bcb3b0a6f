"""Health and data quality reports for each pipeline stage: connections, topics and tables."""
