"""Sources and sinks: landed frames, topics, tables and shared working storage."""
