"""Data sources and sinks: datasets, CSV deliveries, stored tables and result files."""
