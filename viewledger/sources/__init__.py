"""Data sources and sinks: input tables, the warehouse, the API, JSON, CSV and JDBC."""
