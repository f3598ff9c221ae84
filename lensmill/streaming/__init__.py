"""Streaming jobs. The ``sql`` directory holds DuckDB queries that define their expected final results for tests."""
