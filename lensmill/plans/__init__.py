"""Batch jobs and reports. The ``sql`` directory contains the DuckDB reference queries used by the tests."""
