"""Production analytics for spectacle-lens labs on Spark DataFrames and Structured Streaming."""

__version__ = "0.1.0"
