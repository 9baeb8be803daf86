"""Incremental jobs on Structured Streaming: cleansed sales and the employee insert log."""
