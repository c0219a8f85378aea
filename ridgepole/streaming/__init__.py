"""Structured Streaming jobs for scoring, ingestion and monitoring.

Each job returns its output table after processing all available input, or None if no input has
arrived to create the table.
"""
