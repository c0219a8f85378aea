"""Spark SQL expression builders. They return SQL strings and never access data."""
