"""House-price analytics on Apache Spark: profile, clean, train, score, compare and explain."""

__version__ = "0.1.0"
