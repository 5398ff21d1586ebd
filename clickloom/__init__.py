"""Feature engineering and click prediction for large ad-impression logs, on PySpark."""

__version__ = "0.1.0"
