"""Marketing data marts, e-commerce analytics and run telemetry on PySpark."""

__version__ = "0.1.0"
