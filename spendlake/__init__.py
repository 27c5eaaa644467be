"""Usage and spend analytics for LLM gateway request logs, built on Apache Spark."""

__version__ = "0.1.0"
