"""Word counts, routing and delivery for text tables and streams, built on Apache Spark."""

__version__ = "0.1.0"
