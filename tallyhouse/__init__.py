"""Transaction lakehouse and sales warehouse jobs on Apache Spark."""

__version__ = "0.1.0"
