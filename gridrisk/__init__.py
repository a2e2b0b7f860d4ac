"""Weather risk and revenue exposure of a charging network, computed with Apache Spark."""

__version__ = "0.1.0"
