"""Clean, embed and cluster large numeric tables on Spark."""

__version__ = "0.1.0"
