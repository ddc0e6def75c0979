"""Co-occurrence graphs of place names from web crawls, built and analysed on Spark."""

__version__ = "0.1.0"
