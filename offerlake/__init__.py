"""Job-market analytics on Spark: load job offers, keep the latest version of each, and report on them."""

__version__ = "0.1.0"
