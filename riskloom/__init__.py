"""Credit-risk data jobs on Spark: from raw transactions to labels, models and scores."""

__version__ = "0.1.0"
